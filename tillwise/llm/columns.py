"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    A text with as many bytes as characters is plain ASCII, where ``lower``
    does the same several times faster than ``translate``.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
