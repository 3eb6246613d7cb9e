"""Small text helpers for catalog values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(text: Column | str) -> Column:
    """Remove leading and trailing double quotes, keeping spaces."""
    c = F.col(text) if isinstance(text, str) else text
    return F.btrim(c, F.lit('"'))


def parse_decimal_text(text: Column | str) -> Column:
    """A decimal number with surrounding white space allowed, as double; else null."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))
