"""Phone, extension, name, e-mail and address rules of the customer dimension.

All functions map Columns to Columns with built-in expressions, so they run
inside whole-stage code generation and propagate nulls the SQL way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTENSION_MARKER = "x"      # only the lower-case letter marks an extension
EMAIL_DOMAIN = "@email.com"  # the fixed domain of derived e-mail addresses


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(text: Column | str) -> Column:
    """Keep only the ASCII digits 0-9 (full-width digits are dropped too)."""
    return F.regexp_replace(_col(text), "[^0-9]", "")


def ten_digit_layout(digits: Column | str) -> Column:
    """``AAA-BBB-CCCC`` from the last ten digits.

    Groups start at ``max(n-9,1)``, ``max(n-6,1)`` and ``max(n-3,1)``; with fewer
    than ten digits the groups overlap, and no digits give ``--``.
    """
    d = _col(digits)
    n = F.length(d)
    one = F.lit(1)
    return F.concat(
        F.substring(d, F.greatest(n - 9, one), F.lit(3)), F.lit("-"),
        F.substring(d, F.greatest(n - 6, one), F.lit(3)), F.lit("-"),
        F.substring(d, F.greatest(n - 3, one), F.lit(4)),
    )


def marker_position(phone: Column | str) -> Column:
    """1-based position of the first lower-case ``x``; 0 when absent."""
    return F.instr(_col(phone), EXTENSION_MARKER)


def phone_without_extension(phone: Column | str) -> Column:
    """Layout of all digits of the whole text, extension digits included."""
    return ten_digit_layout(ascii_digits(phone))


def phone_with_extension(phone: Column | str) -> Column:
    """Layout of the digits before the first ``x``; ``--`` when there is no ``x``."""
    p = _col(phone)
    before = F.substring(p, F.lit(1), marker_position(p) - 1)
    return ten_digit_layout(ascii_digits(before))


def format_phone(phone: Column | str) -> Column:
    """Layout of the digits before the first ``x``, or of all digits without one."""
    p = _col(phone)
    return ten_digit_layout(ascii_digits(F.substring_index(p, EXTENSION_MARKER, 1)))


def phone_extension(phone: Column | str) -> Column:
    """Text after the first ``x`` when at least two characters follow it."""
    p = _col(phone)
    pos = marker_position(p)
    return F.when((pos > 0) & (F.length(p) - pos > 1), F.substring(p, pos + 1, F.lit(1 << 30)))


def name_part(name: Column | str, n: int) -> Column:
    """The ``n``-th piece of the name split on the single space character."""
    return F.split_part(_col(name), F.lit(" "), F.lit(n))


def email_from_name(name: Column | str) -> Column:
    """Name with every Unicode white-space character removed, plus the domain."""
    return F.concat(strip_white_space(name), F.lit(EMAIL_DOMAIN))


def strip_white_space(text: Column | str) -> Column:
    """Remove every Unicode white-space character (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(_col(text), r"(?U)\s+", "")


def one_line_address(address: Column | str) -> Column:
    """Replace each newline with ``', '``."""
    return F.replace(_col(address), F.lit("\n"), F.lit(", "))


# Region and unit markers of the producer's address rule (case-sensitive).
REGION_MARKERS = ("Québec", "QC")
UNIT_MARKERS = ("Suite", "Apt.")


def has_region(address: Column | str) -> Column:
    a = _col(address)
    return a.contains(REGION_MARKERS[0]) | a.contains(REGION_MARKERS[1])


def has_unit(address: Column | str) -> Column:
    a = _col(address)
    return a.contains(UNIT_MARKERS[0]) | a.contains(UNIT_MARKERS[1])


def is_regional_address(address: Column | str) -> Column:
    """Quebec address without a suite or apartment unit."""
    return has_region(address) & ~has_unit(address)
