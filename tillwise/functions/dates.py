"""Transaction-date parsing and run-date extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_key(text: Column | str) -> Column:
    """``yyyyMMdd`` text as a date; null unless it is 8 ASCII digits forming a real day."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def is_valid_date_key(text: Column | str) -> Column:
    return parse_date_key(text).isNotNull()


def iso_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text as ``yyyy-MM-dd``; an impossible day raises (ANSI mode)."""
    return F.date_format(F.to_date(_col(text), "yyyyMMdd"), "yyyy-MM-dd")


def date_key_after(start: Column | str, days: Column | str) -> Column:
    """The date ``days`` after ``start``, written as ``yyyyMMdd``."""
    return date_key(F.date_add(_col(start), _col(days)))


def day_span(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def run_date(batch_file: Column | str) -> Column:
    """The ``YYYY-MM-DD`` after ``run_date=`` in a batch file path, as a date."""
    raw = F.regexp_extract(_col(batch_file), r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "yyyy-MM-dd")


def rate_file_date(file_name: Column | str) -> Column:
    """The date in a rate document name ``.../YYYY-MM-DD.json``."""
    raw = F.regexp_extract(_col(file_name), r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "yyyy-MM-dd")


def month_key(day: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def date_key(day: Column | str) -> Column:
    """A date written as ``yyyyMMdd``."""
    return F.date_format(_col(day), "yyyyMMdd")
