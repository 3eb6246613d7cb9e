"""Prices, basket totals, currency rounding and the store-id encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import ITEM_PRICE, TOTAL_PRICE

STORE_PREFIX = "1200"  # store ids are this prefix followed by the item count

# Veltkamp split constant 2**27 + 1: splits a double into two halves whose
# products by 100 are exact, which recovers the rounding error of x * 100.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(x: Column | str) -> Column:
    """Round a double to cents as the exact binary value would be, ties to even.

    ``F.round`` and ``F.bround`` round the decimal rendering of the double, so
    ``2.675`` (stored just below the tie) would become 2.68.  Here ``y = x*100``
    is computed together with its rounding error ``e`` (Dekker's two-product);
    when ``y`` lands exactly on a half cent the sign of ``e`` says on which side
    the exact product lies, otherwise ``rint`` (ties to even) is already right.
    """
    x = _col(x).cast("double")
    hundred = F.lit(100.0)
    y = x * hundred
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * hundred - y) + (x - hi) * hundred
    fl = F.floor(y).cast("double")
    on_tie = (y - fl == F.lit(0.5)) & (err != F.lit(0.0))
    cents = F.when(on_tie, fl + F.when(err > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.rint(y))
    return cents / hundred


def item_price(price: Column | str) -> Column:
    """A basket element's price as ``decimal(10,2)``; overflow raises under ANSI."""
    return _col(price).cast(ITEM_PRICE)


def basket_total(items: Column | str) -> Column:
    """Sum of the non-null element prices as ``decimal(20,2)``; null when none.

    Computed on the array itself, so no shuffle or window is needed.
    """
    priced = F.filter(_col(items), lambda e: e["price"].isNotNull())
    return F.aggregate(
        priced,
        F.lit(None).cast(TOTAL_PRICE),
        lambda acc, e: (F.coalesce(acc, F.lit(0).cast(TOTAL_PRICE)) + item_price(e["price"])).cast(TOTAL_PRICE),
    )


def store_id_for(item_count: Column | str) -> Column:
    """The integer ``1200`` followed by the item count, e.g. 12003 or 120012."""
    return F.concat(F.lit(STORE_PREFIX), _col(item_count).cast("string")).cast("int")


def decimal_sum(c: Column | str) -> Column:
    """``sum`` of ``decimal(10,2)`` values typed ``decimal(20,2)``."""
    return F.sum(_col(c)).cast(TOTAL_PRICE)
