"""Running aggregates over a whole table, without one window over all its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import reuse


def _before(df: DataFrame, order: str, value: str, out: str, aggregate: Callable, combine: Callable) -> DataFrame:
    """Add ``out``: ``aggregate`` of ``value`` over all rows before each row in ``order``.

    Rows are range-partitioned, so a window covers one partition.  What lies in
    earlier partitions comes from a table with one row for each partition.
    """
    parts = reuse(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part").agg(aggregate(value).alias("_whole"))
               .select("_part", aggregate("_whole").over(earlier).alias("_offset")))
    here = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(F.broadcast(offsets), "_part")
            .withColumn(out, combine(F.col("_offset"), aggregate(value).over(here))).drop("_part", "_offset"))


def sum_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows, 0 on the first.  ``order`` must be unique."""
    zero: Callable[[Column], Column] = lambda c: F.coalesce(c, F.lit(0))
    return _before(df, order, value, out, F.sum, lambda a, b: (zero(a) + zero(b)).cast("bigint"))


def max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of all earlier rows, null if there is none.  ``order`` must be unique."""
    return _before(df, order, value, out, F.max, F.greatest)
