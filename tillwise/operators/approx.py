"""Approximate aggregates that stay cheap over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01        # HyperLogLog++ relative standard deviation (5x margin to 5%)
QUANTILE_ACCURACY = 10000  # percentile_approx rank error of about 1/10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_distinct_customers(measures: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per valid day.

    Sketches are merged map-side, so a hot day or hot customer costs one sketch
    per task.  Small counts are estimates too.
    """
    dated = measures.where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_basket_total_quantiles(measures: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile basket totals per store (Greenwald-Khanna)."""
    rows = measures.where(F.col("store_id").isNotNull() & F.col("total").isNotNull() & (F.col("size") > 0))
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("total").cast("double"), list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
    return agg.select("store_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def top_units(distinct_docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units, in one aggregation pass.

    Units are counted exactly with partial aggregation (the number of products
    is bounded by the catalog, not by the data), which is within any error
    allowance; the top ``k`` are taken without a global sort.
    """
    units = (distinct_docs.select(F.explode("items.product_id").alias("product_id"))
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("units")))
    return units.orderBy(F.desc("units"), F.asc("product_id")).limit(k)
