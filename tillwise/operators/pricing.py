"""Pricing of basket lines in CAD from INR catalog prices and daily cross rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date_key
from tillwise.functions.money import round_cents
from tillwise.operators.joins import lookup_join


def price_lookup(prices: DataFrame) -> DataFrame:
    """``(product_id, price_inr)`` with one row per product."""
    return prices.select("product_id", "price_inr")


def rate_lookup(cross: DataFrame) -> DataFrame:
    """``(rate_day, inr_to_cad)`` for usable days only."""
    return cross.where("usable").select(F.col("rate_date").alias("_rate_day"), "inr_to_cad")


def price_lines(lines: DataFrame, prices: DataFrame, cross: DataFrame,
                date_col: str = "date", product_col: str = "product_id") -> DataFrame:
    """Attach ``price_inr``, ``inr_to_cad`` and ``price_cad`` to each line.

    Exact-date rate lookup only; lines that cannot be priced keep a null price.
    """
    with_day = lines.withColumn("_rate_day", parse_date_key(F.col(date_col)))
    p = price_lookup(prices).withColumnRenamed("product_id", "_pid")
    joined = lookup_join(with_day, p, with_day[product_col] == p["_pid"], "left").drop("_pid")
    joined = lookup_join(joined, rate_lookup(cross), "_rate_day", "left")
    price = F.when(F.col("price_inr").isNotNull() & F.col("inr_to_cad").isNotNull(),
                   round_cents(F.col("price_inr") * F.col("inr_to_cad")))
    return joined.withColumn("price_cad", price)


def unpriced_report(priced: DataFrame) -> DataFrame:
    """Dates and products that left lines without a CAD price, with line counts."""
    return (priced.where(F.col("price_cad").isNull())
            .groupBy("date", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("price_inr").isNull()).alias("without_catalog_price"),
                 F.count_if(F.col("inr_to_cad").isNull()).alias("without_rate")))


def calendar(spark, start: str, end: str, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (ISO dates)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name))
