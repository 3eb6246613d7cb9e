"""Price lists in CAD, published for every catalog delivery of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import round_cents
from tillwise.operators.joins import lookup_join
from tillwise.operators.pricing import rate_lookup
from tillwise.session import reuse
from tillwise.sources import catalog, rates

PRICE_LISTS = ("product_id string, product_name string, primary_color string, price_inr double, price_cad double, "
               "feed string, day date")
COLUMNS = ["feed", "day", "product_id", "product_name", "primary_color", "price_inr", "price_cad"]


def publish_price_lists(spark: SparkSession, catalogs: str, rate_files: str, location: str) -> DataFrame:
    """Write a price list for each catalog delivery below ``catalogs`` to a folder of its own; returns all lists.

    ``catalogs`` holds CSV files named ``FEED/YYYY-MM-DD.csv``, and
    ``rate_files`` the daily rate documents, of which only those of delivery days
    are read.  Prices are converted at the delivery day's own rate; a product
    without a price or a rate stays on the list with no CAD price.
    """
    listed = reuse(catalog.listed_products(catalog.read_delivered_catalogs(spark, catalogs))
                   .withColumns({"feed": catalog.delivery_feed(), "day": catalog.delivery_day()}))
    days = [row.day for row in listed.select("day").distinct().collect()]
    cross = rates.cross_rates(rates.rate_snapshots(rates.read_rate_documents(spark, rate_files, days)))
    priced = lookup_join(listed, rate_lookup(cross).withColumnRenamed("_rate_day", "day"), "day")
    lists = priced.select("product_id", "product_name", "primary_color", F.col("price").alias("price_inr"),
                          round_cents(F.col("price") * F.col("inr_to_cad")).alias("price_cad"), "feed", "day")
    # Small lists share a task and a long one is split over several, so neither tiny tasks nor huge files come out.
    lists.hint("rebalance", "feed", "day").write.partitionBy("feed", "day").parquet(location)
    return spark.read.schema(PRICE_LISTS).parquet(location).select(*COLUMNS)
