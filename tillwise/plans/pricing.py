"""Jobs pricing order lines and auditing prices and rate coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import is_valid_date_key, parse_date_key, rate_file_date
from tillwise.functions.money import decimal_sum, round_cents
from tillwise.operators import marts, pricing
from tillwise.operators.joins import lookup_join
from tillwise.plans import sinks
from tillwise.sources import catalog, rates
from tillwise.session import new_work_dir
from tillwise.tables import read_table

# First and last day of the period in which transactions are dated.
TRANSACTION_PERIOD = ("2024-03-02", "2026-12-31")


def _catalog_prices(spark, base_dir) -> DataFrame:
    return catalog.catalog_prices(catalog.clean_catalog(read_table(spark, base_dir, "product_catalog")))


def _snapshots(spark, base_dir) -> DataFrame:
    return rates.rate_snapshots(read_table(spark, base_dir, "fx_rates"))


def _cross(spark, base_dir) -> DataFrame:
    return rates.cross_rates(_snapshots(spark, base_dir))


def distinct_order_lines(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "order_lines").distinct()


PRICED_COLUMNS = ["seq", "pos", "date", "product_id", "price_inr", "inr_to_cad", "price_cad"]


def price_order_lines(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Priced lines, stored once; the dates and products that left lines
    unpriced are written beside them as ``unpriced_report``."""
    lines = distinct_order_lines(spark, base_dir).select("seq", "pos", "date", "product_id")
    priced = pricing.price_lines(lines, _catalog_prices(spark, base_dir), _cross(spark, base_dir))
    priced.select(*PRICED_COLUMNS).write.parquet(f"{work_dir}/priced_lines")
    stored = spark.read.parquet(f"{work_dir}/priced_lines")
    pricing.unpriced_report(stored).write.parquet(f"{work_dir}/unpriced_report")
    return stored


def priced_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct arriving order line priced in CAD (null when it cannot be priced); the unpriced dates and
    products are reported beside it.
    """
    return price_order_lines(spark, base_dir, new_work_dir(spark, "pricing"))


def missing_rate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of arriving order lines that have no usable rate, with the reason and line count."""
    lines = distinct_order_lines(spark, base_dir)
    per_date = lines.groupBy("date").agg(F.count(F.lit(1)).alias("lines"))
    per_date = per_date.withColumn("_day", parse_date_key("date"))
    snaps = _snapshots(spark, base_dir)
    cross = rates.cross_rates(snaps).select(F.col("rate_date").alias("_day"), "usable")
    joined = lookup_join(per_date, cross, "_day", "left")
    reason = (F.when(F.col("_day").isNull(), F.lit("invalid_date"))
              .when(F.col("usable").isNull(), F.lit("no_document"))
              .otherwise(F.lit("missing_rate")))
    return (joined.where(~F.coalesce(F.col("usable"), F.lit(False)))
            .select("date", "lines", reason.alias("reason")))


def rate_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the transaction period without a usable cross rate, and whether a document exists for them."""
    days = pricing.calendar(spark, *TRANSACTION_PERIOD, name="rate_date")
    cross = _cross(spark, base_dir)
    joined = days.join(cross, "rate_date", "left")
    return (joined.where(~F.coalesce(F.col("usable"), F.lit(False)))
            .select("rate_date", F.col("usable").isNotNull().alias("has_document")))


def price_conversion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket elements whose CAD price differs from the catalog price converted at that day's rate, with a
    reason.
    """
    docs = marts.distinct_documents(read_table(spark, base_dir, "purchase_docs"), ["date", "items"])
    elems = docs.select("id", "date", F.posexplode("items").alias("pos", "item")).select(
        F.col("id").alias("transaction_id"), (F.col("pos") + 1).cast("int").alias("item_position"),
        "date", F.col("item.product_id").alias("product_id"), F.col("item.price").alias("price"))
    priced = pricing.price_lines(elems, _catalog_prices(spark, base_dir), _cross(spark, base_dir))
    reason = (F.when(F.col("price").isNull(), F.lit("no_price"))
              .when(F.col("price_inr").isNull(), F.lit("no_catalog_price"))
              .when(F.col("inr_to_cad").isNull(), F.lit("no_rate"))
              .otherwise(F.lit("mismatch")))
    unequal = ~F.coalesce(F.col("price") == F.col("price_cad"), F.lit(False))
    return priced.where(unequal).select(
        "transaction_id", "item_position", "product_id", "price",
        F.col("price_cad").alias("expected_price"), reason.alias("reason"))


def daily_revenue_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fact revenue in CAD and in euros at that day's rate."""
    fact = marts.transactions_fact(read_table(spark, base_dir, "purchase_docs"))
    fact = fact.where(is_valid_date_key("transaction_date")).withColumn("day", parse_date_key("transaction_date"))
    daily = fact.groupBy("day").agg(decimal_sum("item_price").alias("revenue_cad"))
    cad = _snapshots(spark, base_dir).select(F.col("rate_date").alias("day"), "cad")
    joined = lookup_join(daily, cad, "day", "left")
    eur = F.when((F.col("cad") != 0), F.col("revenue_cad").cast("double") / F.col("cad"))
    return joined.select("day", "revenue_cad", "cad", eur.alias("revenue_eur"))


def price_waiting_lines(spark: SparkSession, location: str, rates: DataFrame) -> None:
    """Price the stored lines that wait for their day's rate; all other lines stay as they are.

    ``rates`` has one row per day with a usable rate: ``rate_date, inr_to_cad,
    rate_fetched_at``.  Lines keep the fetch time of the rate that priced them.
    Running it again changes nothing.
    """
    stored = sinks.read_current(spark, location).withColumn("_day", parse_date_key("date"))
    days = rates.select(F.col("rate_date").alias("_day"), "inr_to_cad", F.col("rate_fetched_at").alias("_fetched"))
    waits = F.col("price_cad").isNull() & F.col("price_inr").isNotNull() & F.col("inr_to_cad").isNotNull()
    priced = lookup_join(stored, days, "_day").select(
        *[F.col(c) for c in ("seq", "pos", "date", "product_id", "arrived_at", "price_inr")],
        F.when(waits, F.col("_fetched")).otherwise(F.col("rate_fetched_at")).alias("rate_fetched_at"),
        F.when(waits, round_cents(F.col("price_inr") * F.col("inr_to_cad"))).otherwise(F.col("price_cad")).alias("price_cad"))
    sinks.replace_table(spark, location, priced)


def price_on_arrival(spark: SparkSession, base_dir: str, location: str, rates: DataFrame) -> None:
    """Store every delivered order line, priced if its day's rate was there when its transaction arrived."""
    arrivals = read_table(spark, base_dir, "order_runs").groupBy("seq").agg(F.min("loaded_at").alias("arrived_at"))
    lines = distinct_order_lines(spark, base_dir).select("seq", "pos", "date", "product_id").join(arrivals, "seq")
    lines = pricing.price_lines(lines, _catalog_prices(spark, base_dir), _cross(spark, base_dir))
    days = rates.select(F.col("rate_date").alias("_day"), "rate_fetched_at")
    in_time = F.col("rate_fetched_at") <= F.col("arrived_at")
    sinks.replace_table(spark, location, lookup_join(lines.withColumn("_day", parse_date_key("date")), days, "_day").select(
        "seq", "pos", "date", "product_id", "arrived_at", "price_inr",
        F.when(in_time, F.col("rate_fetched_at")).alias("rate_fetched_at"), F.when(in_time, F.col("price_cad")).alias("price_cad")))


def late_rate_repricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order lines whose day's rate came only after them, priced once it had."""
    fetched = read_table(spark, base_dir, "fx_rates").groupBy(rate_file_date("file_name").alias("rate_date")).agg(
        F.min("fetched_at").alias("rate_fetched_at"))
    rates = _cross(spark, base_dir).where("usable").join(fetched, "rate_date")
    location = new_work_dir(spark, "priced_lines")
    price_on_arrival(spark, base_dir, location, rates)
    price_waiting_lines(spark, location, rates)
    return sinks.read_current(spark, location).where("price_cad IS NOT NULL AND rate_fetched_at > arrived_at").select(
        "seq", "pos", "date", "product_id", "arrived_at", "rate_fetched_at", "price_cad")
