"""Revenue, customer and product analytics over purchase documents.

Where a measure is per document (revenue, items, dates) it is computed on the
document row itself, without exploding baskets.  Per-customer and per-product
results are aggregated first (partial aggregation combines hot keys map-side)
and only the small aggregated tables are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import date_key_after, day_span, iso_date, month_key, parse_date_key
from tillwise.functions.money import basket_total, decimal_sum
from tillwise.operators.marts import customer_fields
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import sum_before
from tillwise.schemas import TOTAL_PRICE
from tillwise.session import reuse

PAIR_MIN_BASKETS = 5
TOP_PRODUCTS = 20


def purchase_inputs() -> list:
    """What ``document_purchases`` needs of each document: no baskets."""
    return [customer_fields("id"), "date"]


def document_purchases(distinct_docs: DataFrame) -> DataFrame:
    """Per document: customer id, date text and day."""
    return distinct_docs.select("id", F.col("customer.id").alias("customer_id"), "date", parse_date_key("date").alias("day"))


def measure_inputs() -> list:
    """What ``document_measures`` needs of each document: its basket's size and total, not the basket."""
    return [*purchase_inputs(), "store_id", ("size", F.array_size("items")), ("total", basket_total("items"))]


def document_measures(distinct_docs: DataFrame) -> DataFrame:
    """Per document: customer id, date text and day, store, item count, basket total."""
    return distinct_docs.select(
        "id", F.col("customer.id").alias("customer_id"), "date", parse_date_key("date").alias("day"),
        "store_id", F.coalesce("size", F.lit(0)).alias("n_items"), "size", "total")


def daily_store_revenue(measures: DataFrame) -> DataFrame:
    rows = measures.where(F.col("size") > 0)
    return rows.groupBy(F.col("date").alias("transaction_date"), "store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("n_items").cast("bigint").alias("items"),
        decimal_sum("total").alias("revenue"),
    )


def customer_lifetime_value(measures: DataFrame) -> DataFrame:
    rows = measures.where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("n_items").cast("bigint").alias("items"),
        F.coalesce(decimal_sum("total"), F.lit(0).cast(TOTAL_PRICE)).alias("spend"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Per product id: units and revenue (partial aggregation first)."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), decimal_sum("item_price").alias("revenue"))


def top_products_by_revenue(fact: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    totals = product_totals(fact.where(F.col("product_id").isNotNull())).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast(TOTAL_PRICE)))
    top = totals.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "units")


def basket_size_distribution(distinct_docs: DataFrame) -> DataFrame:
    sizes = distinct_docs.groupBy(F.array_size("items").cast("int").alias("n_items")).agg(
        F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy())
    return sizes.select("n_items", "transactions", (F.col("transactions") / total).cast("double").alias("share"))


def _dated_customers(measures: DataFrame) -> DataFrame:
    return measures.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())


def monthly_repeat_rate(measures: DataFrame) -> DataFrame:
    """A document is a repeat unless it is its customer's first in (date, id) order,
    so repeats per month are documents minus first documents; no join of documents."""
    rows = reuse(_dated_customers(measures).select("customer_id", "day"))
    per_month = rows.groupBy(month_key("day").alias("month")).agg(F.count(F.lit(1)).alias("transactions"))
    firsts = rows.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    new_per_month = firsts.groupBy(month_key("first_day").alias("month")).agg(F.count(F.lit(1)).alias("_new"))
    joined = per_month.join(new_per_month, "month", "left")
    repeats = F.col("transactions") - F.coalesce(F.col("_new"), F.lit(0))
    return joined.select("month", "transactions", repeats.cast("bigint").alias("repeat_transactions"),
                         (repeats / F.col("transactions")).cast("double").alias("repeat_rate"))


def revenue_by_color(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    totals = product_totals(fact)
    colours = attributes.select("product_id", "primary_color")
    joined = lookup_join(totals, colours, "product_id", "left")
    return joined.groupBy("primary_color").agg(
        F.sum("units").cast("bigint").alias("units"), decimal_sum("revenue").alias("revenue"))


def brand_monthly_revenue(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    dated = fact.withColumn("_day", parse_date_key("transaction_date")).where(F.col("_day").isNotNull())
    per = dated.groupBy(month_key("_day").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("_units"), decimal_sum("item_price").alias("_rev"))
    joined = lookup_join(per, attributes.select("product_id", "product_brand", "gender"), "product_id", "left")
    return joined.groupBy("month", "product_brand", "gender").agg(
        F.sum("_units").cast("bigint").alias("units"), decimal_sum("_rev").alias("revenue"))


def new_customers_per_day(measures: DataFrame) -> DataFrame:
    firsts = _dated_customers(measures).groupBy("customer_id").agg(F.min("day").alias("first_day"))
    return firsts.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_customers"))


def monthly_cohort_retention(measures: DataFrame) -> DataFrame:
    """Cohorts by first month; activity from distinct (customer, month) pairs, so a
    customer contributes at most one row per month to the join."""
    rows = _dated_customers(measures).select("customer_id", F.trunc("day", "month").alias("m"))
    active_months = reuse(rows.distinct())
    cohorts = active_months.groupBy("customer_id").agg(F.min("m").alias("cm"))
    sizes = cohorts.groupBy("cm").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active_months.join(cohorts, "customer_id")
    offset = F.months_between("m", "cm").cast("int")
    active = joined.groupBy("cm", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active"))
    out = active.join(sizes, "cm")
    return out.select(month_key("cm").alias("cohort"), "month_offset", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def rolling_store_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue per store for every day of its selling period.

    Works on the (store, day) totals, whose size is bounded by stores times
    calendar days; each store's calendar is generated with ``sequence``.
    """
    dated = fact.withColumn("day", parse_date_key("transaction_date")).where(
        F.col("day").isNotNull() & F.col("store_id").isNotNull())
    daily = reuse(dated.groupBy("store_id", "day").agg(decimal_sum("item_price").alias("_rev")))
    spans = daily.groupBy("store_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    cal = spans.select("store_id", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = cal.join(daily, ["store_id", "day"], "left").withColumn(
        "day_revenue", F.coalesce("_rev", F.lit(0).cast(TOTAL_PRICE)))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(-(days - 1), 0)
    return full.select("store_id", "day", "day_revenue",
                       F.sum("day_revenue").over(w).cast(TOTAL_PRICE).alias("revenue_7d"))


def product_pair_counts(distinct_docs: DataFrame, min_baskets: int = PAIR_MIN_BASKETS) -> DataFrame:
    """Baskets containing each unordered product pair, for pairs in >= ``min_baskets``.

    Pairs are formed inside each basket with array functions: the work per
    basket is bounded by the basket's own size, and counts are combined
    map-side before the exchange.
    """
    products = F.array_sort(F.array_distinct(F.filter(F.col("items.product_id"), lambda p: p.isNotNull())))
    reduced = distinct_docs.select(products.alias("p")).where(F.size("p") > 1)
    pairs = reduced.select(F.explode(F.flatten(F.transform(
        "p", lambda a, i: F.transform(F.slice("p", i + 2, F.size("p")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    ))).alias("pair"))
    counts = pairs.groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)


def product_daily_units(fact: DataFrame) -> DataFrame:
    """Per day and product: units, transactions and revenue, from a fact table that marks first lines."""
    return fact.groupBy("transaction_date", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("first_line").alias("transactions"),
        decimal_sum("item_price").alias("revenue"))


SCORES = 5  # customers are scored from 1 to this


def customer_scores(lifetime: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer with a dated purchase, each scored from 1 (worst) to 5.

    A score is one more than the fifths of all customers that are strictly
    worse.  So it only takes the four values at which each score begins, found
    from one row per distinct value; equal values always score alike.
    """
    dated = lifetime.where(F.col("last_date").isNotNull())
    latest = F.lit(dated.agg(F.max("last_date")).first()[0]).cast("date")
    rows = reuse(dated.select(
        "customer_id", day_span("last_date", latest).cast("int").alias("recency_days"),
        F.col("transactions").alias("frequency"), F.col("spend").alias("monetary")))
    customers = rows.count()

    def score(better: Column) -> Column:
        values = sum_before(rows.groupBy(better.alias("v")).agg(F.count(F.lit(1)).alias("n")), "v", "n", "worse")
        starts = values.agg(*[F.min(F.when(F.col("worse") * SCORES >= k * customers, F.col("v"))).alias(f"s{k}")
                              for k in range(1, SCORES)]).first()
        reached = [F.when(better >= F.lit(start), 1).otherwise(0) for start in starts if start is not None]
        return sum(reached, F.lit(1)).cast("int")

    return rows.select("*", score(-F.col("recency_days")).alias("r_score"), score(F.col("frequency")).alias("f_score"),
                       score(F.col("monetary")).alias("m_score"))


def date_dimension(spark: SparkSession, start: str, end: str, distinct_docs: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates) with its texts, its offset and its number of purchases."""
    purchases = distinct_docs.groupBy(F.col("date").alias("date_key")).agg(F.count(F.lit(1)).alias("transactions"))
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(0), day_span(first, last))).alias("day_offset"))
    keyed = days.select("day_offset", date_key_after(first, "day_offset").alias("date_key"))
    return keyed.join(purchases, "date_key", "left").select(
        "date_key", iso_date("date_key").alias("iso_date"), "day_offset",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))


def sales_report(fact: DataFrame, customers: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every fact row with its customer's current details and its product's catalog attributes.

    ``customers`` has one row per customer id and ``attributes`` one per product,
    so no sale is multiplied.
    """
    people = customers.select(F.col("customer_id").alias("_cid"), "first_name", "last_name", "email", "address")
    joined = fact.join(people, fact["customer_id"] == people["_cid"], "left")
    joined = lookup_join(joined, attributes.withColumnRenamed("product_id", "_pid"), F.col("product_id") == F.col("_pid"))
    return joined.select(
        "transaction_item_id", "transaction_id", parse_date_key("transaction_date").alias("day"), "store_id", "customer_id",
        "first_name", "last_name", "email", "address", "product_id", "product_brand", "gender", "primary_color", "item_price")
