"""Jobs computing revenue, customer, product and delivery analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date_key
from tillwise.operators import analytics, as_known, history, marts, predictions, runs
from tillwise.plans.pricing import TRANSACTION_PERIOD
from tillwise.session import reuse
from tillwise.sources import catalog
from tillwise.tables import read_table


def _docs(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "purchase_docs")


def _measures(spark, base_dir) -> DataFrame:
    return analytics.document_measures(marts.distinct_documents(_docs(spark, base_dir), analytics.measure_inputs()))


def _purchases(spark, base_dir) -> DataFrame:
    return analytics.document_purchases(marts.distinct_documents(_docs(spark, base_dir), analytics.purchase_inputs()))


def _fact(spark, base_dir) -> DataFrame:
    return marts.transactions_fact(_docs(spark, base_dir))


def _attributes(spark, base_dir) -> DataFrame:
    return catalog.catalog_attributes(catalog.clean_catalog(read_table(spark, base_dir, "product_catalog")))


def daily_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and items per transaction date and store."""
    return analytics.daily_store_revenue(_measures(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: purchases, items, spend and first and last purchase dates."""
    return analytics.customer_lifetime_value(_measures(spark, base_dir))


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty products with the highest revenue."""
    return analytics.top_products_by_revenue(_fact(spark, base_dir))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per basket size and their share."""
    return analytics.basket_size_distribution(marts.distinct_documents(_docs(spark, base_dir), ["items"]))


def monthly_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: purchases, purchases by returning customers and their share."""
    return analytics.monthly_repeat_rate(_purchases(spark, base_dir))


def revenue_by_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per catalog colour."""
    return analytics.revenue_by_color(_fact(spark, base_dir), _attributes(spark, base_dir))


def brand_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per month, catalog brand and gender."""
    return analytics.brand_monthly_revenue(_fact(spark, base_dir), _attributes(spark, base_dir))


def new_customers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers making their first purchase on each day."""
    return analytics.new_customers_per_day(_purchases(spark, base_dir))


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and the share of each still buying in later months."""
    return analytics.monthly_cohort_retention(_purchases(spark, base_dir))


def rolling_7day_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing revenue per store for every day of its selling period."""
    return analytics.rolling_store_revenue(_fact(spark, base_dir))


def product_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs bought together in at least five baskets."""
    return analytics.product_pair_counts(marts.distinct_documents(_docs(spark, base_dir), ["items"]))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and spend."""
    return analytics.customer_scores(analytics.customer_lifetime_value(_measures(spark, base_dir)))


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar of the transaction period, with each day's number of purchases."""
    return analytics.date_dimension(spark, *TRANSACTION_PERIOD, marts.distinct_documents(_docs(spark, base_dir), ["date"]))


def sales_report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line-item facts with current customer details and catalog attributes, one row per sale."""
    customers = history.current_table(history.current_state(_docs(spark, base_dir)))
    return analytics.sales_report(_fact(spark, base_dir), customers, _attributes(spark, base_dir))


def product_daily_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, transactions and revenue per product and day."""
    return analytics.product_daily_units(marts.transactions_fact(_docs(spark, base_dir), first_lines=True))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The units each product will probably sell in the four weeks after the last sale."""
    daily = product_daily_units(spark, base_dir).withColumn("day", parse_date_key("transaction_date"))
    return predictions.demand_forecast(daily.where("day IS NOT NULL AND product_id IS NOT NULL"))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products for each customer that they haven't bought yet, learned from all customers' purchases."""
    bought = (_fact(spark, base_dir).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times")))
    return predictions.recommendations(reuse(bought))


def load_lag_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily run: documents, distinct ids, replays and the largest date lag."""
    return runs.load_lag_by_run(_docs(spark, base_dir))


def returning_share_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily run: new documents and the share from customers seen in earlier runs."""
    return runs.returning_share_by_run(_docs(spark, base_dir))


def customer_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between each customer's consecutive purchases."""
    return runs.customer_purchase_intervals(_purchases(spark, base_dir))


def customer_history_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase: what was known of the customer's earlier purchases when it was loaded."""
    docs = marts.distinct_documents(_docs(spark, base_dir), [marts.customer_fields("id"), "date", "loaded_at", "items"])
    return as_known.known_at_load(as_known.dated_purchases(docs)).drop("spend")


def approx_daily_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per day (HyperLogLog++)."""
    from tillwise.operators import approx

    return approx.approx_daily_distinct_customers(_purchases(spark, base_dir))


def approx_basket_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket totals per store."""
    from tillwise.operators import approx

    return approx.approx_basket_total_quantiles(_measures(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty best-selling products by units."""
    from tillwise.operators import approx

    return approx.top_units(marts.distinct_documents(_docs(spark, base_dir), ["items"]))


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped into clusters linked by shared card numbers or e-mails."""
    from tillwise.operators import identity
    from tillwise.session import checkpoint_root

    checkpoint_root(spark)
    c = F.col("customer")
    from_docs = _docs(spark, base_dir).select(
        c["id"].alias("customer_id"), c["card_number"].alias("card_number"), c["email"].alias("email"))
    from_dim = read_table(spark, base_dir, "loaded_customers_dim").select("customer_id", "card_number", "email")
    return identity.identity_clusters(from_docs.unionByName(from_dim).distinct())
