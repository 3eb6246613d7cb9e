"""Jobs building the day's purchase documents from order lines and shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import contacts
from tillwise.functions.money import basket_total, decimal_sum
from tillwise.operators import documents, pricing
from tillwise.plans import sinks
from tillwise.plans.pricing import _catalog_prices, _cross
from tillwise.schemas import DOCUMENT, DOCUMENT_COLUMNS
from tillwise.session import checkpoint_root, new_work_dir, reuse
from tillwise.tables import read_table, table_exists


def loaded_dimension(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The loaded customer dimension, or None before the first run."""
    path = f"{base_dir.rstrip('/')}/loaded_customers_dim.parquet"
    return spark.read.parquet(path) if table_exists(spark, path) else None


def max_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer-id high-water mark of the loaded dimension (0 when it is empty or missing)."""
    dim = loaded_dimension(spark, base_dir)
    if dim is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("max_customer_id"))
    return documents.max_customer_id(dim)


def _shoppers(spark, base_dir) -> DataFrame:
    return documents.distinct_shoppers(read_table(spark, base_dir, "shopper_records"))


def allocate_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer id of every arriving transaction: known keys share one, new customers get gap-free ids above
    the high-water mark.
    """
    people = reuse(_shoppers(spark, base_dir))
    high = documents.high_water_mark(loaded_dimension(spark, base_dir))
    customers = documents.allocate_customer_ids(people, high)
    return documents.ids_per_seq(people, customers).select("seq", "customer_key", "customer_id")


def returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer key: the details of its earliest transaction, its transaction count and whether later ones
    changed.
    """
    return documents.returning_customers(read_table(spark, base_dir, "shopper_records"))


def regional_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper addresses in Quebec without a suite or apartment, put on one line."""
    people = _shoppers(spark, base_dir)
    return people.where(contacts.is_regional_address("address")).select(
        "seq", "customer_key", contacts.one_line_address("address").alias("address_line"))


def derived_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's e-mail derived from the name without white space."""
    return _shoppers(spark, base_dir).select("seq", "name", contacts.email_from_name("name").alias("email"))


def customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's first and last name, split on single spaces."""
    return _shoppers(spark, base_dir).select(
        "seq", contacts.name_part("name", 1).alias("first_name"), contacts.name_part("name", 2).alias("last_name"))


def nest_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ordered basket per arriving transaction, exact repeats once."""
    return documents.nest_baskets(read_table(spark, base_dir, "order_lines"))


def _priced_order_lines(spark, base_dir) -> DataFrame:
    lines = read_table(spark, base_dir, "order_lines")
    return reuse(pricing.price_lines(lines, _catalog_prices(spark, base_dir), _cross(spark, base_dir)))


def build_documents(spark: SparkSession, base_dir: str, work_dir: str,
                    dimension: DataFrame | None = None) -> DataFrame:
    """Build and store the day's documents; list the unpriced lines.

    The documents are written once to ``work_dir/documents`` before anything
    else reads them, so the allocated ids are fixed even if the dimension
    grows afterwards.  The documents' lines without a CAD price are written to
    ``work_dir/unpriced_lines``, each once.
    ``dimension`` overrides the loaded dimension that gives the high-water mark.
    """
    priced = _priced_order_lines(spark, base_dir)
    dim = dimension if dimension is not None else loaded_dimension(spark, base_dir)
    high = documents.high_water_mark(dim)
    built = documents.build_documents(priced, read_table(spark, base_dir, "shopper_records"), high)
    built.write.parquet(f"{work_dir}/documents")
    stored = spark.read.parquet(f"{work_dir}/documents")
    unpriced = priced.where(F.col("price_cad").isNull()).select(
        "seq", "pos", "date", "product_id", "price_inr", "inr_to_cad").distinct()
    unpriced.join(stored, "seq", "left_semi").write.parquet(f"{work_dir}/unpriced_lines")
    return stored


def build_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's nested, priced documents with allocated customer ids; also published as JSON lines, with
    unpriced lines listed.
    """
    built = build_documents(spark, base_dir, new_work_dir(spark, "build"))
    publish(built)
    return built


def publish(built: DataFrame) -> str:
    """Replace the published JSON-lines batch with ``built``; returns the batch's folder."""
    return sinks.publish_json_lines(built.select(*DOCUMENT_COLUMNS), publish_location(built.sparkSession))


def publish_location(spark: SparkSession) -> str:
    """The fixed location where the day's batch is published."""
    return f"{checkpoint_root(spark)}/tillwise/published/transactions"


def publish_batch_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the day's documents as one JSON-lines batch; returns the batch read back."""
    batch = publish(build_documents(spark, base_dir, new_work_dir(spark, "build")))
    return sinks.read_json_lines(spark, f"{batch}/data", DOCUMENT)


def daily_build_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the documents of every daily run; returns what each run built and the customer ids it gave.

    A transaction belongs to the first run that delivered it.  All runs are
    built together, and each run's documents are JSON lines in a folder of its own.
    """
    work = new_work_dir(spark, "build-runs")
    runs = read_table(spark, base_dir, "order_runs").groupBy("seq").agg(F.min("run_date").alias("run_date"))
    people = reuse(_shoppers(spark, base_dir).join(runs, "seq"))
    customers = documents.customers_by_run(people, documents.high_water_mark(loaded_dimension(spark, base_dir)))
    built = documents.nested_documents(_priced_order_lines(spark, base_dir), documents.ids_per_seq(people, customers))
    built.join(people.select("seq", "run_date"), "seq").write.parquet(f"{work}/documents")
    stored = spark.read.parquet(f"{work}/documents")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sinks.write_json_lines(stored.select(*DOCUMENT_COLUMNS, "run_date").repartitionByRange(tasks, "run_date", "id"),
                           f"{work}/published", folder_per=["run_date"])
    given = customers.groupBy(F.col("first_run").alias("run_date")).agg(
        F.count(F.lit(1)).alias("new"), F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id"))
    return stored.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.size("items")).alias("lines"),
        decimal_sum(basket_total("items")).alias("total_cad")).join(given, "run_date", "left").select(
        "run_date", "documents", F.coalesce("new", F.lit(0)).cast("bigint").alias("new_customers"), "first_id", "last_id",
        "lines", "total_cad")
