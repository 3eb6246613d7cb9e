"""Jobs auditing documents, catalog and dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits, marts
from tillwise.plans import sinks
from tillwise.session import new_work_dir
from tillwise.sources import catalog
from tillwise.tables import read_table


def _docs(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "purchase_docs")


def quarantine_invalid_dates(docs: DataFrame, side_table: str) -> DataFrame:
    """Append documents with a missing or impossible date to a side table.

    The documents stay in the marts; the side table only sets them aside.
    """
    sinks.append_parquet(audits.invalid_dates(docs), side_table)
    return docs.sparkSession.read.parquet(side_table)


def invalid_dates_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a missing or impossible date, written to a quarantine side table."""
    return quarantine_invalid_dates(_docs(spark, base_dir), new_work_dir(spark, "quarantine"))


def duplicate_document_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids delivered more than once, with delivery and file counts and whether the copies agree."""
    return audits.duplicate_ids(_docs(spark, base_dir))


def store_id_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose store id does not encode their item count."""
    return audits.store_id_mismatches(marts.distinct_documents(_docs(spark, base_dir), ["store_id", "items"]))


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids listed more than once in the catalog and whether their prices disagree."""
    return audits.catalog_conflicts(catalog.clean_catalog(read_table(spark, base_dir, "product_catalog")))


def email_name_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records whose e-mail local part differs from the name without white space."""
    return audits.email_name_mismatches(_docs(spark, base_dir))


def unknown_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sold that the catalog does not list, with lines, transactions and revenue."""
    docs = marts.distinct_documents(_docs(spark, base_dir), ["items"])
    return audits.unknown_products(docs, read_table(spark, base_dir, "product_catalog"))


def card_number_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card numbers that are missing or not stored as 16 plain digits."""
    return audits.card_number_audit(_docs(spark, base_dir))


def address_region_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose address is missing, spans lines, lacks the region or has a unit."""
    docs = marts.distinct_documents(_docs(spark, base_dir), [marts.customer_fields("address")])
    return audits.address_region_audit(docs)


def short_phone_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones whose digits do not map cleanly to ten digits."""
    docs = marts.distinct_documents(_docs(spark, base_dir), [marts.customer_fields("phone")])
    return audits.short_phone_numbers(docs)


def orphan_fact_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids on documents that the loaded dimension does not contain."""
    docs = _docs(spark, base_dir)
    return audits.orphan_customers(docs, marts.distinct_documents(docs, [marts.customer_fields("id")]),
                                   read_table(spark, base_dir, "loaded_customers_dim"))


def dim_replayed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows appended more than once, with their copy counts."""
    return audits.replayed_dimension_rows(read_table(spark, base_dir, "loaded_customers_dim"))


def customer_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids with several dimension rows and the attributes that differ."""
    return audits.attribute_conflicts(marts.customers_dim(_docs(spark, base_dir)))


def mart_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every batch's fact rows without a key, as the daily load does, and test the loaded marts."""
    location = new_work_dir(spark, "transactions_fact")
    sinks.replace_table(spark, location, marts.fact_rows(_docs(spark, base_dir).dropDuplicates(["batch_file", "id"])))
    return audits.mart_tests(sinks.read_current(spark, location), read_table(spark, base_dir, "loaded_customers_dim"),
                             read_table(spark, base_dir, "product_catalog"))
