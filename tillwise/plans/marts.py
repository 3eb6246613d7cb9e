"""Jobs building the customer dimension, the fact table and their helper models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import marts
from tillwise.tables import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_docs")


def transactions_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item fact: one row per basket element of each document (first delivery per id), with its item key and
    basket total.
    """
    return marts.transactions_fact(_docs(spark, base_dir))


def flattened_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per basket element, keeping its 0-based position in the basket."""
    return marts.flattened_items(_docs(spark, base_dir))


def customers_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension: each distinct combination of id, split name, e-mail, phone, extension, address and
    card once.
    """
    return marts.customers_dim(_docs(spark, base_dir))


def phone_extensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the phone extension, the text after the first lower-case x when two or more characters
    follow.
    """
    return marts.phone_extensions(_docs(spark, base_dir))


def phone_without_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the phone laid out as AAA-BBB-CCCC from all its ASCII digits, extension digits included.
    """
    return marts.phone_without_extension(_docs(spark, base_dir))


def phone_with_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the phone laid out from the digits before the first lower-case x ('--' without one)."""
    return marts.phone_with_extension(_docs(spark, base_dir))


def format_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the normalised phone, from the digits before an x-marked extension or from all digits."""
    return marts.format_phone(_docs(spark, base_dir))


def fact_from_flat_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table built from flattened rows with windows (for flat inputs)."""
    return marts.fact_from_flat_items(marts.flattened_items(_docs(spark, base_dir)))
