"""Daily EUR-based exchange-rate documents and the INR-to-CAD cross rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import rate_file_date


def read_rate_documents(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Read a folder of ``YYYY-MM-DD.json`` documents such as ``{"eur": {"inr": 90.0}}``.

    Returns ``(file_name, fetched_at, base, rates)`` like the stored rate table;
    the date comes from each file's name.  With ``days``, only the files of these
    days are opened: Spark checks the names when it lists the folder.
    """
    raw = spark.read.schema("eur map<string,double>").option("multiLine", True).json(path)
    if days is not None:
        raw = raw.where(F.col("_metadata.file_name").isin([f"{day:%Y-%m-%d}.json" for day in days]))
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit("eur").alias("base"),
        F.col("eur").alias("rates"),
    )


def rate_snapshots(fx: DataFrame) -> DataFrame:
    """One row per date with a document: ``rate_date``, ``inr`` and ``cad``.

    Repeated identical documents count once; nothing is carried between days.
    """
    one = fx.groupBy("file_name").agg(F.min_by("rates", "fetched_at").alias("rates"))
    return one.select(
        rate_file_date("file_name").alias("rate_date"),
        F.try_element_at("rates", F.lit("inr")).alias("inr"),
        F.try_element_at("rates", F.lit("cad")).alias("cad"),
    ).where(F.col("rate_date").isNotNull())


def cross_rates(snapshots: DataFrame) -> DataFrame:
    """``inr_to_cad = cad / inr`` per date; null when either is missing or inr is 0."""
    ratio = F.when(F.col("inr") != 0, F.col("cad") / F.col("inr"))
    return snapshots.select(
        "rate_date",
        ratio.alias("inr_to_cad"),
        ratio.isNotNull().alias("usable"),
    )


def currency_rates(documents: DataFrame) -> DataFrame:
    """``rate_date, currency, per_eur, to_cad`` for every currency that a day's rate document lists.

    ``to_cad`` goes through the euro; it is null where the document has no rate
    for either currency.
    """
    listed = documents.select(rate_file_date("file_name").alias("rate_date"), F.try_element_at("rates", F.lit("cad")).alias("cad"),
                              F.explode("rates").alias("currency", "per_eur"))
    return listed.select("rate_date", "currency", "per_eur",
                         F.when(F.col("per_eur") != 0, F.col("cad") / F.col("per_eur")).alias("to_cad"))
