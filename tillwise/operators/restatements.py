"""Daily revenue that follows late and corrected documents.

A document's contribution to its day is taken back when a later delivery
corrects it, and the new one is added to the day that it now names.  So a load
works on the documents it brings and the days they touch, never on the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import basket_total
from tillwise.schemas import TOTAL_PRICE
from tillwise.session import reuse

FIGURES = ("transactions", "items", "revenue")
#: What each delivery of a document adds to its day.  Of one document, the greatest row is the latest.
CONTRIBUTIONS = ("id string, version struct<loaded_at:timestamp,batch_file:string,date:string,transactions:bigint,"
                 "items:bigint,revenue:decimal(20,2)>")
#: What each load changed in each day, and the day's figures after it.
DAILY_REVENUE = ("load_no bigint, load_day date, transaction_date string, "
                 "transactions_change bigint, items_change bigint, revenue_change decimal(20,2), "
                 "transactions bigint, items bigint, revenue decimal(20,2)")


def contributions(docs: DataFrame) -> DataFrame:
    """``id, version`` of every delivered document."""
    items = F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint")
    return docs.select("id", F.struct(
        "loaded_at", "batch_file", "date", F.when(items > 0, 1).otherwise(0).cast("bigint").alias("transactions"),
        items.alias("items"), F.coalesce(basket_total("items"), F.lit(0)).cast(TOTAL_PRICE).alias("revenue")).alias("version"))


def new_versions(docs: DataFrame, stored: DataFrame, not_before) -> DataFrame:
    """``id, load_day, version, replaced``: each document's last version of each load day, if newer than the stored one.

    ``replaced`` is the version it takes the place of, null for a new document.
    A delivery from before ``not_before`` counts on that day, as the figures of
    earlier load days have been reported.
    """
    load_day = F.greatest(F.to_date("version.loaded_at"), F.lit(not_before).cast("date"))
    delivered = reuse(contributions(docs).groupBy("id", load_day.alias("load_day")).agg(F.max("version").alias("version")))
    known = (stored.join(delivered.select("id").distinct(), "id", "left_semi")
             .groupBy("id").agg(F.max("version").alias("known")))
    newer = delivered.join(known, "id", "left").where("known IS NULL OR version > known")
    before = F.lag("version").over(Window.partitionBy("id").orderBy("load_day"))
    return newer.select("id", "load_day", "version", F.coalesce(before, F.col("known")).alias("replaced"))


def daily_changes(versions: DataFrame, daily_revenue: DataFrame, load_no: int) -> DataFrame:
    """Rows for ``daily_revenue``, one for each load day and transaction date whose figures ``versions`` change."""
    signed = versions.select("load_day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("version").alias("of")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("of")))).alias("c")).where("c.of IS NOT NULL")
    types = dict.fromkeys(FIGURES, "bigint") | {"revenue": TOTAL_PRICE}
    changes = (signed.groupBy("load_day", F.col("c.of.date").alias("transaction_date"))
               .agg(*[F.sum(F.col("c.sign") * F.col(f"c.of.{f}")).cast(types[f]).alias(f"{f}_change") for f in FIGURES])
               .where(" OR ".join(f"{f}_change <> 0" for f in FIGURES)))
    current = current_revenue(daily_revenue).withColumnRenamed("transaction_date", "stored_date")
    so_far = Window.partitionBy("transaction_date").orderBy("load_day")
    after = [(F.coalesce(F.col(f), F.lit(0)) + F.sum(f"{f}_change").over(so_far)).cast(types[f]).alias(f) for f in FIGURES]
    return (changes.join(current, F.col("transaction_date").eqNullSafe(F.col("stored_date")), "left")
            .select(F.lit(load_no).cast("bigint").alias("load_no"), "load_day", "transaction_date",
                    *[f"{f}_change" for f in FIGURES], *after))


def current_revenue(daily_revenue: DataFrame) -> DataFrame:
    """``transaction_date, transactions, items, revenue`` as they stand after all loads."""
    latest = F.max_by(F.struct(*FIGURES), F.struct("load_no", "load_day"))
    return daily_revenue.groupBy("transaction_date").agg(latest.alias("f")).select("transaction_date", "f.*")


def restatements(daily_revenue: DataFrame) -> DataFrame:
    """What each load day changed in each transaction date's figures, and the revenue after it."""
    return (daily_revenue.groupBy("load_day", "transaction_date")
            .agg(F.sum("transactions_change").alias("transactions_change"), F.sum("items_change").alias("items_change"),
                 F.sum("revenue_change").cast(TOTAL_PRICE).alias("revenue_change"),
                 F.max_by("revenue", "load_no").alias("revenue_after"))
            .where(" OR ".join(f"{f}_change <> 0" for f in FIGURES)))
