"""Per-run delivery metrics and per-customer purchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date_key, run_date
from tillwise.operators.sequences import previous_row
from tillwise.session import reuse


def load_lag_by_run(docs: DataFrame) -> DataFrame:
    """Documents, distinct ids, replays and largest date lag per daily run.

    Everything is computed from one (run, id) aggregate, joined to the per-id
    first run, so no document row is joined directly.
    """
    rows = docs.select("id", run_date("batch_file").alias("run_date"), parse_date_key("date").alias("day"))
    per = reuse(rows.groupBy("run_date", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.datediff("run_date", "day")).alias("_lag")))
    first = per.groupBy("id").agg(F.min("run_date").alias("_first_run"))
    joined = per.join(first, "id")
    return joined.groupBy("run_date").agg(
        F.sum("_rows").cast("bigint").alias("documents"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.when(F.col("run_date") > F.col("_first_run"), F.col("_rows")).otherwise(0)).cast("bigint").alias("replays"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def returning_share_by_run(docs: DataFrame) -> DataFrame:
    """Share of each run's new documents whose customer appeared in an earlier run.

    Documents are counted per (customer, owning run) first; the earliest run of
    each customer is taken from that table, whose size per customer is bounded
    by the number of runs.
    """
    order = F.struct(F.col("loaded_at"), F.col("batch_file"))
    owned = docs.groupBy("id").agg(
        F.min(run_date("batch_file")).alias("run_date"),
        F.min_by(F.col("customer.id"), order).alias("customer_id"))
    per = reuse(owned.groupBy("customer_id", "run_date").agg(F.count(F.lit(1)).alias("_docs")))
    first = (per.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("run_date").alias("_first_run")))
    joined = per.join(first, "customer_id", "left")
    returning = F.when(F.col("customer_id").isNotNull() & (F.col("run_date") > F.col("_first_run")), F.col("_docs"))
    out = joined.groupBy("run_date").agg(
        F.sum("_docs").cast("bigint").alias("documents"),
        F.coalesce(F.sum(returning), F.lit(0)).cast("bigint").alias("returning"))
    return out.select("run_date", "documents", "returning",
                      (F.col("returning") / F.col("documents")).cast("double").alias("returning_share"))


def customer_purchase_intervals(measures: DataFrame) -> DataFrame:
    """Days between consecutive purchases of each customer, in (date, id) order."""
    rows = measures.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull()).select(
        "id", "customer_id", "day")
    with_prev = previous_row(rows, "customer_id", "day", ["id"], ["day"])
    return with_prev.where(F.col("prev_day").isNotNull()).select(
        F.col("id").alias("transaction_id"), "customer_id", "day", F.col("prev_day").alias("previous_day"),
        F.datediff("day", "prev_day").cast("int").alias("gap_days"))
