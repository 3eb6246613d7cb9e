"""Incremental loads: appends, replay guards, merges, history and batch runs.

Tables live in folders under the shared checkpoint root.  Loads only add
files (or a new generation); nothing written earlier is rewritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import run_date
from tillwise.operators import history, marts
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import max_before
from tillwise.plans import sinks
from tillwise.plans.commits import BucketedTable, CommitLog
from tillwise.schemas import (CUSTOMERS_DIM, DIM_COLUMNS, DOCUMENT, DOCUMENT_COLUMNS, FACT_COLUMNS, LOAD_AUDIT, STAGING,
                              TRANSACTIONS_FACT)
from tillwise.session import new_work_dir, reuse
from tillwise.sources import raw_json
from tillwise.tables import read_table

DEV_SCHEMA = "dev"
PROD_SCHEMA = "analytics"


def _docs(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "purchase_docs")


def _table_from(spark: SparkSession, location: str, schema, start: DataFrame | None) -> str:
    """Create a table folder, optionally holding ``start`` as its first rows."""
    sinks.reset_table(spark, location, schema)
    if start is not None:
        sinks.append_to_table(spark, location, start.select(*[f.name for f in schema.fields]))
    return location


# -- dimension appends -------------------------------------------------------

def append_dimension_rows(spark: SparkSession, dim_location: str, docs: DataFrame) -> None:
    """Production incremental load: append the documents' distinct tuples, no key."""
    sinks.append_to_table(spark, dim_location, marts.customers_dim(docs))


def new_dimension_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows not yet in ``target``, comparing all eight columns null-safely."""
    present = target.select(*DIM_COLUMNS).distinct()
    cond = [rows[c].eqNullSafe(present[c]) for c in DIM_COLUMNS]
    return rows.join(present, cond, "left_anti")


def append_new_dimension_rows(spark: SparkSession, dim_location: str, docs: DataFrame) -> None:
    """Replay-safe dimension append: a tuple already present is skipped."""
    target = sinks.read_current(spark, dim_location)
    sinks.append_to_table(spark, dim_location, new_dimension_rows(target, marts.customers_dim(docs)))


def customers_dim_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded dimension after appending the documents' dimension rows, without a key."""
    location = _table_from(spark, new_work_dir(spark, "customers_dim"), CUSTOMERS_DIM,
                           read_table(spark, base_dir, "loaded_customers_dim"))
    append_dimension_rows(spark, location, _docs(spark, base_dir))
    return sinks.read_current(spark, location)


def replay_safe_dim_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded dimension after appending only the tuples it does not hold yet."""
    location = _table_from(spark, new_work_dir(spark, "customers_dim"), CUSTOMERS_DIM,
                           read_table(spark, base_dir, "loaded_customers_dim"))
    append_new_dimension_rows(spark, location, _docs(spark, base_dir))
    return sinks.read_current(spark, location)


# -- development target --------------------------------------------------------

def latest_batch(docs: DataFrame) -> DataFrame:
    """Documents of the greatest run date."""
    with_run = docs.withColumn("_run", run_date("batch_file"))
    latest = with_run.agg(F.max("_run").alias("_latest"))
    return with_run.join(F.broadcast(latest), F.col("_run") == F.col("_latest"), "left_semi").drop("_run")


def publish_dev_marts(docs: DataFrame, schema: str | None = None) -> dict[str, DataFrame]:
    """Views over the latest batch only, replaced on every run."""
    target = sinks.schema_name(schema, DEV_SCHEMA)
    batch = latest_batch(docs)
    return {
        "transactions_fact": sinks.publish_view(marts.transactions_fact(batch), f"{target}_transactions_fact"),
        "customers_dim": sinks.publish_view(marts.customers_dim(batch), f"{target}_customers_dim"),
    }


def dev_latest_batch_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table over the latest run's documents only, published with the dimension as views."""
    return publish_dev_marts(_docs(spark, base_dir))["transactions_fact"]


# -- replay-safe fact appends ------------------------------------------------------

def batch_order(docs: DataFrame) -> DataFrame:
    """``batch_file, batch_rank``: ranks compare like the batches' smallest ``loaded_at``, then their names."""
    first = docs.groupBy("batch_file").agg(F.min("loaded_at").alias("first_loaded"))
    return first.select("batch_file", F.struct("first_loaded", "batch_file").alias("batch_rank"))


def append_new_facts(spark: SparkSession, fact_location: str, docs: DataFrame) -> None:
    """Append the fact rows of one or more batches whose item key is not yet in the target.

    Appending several batches at once adds the rows that appending them one by
    one, in order, would; appending a batch again adds nothing.
    """
    present = sinks.read_current(spark, fact_location).select("transaction_item_id")
    sinks.append_to_table(spark, fact_location, replay_safe_facts(docs).join(present, "transaction_item_id", "left_anti"))


def replay_safe_facts(docs: DataFrame) -> DataFrame:
    """The fact table that batch-by-batch replay-safe appends end with.

    Every item key keeps the row of the earliest batch that holds it, which is
    what appending batches in order while skipping present keys produces; it is
    computed in one pass instead of one job per batch.
    """
    per_batch = docs.dropDuplicates(["batch_file", "id"]).join(batch_order(docs), "batch_file")
    fact = marts.fact_rows(per_batch, carry=["batch_rank"])
    best = fact.groupBy("transaction_item_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in FACT_COLUMNS]), "batch_rank").alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in FACT_COLUMNS])


def replay_safe_fact_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after appending every batch in order, skipping item keys already present."""
    location = _table_from(spark, new_work_dir(spark, "transactions_fact"), TRANSACTIONS_FACT, None)
    append_new_facts(spark, location, _docs(spark, base_dir))
    return sinks.read_current(spark, location)


# -- current customers and history -------------------------------------------------

def current_customers(spark: SparkSession, location: str) -> BucketedTable:
    """The current-customer table at ``location``: each customer's latest details and what orders them."""
    return BucketedTable(spark, location, "customer_id", history.STATE)


def merge_customers(spark: SparkSession, location: str, docs: DataFrame) -> list[str]:
    """Upsert the customers of ``docs`` into the current-customer table stored at ``location``.

    Changed customers are updated and new ones inserted.  Only the buckets of
    the customers in ``docs`` are written anew; their names are returned.
    Readers see the table before or after the merge, never a mixture, and two
    merges at once end as if one had followed the other.
    """
    return current_customers(spark, location).merge(history.current_state(docs), history.merge_states)


def customer_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-customer table of all earlier runs after merging the latest run's documents into it."""
    docs, location = _docs(spark, base_dir), new_work_dir(spark, "current_customers")
    latest = latest_batch(docs)
    merge_customers(spark, location, docs.join(latest.select("batch_file").distinct(), "batch_file", "left_anti"))
    merge_customers(spark, location, latest)
    return history.current_table(current_customers(spark, location).read())


def loaded_customers(spark: SparkSession, location: str) -> BucketedTable:
    """The table of customer details at ``location``, with the ``action`` that each customer's last merge took."""
    return BucketedTable(spark, location, "customer_id", ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in CUSTOMERS_DIM) + ", action string")


def merge_details(spark: SparkSession, location: str, incoming: DataFrame) -> list[str]:
    """Merge the customer details of ``incoming`` into the stored table, by customer id; returns the buckets written."""
    return loaded_customers(spark, location).merge(incoming.select(*DIM_COLUMNS), history.merge_details)


def read_details(spark: SparkSession, location: str) -> DataFrame:
    """The stored customers and what the last merge did to each: insert, update, unchanged, or kept where nothing came in."""
    merged, others = loaded_customers(spark, location).read_by_merge()
    return merged.unionByName(others.withColumn("action", F.lit("kept")))


def merge_into_loaded_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded customers, one row each, after merging the latest details from the purchase documents."""
    location = new_work_dir(spark, "customers")
    merge_details(spark, location, history.one_per_customer(read_table(spark, base_dir, "loaded_customers_dim")))
    merge_details(spark, location, history.current_table(history.current_state(_docs(spark, base_dir))))
    return read_details(spark, location)


def customer_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of each customer's attributes, a new version at every change."""
    return history.customer_history(_docs(spark, base_dir))


# -- daily ELT batch -----------------------------------------------------------------

MARKS = ("file_name string, loaded boolean, documents bigint, dim_rows bigint, fact_rows bigint, "
         "max_id_before bigint, max_id_after bigint")


class Warehouse:
    """The customer dimension, the fact table and the load marks of one target.

    Every load writes its rows of all three tables to one folder, which counts
    once it is committed.  So a load that stops halfway changes nothing, and can
    run again.  A load works from the tables as they stood when it began.  If
    another one commits before it, it works again from the newer tables, so two
    runs never give out the same customer ids or load the same file.
    """

    TABLES = {"customers_dim": CUSTOMERS_DIM, "transactions_fact": TRANSACTIONS_FACT, "load_marks": MARKS}

    def __init__(self, root: str, schema: str = PROD_SCHEMA):
        self.staging = sinks.table_path(root, schema, "staging_raw_data")
        self.loads = sinks.table_path(root, schema, "loads")

    def _log(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.loads}/_commits")

    def _rows(self, spark: SparkSession, table: str, loads: list[str]) -> DataFrame:
        return spark.read.schema(self.TABLES[table]).parquet(*[f"{self.loads}/{load}/{table}" for load in loads])

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows that all finished loads appended to ``table``."""
        return self._rows(spark, table, self._log(spark).latest()[1]["loads"])

    def load(self, spark: SparkSession, build: Callable[[Callable[[str], DataFrame]], dict[str, DataFrame]]) -> None:
        """Append the rows that ``build`` returns for all three tables.

        ``build`` gets a function that reads a table as it stands, and runs
        again if another load commits first.
        """
        def append(state: dict) -> dict:
            held, load = state.get("loads", []), f"load-{uuid.uuid4().hex}"
            for name, rows in build(lambda table: self._rows(spark, table, held)).items():
                rows.write.parquet(f"{self.loads}/{load}/{name}")
            return {"loads": [*held, load]}

        self._log(spark).update(append)


def start_warehouse(spark: SparkSession, warehouse: Warehouse, dimension: DataFrame | None) -> None:
    """Create the tables of a new warehouse, the dimension starting from ``dimension`` when given."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in Warehouse.TABLES.items()}
    if dimension is not None:
        tables["customers_dim"] = dimension.select(*DIM_COLUMNS)
    warehouse.load(spark, lambda _: tables)


def run_batches(spark: SparkSession, warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load raw batch files and append their marts rows; returns the warehouse's fact rows.

    Each distinct ``file_name`` is one daily batch, taken in name order.  The
    staging table is reset, then each file loads all-or-nothing; a batch whose
    documents have a null id or repeat an id of the same batch is rejected as a
    whole.  For every accepted batch its distinct dimension tuples and its fact
    rows are appended, and the customer-id high-water marks before and after the
    batch are recorded.  A file that an earlier run loaded is passed over.  All
    batches are processed by the same few jobs, so a backfill of many days costs
    no more jobs than a single day.
    """
    warehouse.load(spark, lambda table: batch_tables(spark, warehouse.staging, table, lines))
    return warehouse.rows(spark, "transactions_fact")


def batch_tables(spark: SparkSession, staging: str, table: Callable[[str], DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """What ``run_batches`` appends to each table of a warehouse that ``table`` reads."""
    from tillwise.plans.sources import load_into_staging

    start = F.lit(int(table("customers_dim").agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]))
    done = table("load_marks").where("loaded").select("file_name")
    loaded = load_into_staging(spark, lookup_join(lines, done, "file_name", "left_anti"), staging, reset=True)
    staged = loaded.staging
    id_check = staged.groupBy("file_name", "id").agg(F.count(F.lit(1)).alias("_n"))
    bad_batches = reuse(id_check.where(F.col("id").isNull() | (F.col("_n") > 1))
                        .select("file_name").distinct())
    # One file may hold all documents, so rows are never brought together by file.
    accepted = lookup_join(staged, bad_batches, "file_name", "left_anti")
    tuples = marts.dimension_rows(accepted, carry=["file_name"]).distinct()

    # One row for each file; those that were rejected have no documents among the accepted ones.
    documents = accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("documents"),
                                                  F.sum(F.coalesce(F.array_size("items"), F.lit(0))).alias("fact_rows"))
    customers = tuples.groupBy("file_name").agg(F.count(F.lit(1)).alias("dim_rows"), F.max("customer_id").alias("_max"))
    files = (loaded.report.select("file_name", "loadable").join(bad_batches.withColumn("_bad", F.lit(True)), "file_name", "left")
             .join(documents, "file_name", "left").join(customers, "file_name", "left"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    marks = max_before(files, "file_name", "_max", "_before").select(
        "file_name", (F.col("loadable") & F.col("_bad").isNull()).alias("loaded"), *map(count, ("documents", "dim_rows", "fact_rows")),
        F.greatest("_before", start).cast("bigint").alias("max_id_before"),
        F.greatest("_before", "_max", start).cast("bigint").alias("max_id_after"))
    return {"customers_dim": tuples.select(*DIM_COLUMNS), "transactions_fact": marts.fact_rows(accepted), "load_marks": marks}


def run_batch_file(spark: SparkSession, warehouse: Warehouse, lines: DataFrame, file_name: str) -> DataFrame:
    """The daily run for one newly landed batch file."""
    return run_batches(spark, warehouse, lines.where(F.col("file_name") == file_name))


def run_elt_day(spark: SparkSession, base_dir: str, warehouse: Warehouse) -> DataFrame:
    """One daily run end to end: build and publish the day's documents, load the
    published batch file through staging, and append both marts.

    Returns the fact rows in the warehouse.  The warehouse must exist
    (``start_warehouse``); its dimension supplies the high-water mark.  The day
    loads as a whole or not at all, however many part files it was written in.
    If another run commits first, the documents are built again, with customer
    ids above those it gave.
    """
    from tillwise.plans.documents import build_documents, publish

    def build(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        published = publish(build_documents(spark, base_dir, new_work_dir(spark, "build"), dimension=table("customers_dim")))
        return batch_tables(spark, warehouse.staging, table, raw_json.read_published_batch(spark, f"{published}/data"))

    warehouse.load(spark, build)
    return warehouse.rows(spark, "transactions_fact")


def _loaded_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """A new warehouse that starts from the loaded dimension."""
    warehouse = Warehouse(new_work_dir(spark, "warehouse"))
    start_warehouse(spark, warehouse, read_table(spark, base_dir, "loaded_customers_dim"))
    return warehouse


def daily_elt_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every raw batch file as a daily batch and append both marts; returns the fact rows appended."""
    return run_batches(spark, _loaded_warehouse(spark, base_dir), read_table(spark, base_dir, "batch_lines"))


def daily_batch_single_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each batch file's daily run loaded, and the customer-id marks before and after it.

    The newest file runs by itself against the warehouse that the earlier ones, loaded together, left.
    """
    warehouse, lines = _loaded_warehouse(spark, base_dir), read_table(spark, base_dir, "batch_lines")
    newest = lines.agg(F.max("file_name")).first()[0]
    run_batches(spark, warehouse, lines.where(F.col("file_name") < newest))
    run_batch_file(spark, warehouse, lines, newest)
    return warehouse.rows(spark, "load_marks")


def elt_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh warehouse started from the loaded dimension, then one daily run."""
    return run_elt_day(spark, base_dir, _loaded_warehouse(spark, base_dir))


# -- resumable loads --------------------------------------------------------------------

ATTEMPTS = "attempts"


class LoadLog:
    """Staging attempts and the audit log of a resumable loader.

    Each resume writes the staging rows of all its pending files as one
    attempt folder, committed atomically by Spark's ``_SUCCESS`` marker.  A
    'started' audit row precedes the attempt and a 'committed' or 'failed' row
    follows it; if the job stops in between, the next run finds the committed
    attempt and records its outcome instead of loading the files again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit = f"{self.root}/load_audit"
        self.attempts = f"{self.root}/{ATTEMPTS}"

    def start(self, audit_rows: DataFrame | None) -> None:
        _table_from(self.spark, self.audit, LOAD_AUDIT, audit_rows)

    def audit_rows(self) -> DataFrame:
        return sinks.read_current(self.spark, self.audit)

    def _committed_attempts(self) -> list[str]:
        fs, hpath = sinks._fs(self.spark, self.attempts)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                      if fs.exists(s.getPath().suffix("/_SUCCESS")))

    def staging(self) -> DataFrame:
        names = self._committed_attempts()
        if not names:
            return self.spark.createDataFrame([], STAGING)
        return self.spark.read.parquet(*[f"{self.attempts}/{n}" for n in names]).select(
            *[f.name for f in STAGING.fields])

    def reconcile(self) -> None:
        """Record the outcome of attempts that committed without a final audit row."""
        names = self._committed_attempts()
        if not names:
            return
        paths = [f"{self.attempts}/{n}/_outcome" for n in names]
        paths = [p for p in paths if sinks.table_exists_path(self.spark, p)]
        if not paths:
            return
        outcomes = self.spark.read.parquet(*paths)
        audit = self.audit_rows()
        finished = audit.where(F.col("status").isin("committed", "failed")).select("run_id")
        missing = outcomes.join(finished, "run_id", "left_anti")
        now = F.current_timestamp()
        sinks.append_to_table(self.spark, self.audit, missing.select(
            "run_id", "file_name", "started_at", now.alias("finished_at"), "status", "rows_loaded"))


def pending_files(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Files of ``lines`` without a committed attempt; audit rows of absent files are ignored."""
    files = lines.select("file_name").distinct()
    committed = audit.where(F.col("status") == "committed").select("file_name").distinct()
    return files.join(committed, "file_name", "left_anti")


def resume_loads(spark: SparkSession, log: LoadLog, lines: DataFrame, stop_before_finish: bool = False) -> DataFrame:
    """Load every pending file once, all-or-nothing, recording each attempt.

    Returns one row per file loaded by this call: ``file_name, loaded,
    rows_loaded``.  ``stop_before_finish`` leaves out the final audit rows, as
    a job stopped after the load but before its last step would.
    """
    log.reconcile()
    audit = log.audit_rows()
    base = int(audit.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0])
    started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # One row per pending file with a run id of its own above all earlier ones, stored so that the ids stay as they are.
    runs = reuse(pending_files(lines, audit).select(
        (F.monotonically_increasing_id() + F.lit(base + 1)).alias("run_id"), "file_name",
        F.lit(started_at).cast("timestamp").alias("started_at")))
    if runs.isEmpty():
        return spark.createDataFrame([], "file_name string, loaded boolean, rows_loaded bigint")
    sinks.append_to_table(spark, log.audit, runs.select(
        "run_id", "file_name", "started_at", F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit("started").alias("status"), F.lit(None).cast("bigint").alias("rows_loaded")))

    todo = lookup_join(lines, runs, "file_name", "left_semi")
    name = f"attempt-{started_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    attempt = f"{log.attempts}/{name}"
    parsed_path = f"{log.root}/work/{name}_parsed"
    raw_json.parse_lines(todo).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    report = raw_json.file_report(parsed)
    outcome = report.join(runs, "file_name").select(
        "run_id", "file_name", "started_at",
        F.when(F.col("loadable"), F.lit("committed")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("loadable"), F.col("documents")).cast("bigint").alias("rows_loaded"))
    # The outcome goes in first; the staging rows are then added to the same
    # folder, whose _SUCCESS marker commits both at once.
    outcome.write.parquet(f"{attempt}/_outcome")
    raw_json.staged_documents(parsed, report).write.mode("append").parquet(attempt)
    if not stop_before_finish:
        log.reconcile()
    result = spark.read.parquet(f"{attempt}/_outcome")
    return result.select("file_name", (F.col("status") == "committed").alias("loaded"),
                         F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))


def resume_batch_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the batch files without a committed attempt, recording each attempt in the audit log."""
    log = LoadLog(spark, new_work_dir(spark, "resumable_load"))
    log.start(read_table(spark, base_dir, "load_audit"))
    return resume_loads(spark, log, read_table(spark, base_dir, "batch_lines"))


# -- archive ------------------------------------------------------------------------------

def archived_batches(spark: SparkSession, archive: str) -> DataFrame:
    """``batch_file`` of every batch whose append committed."""
    names = _committed_appends(spark, archive)
    if not names:
        return spark.createDataFrame([], "batch_file string")
    return spark.read.parquet(*[f"{archive}/manifest/{n}" for n in names])


def _committed_appends(spark: SparkSession, archive: str) -> list[str]:
    fs, hpath = sinks._fs(spark, f"{archive}/manifest")
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if fs.exists(s.getPath().suffix("/_SUCCESS")))


def archive_batches(docs: DataFrame, archive: str) -> None:
    """Append the documents of batches not yet archived as new JSON-lines files.

    One append writes a new data folder, in which every batch has files of its
    own, then a manifest naming its batch files; the manifest's commit marker
    commits the append.  Batches already in a committed manifest are skipped,
    and earlier folders are never touched, so replaying an append or rerunning
    after a stop adds nothing twice.  Batches are written in their order of
    first load, and a large one is spread over several tasks.
    """
    spark = docs.sparkSession
    name = f"append-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    fresh = docs.join(archived_batches(spark, archive), "batch_file", "left_anti")
    batches = fresh.select("batch_file").distinct()
    # With a stated number, few rows in many batches aren't put together into one task, which would open every file.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = fresh.join(batch_order(docs), "batch_file").repartitionByRange(tasks, "batch_rank", "id")
    sinks.write_json_lines(rows.select(*DOCUMENT_COLUMNS, "batch_file"), f"{archive}/data/{name}",
                           mode="errorifexists", folder_per=["batch_file"], in_place=True)
    batches.write.parquet(f"{archive}/manifest/{name}")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    names = _committed_appends(spark, archive)
    if not names:
        return spark.createDataFrame([], DOCUMENT)
    reader = spark.read.schema(DOCUMENT).option("mode", "FAILFAST").option("recursiveFileLookup", True)
    return reader.json([f"{archive}/data/{n}" for n in names]).select(*DOCUMENT_COLUMNS)


def archive_batches_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every delivered batch to a JSON-lines archive; returns the archive read back."""
    archive = new_work_dir(spark, "archive")
    archive_batches(_docs(spark, base_dir), archive)
    return read_archive(spark, archive)
