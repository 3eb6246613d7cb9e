"""Streaming jobs.  Each ``start_*`` returns the running ``StreamingQuery``.

Sinks are exactly-once: file sinks record committed files in their metadata
log, and ``foreachBatch`` sinks write each micro-batch to a folder named by its
batch id, committed by Spark's ``_SUCCESS`` marker and skipped when replayed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import parse_date_key, rate_file_date
from tillwise.functions.money import basket_total, decimal_sum, round_cents
from tillwise.operators import marts
from tillwise.operators.joins import lookup_join
from tillwise.plans import sinks
from tillwise.schemas import DIM_COLUMNS, DOCUMENT, STAGING
from tillwise.session import reuse
from tillwise.sources import raw_json, rates
from tillwise.streaming import batches
from tillwise.streaming.batches import LeveledLog

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Upload only the changes of each micro-batch instead of a full state snapshot.
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

LINE_SCHEMA = "file_name string, line_no bigint, payload binary"
PURCHASE_SCHEMA = T.StructType(DOCUMENT.fields + [T.StructField("batch_file", T.StringType()),
                                                 T.StructField("loaded_at", T.TimestampType())])
ORDER_LINE_SCHEMA = "seq bigint, date string, customer_key string, pos int, product_id string"
RATE_SCHEMA = "file_name string, fetched_at timestamp, base string, rates map<string,double>"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state on disk unless a provider is already chosen."""
    if not spark.conf.get(STATE_PROVIDER, None) or "HDFSBacked" in spark.conf.get(STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    if spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER and spark.conf.get(ROCKSDB_CHANGELOG, None) in (None, "false"):
        spark.conf.set(ROCKSDB_CHANGELOG, "true")


def file_stream(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, oldest first, none skipped for its age."""
    reader = (spark.readStream.schema(schema).option("maxFileAge", "36500d")
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- staging ingest ---------------------------------------------------------------------------

def start_staging_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Ingest raw batch files into staging as they land, all-or-nothing per file.

    Each landing file holds whole batch files (rows ``file_name, line_no,
    payload``).  Every micro-batch is parsed once and validated like a batch
    load; its good documents go to ``output/staging`` and its per-file report to
    ``output/report``.  A file name that an earlier micro-batch already loaded is
    not loaded again.
    """
    root = output.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loaded = LeveledLog(session, f"{root}/loaded", "file_name string", "file_name")
        names = batch.agg(F.min("file_name"), F.max("file_name")).first()
        seen = loaded.before(batch_id).where(F.col("file_name").between(*names))
        batches.write_batch_once(raw_json.parse_lines(lookup_join(batch, seen, "file_name", "left_anti")), f"{root}/parsed", batch_id)
        parsed = batches.read_batch(session, f"{root}/parsed", batch_id)
        report = reuse(raw_json.file_report(parsed))
        batches.write_batch_once(raw_json.staged_documents(parsed, report), f"{root}/staging", batch_id)
        batches.write_batch_once(report, f"{root}/report", batch_id)
        loaded.write(report.where("loadable").select("file_name"), batch_id)

    stream = file_stream(spark, landing, LINE_SCHEMA, max_files)
    return _start(stream.writeStream.foreachBatch(load), checkpoint, available_now)


REPORT_SCHEMA = ("file_name string, lines bigint, blank bigint, bad_lines bigint, first_bad_line bigint, "
                 "documents bigint, repaired_utf8 bigint, loadable boolean")


def read_staging(spark: SparkSession, output: str) -> DataFrame:
    return batches.read_batches(spark, f"{output.rstrip('/')}/staging", STAGING)


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    report = batches.read_batches(spark, f"{output.rstrip('/')}/report", REPORT_SCHEMA)
    return report.where(~F.col("loadable")).select("file_name", "first_bad_line", "bad_lines")


# -- facts, revenue and dimension ---------------------------------------------------------------

def start_fact_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Fact rows of arriving documents; a later delivery of a seen id adds nothing."""
    _use_rocksdb(spark)
    docs = file_stream(spark, landing, PURCHASE_SCHEMA, max_files).dropDuplicates(["id"])
    fact = marts.fact_rows(docs)
    return _start(fact.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, available_now)


def start_daily_revenue(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Daily totals kept current; late documents update old days.

    The totals table has one row per date text, so each micro-batch publishes
    the complete table as a new generation of ``output``.
    """
    _use_rocksdb(spark)
    docs = file_stream(spark, landing, PURCHASE_SCHEMA, max_files).dropDuplicates(["id"])
    rows = docs.where(F.array_size("items") > 0).select(
        F.col("date").alias("transaction_date"), F.array_size("items").alias("n"), basket_total("items").alias("t"))
    totals = rows.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("n").cast("bigint").alias("items"),
        decimal_sum("t").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stamp = f"{sinks.GENERATION_PREFIX}{batch_id:012d}-"
        if any(g.startswith(stamp) for g in sinks.generations(session, output)):
            return  # an earlier attempt of this micro-batch already published
        gen = f"{output.rstrip('/')}/{stamp}{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{gen}/data")
        sinks.mark_ready(session, gen)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_current(spark, output)


def start_dimension_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Customer dimension: each distinct eight-column tuple once over the whole stream."""
    _use_rocksdb(spark)
    docs = file_stream(spark, landing, PURCHASE_SCHEMA, max_files)
    tuples = marts.dimension_rows(docs).dropDuplicates(DIM_COLUMNS)
    return _start(tuples.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, available_now)


PRICED_COLUMNS = ["seq", "pos", "date", "product_id", "price_inr", "inr_to_cad", "price_cad"]
PRICED_SCHEMA = ("seq bigint, pos int, date string, product_id string, price_inr double, inr_to_cad double, "
                 "price_cad double, version bigint")
RATE_DAY_SCHEMA = "rate_date date, inr_to_cad double"


class PricingState:
    """What a pricing stream keeps: the rate of each day that has one, and the lines of days that had none."""

    def __init__(self, spark: SparkSession, output: str):
        root = output.rstrip("/")
        self.versions = f"{root}/versions"
        self.rates = LeveledLog(spark, f"{root}/rates", RATE_DAY_SCHEMA, "rate_date")
        self.waiting = LeveledLog(spark, f"{root}/waiting", WAITING_SCHEMA, "day")


def start_priced_lines(spark: SparkSession, line_landing: str, rate_landing: str, prices: DataFrame,
                       output: str, checkpoint: str, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Price arriving order lines while rate documents arrive too, some days late or never.

    Every line is written as soon as it arrives: priced when its day's usable
    rate is known, otherwise with a null price.  When a day's first usable rate
    arrives later, the lines waiting for that day are read and written again,
    priced; those of other days are left alone.  Rows are versions keyed by
    ``(seq, pos)``; ``read_priced_lines`` keeps the latest, which equals pricing
    all lines against all rates received so far.  No line is ever dropped.
    """
    prices = reuse(prices.select("product_id", "price_inr"))
    lines = file_stream(spark, line_landing, ORDER_LINE_SCHEMA, max_files)
    docs = file_stream(spark, rate_landing, RATE_SCHEMA, max_files)
    tagged = lines.select(F.struct(*lines.columns).alias("line"), F.lit(None).cast(RATE_SCHEMA_STRUCT).alias("rate")) \
        .unionByName(docs.select(F.lit(None).cast(LINE_SCHEMA_STRUCT).alias("line"), F.struct(*docs.columns).alias("rate")))

    def price(rows: DataFrame, days: DataFrame, version: int) -> DataFrame:
        """``rows`` with their prices, and the ``day`` of their date text."""
        priced = lookup_join(rows.withColumn("day", parse_date_key("date")), prices, "product_id")
        priced = lookup_join(priced, days.select(F.col("rate_date").alias("day"), "inr_to_cad"), "day")
        cad = F.when(F.col("price_inr").isNotNull() & F.col("inr_to_cad").isNotNull(),
                     round_cents(F.col("price_inr") * F.col("inr_to_cad")))
        return priced.select(*PRICED_COLUMNS[:-1], cad.alias("price_cad"), F.lit(version).cast("bigint").alias("version"), "day")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = PricingState(session, output)
        if batches.was_written(session, state.versions, batch_id):
            return
        usable = rates.cross_rates(_snapshot_rows(batch.where("rate IS NOT NULL").select("rate.*")).dropDuplicates(["rate_date"])).where("usable")
        known = reuse(state.rates.before(batch_id))
        first = reuse(usable.select("rate_date", "inr_to_cad").join(known, "rate_date", "left_anti"))
        # One row for each day of the calendar at most.
        arrived = [row["rate_date"] for row in first.select("rate_date").collect()]
        late = state.waiting.before(batch_id).where(F.col("day").isin(arrived)) if arrived else session.createDataFrame([], WAITING_SCHEMA)
        priced = reuse(price(batch.where("line IS NOT NULL").select("line.*").distinct(), known.unionByName(first), batch_id))
        # Lines whose day is real but has no usable rate yet wait for it.
        state.waiting.write(priced.where("day IS NOT NULL AND inr_to_cad IS NULL").select("seq", "pos", "date", "product_id", "day"), batch_id)
        state.rates.write(first, batch_id)
        batches.write_batch_once(priced.unionByName(price(late, first, batch_id)).drop("day"), state.versions, batch_id)

    return _start(tagged.writeStream.foreachBatch(process), checkpoint, available_now)


LINE_SCHEMA_STRUCT = "struct<seq:bigint,date:string,customer_key:string,pos:int,product_id:string>"
RATE_SCHEMA_STRUCT = ("struct<file_name:string,fetched_at:timestamp,base:string,rates:map<string,double>>")
WAITING_SCHEMA = "seq bigint, pos int, date string, product_id string, day date"


def read_priced_lines(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every line: one row per ``(seq, pos)``."""
    rows = batches.read_batches(spark, f"{output.rstrip('/')}/versions", PRICED_SCHEMA)
    latest = rows.groupBy("seq", "pos").agg(F.max_by(F.struct(*[F.col(c) for c in PRICED_COLUMNS]), "version").alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in PRICED_COLUMNS])


def _snapshot_rows(docs: DataFrame) -> DataFrame:
    """Rate documents as ``rate_date, inr, cad`` rows, one per document."""
    return docs.select(
        rate_file_date("file_name").alias("rate_date"),
        F.try_element_at("rates", F.lit("inr")).alias("inr"),
        F.try_element_at("rates", F.lit("cad")).alias("cad"),
    ).where(F.col("rate_date").isNotNull())


def read_output(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(output).select(*columns)


def read_waiting_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines still waiting for their day's rate: a real date but no usable rate yet."""
    state = PricingState(spark, output)
    return (state.waiting.rows().join(state.rates.rows().select(F.col("rate_date").alias("day")), "day", "left_anti")
            .select("seq", "pos", "date", "product_id"))
