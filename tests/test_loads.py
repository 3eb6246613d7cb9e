"""Incremental loads: replay guards, merges, history, daily batches, resumes, archive."""

import datetime as dt

from pyspark.sql import functions as F

from tillwise.operators import marts
from tillwise.plans import loads, sinks
from tillwise.schemas import CUSTOMERS_DIM, FACT_COLUMNS, TRANSACTIONS_FACT
from tillwise.session import new_work_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_safe_facts_equal_batch_by_batch_appends(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    order = loads.batch_order(docs).orderBy("batch_rank").collect()
    location = new_work_dir(spark, "fact-replay")
    sinks.reset_table(spark, location, TRANSACTIONS_FACT)
    groups = [order[i:i + 150] for i in range(0, len(order), 150)]
    for group in groups:
        names = [r.batch_file for r in group]
        loads.append_new_facts(spark, location, docs.where(F.col("batch_file").isin(names)))
    stepwise = sinks.read_current(spark, location)
    assert _same(stepwise.select(*FACT_COLUMNS), loads.replay_safe_facts(docs))
    loads.append_new_facts(spark, location, docs.where(F.col("batch_file").isin([r.batch_file for r in groups[0]])))
    assert sinks.read_current(spark, location).count() == stepwise.count()
    assert _same(loads.replay_safe_facts(docs), marts.transactions_fact(docs))


def test_dimension_append_rerun_adds_nothing(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/purchase_docs.parquet")
    dim = spark.read.parquet(f"{odd_dir}/loaded_customers_dim.parquet")
    location = new_work_dir(spark, "dim-replay")
    sinks.reset_table(spark, location, CUSTOMERS_DIM)
    sinks.append_to_table(spark, location, dim)
    loads.append_new_dimension_rows(spark, location, docs)
    once = sinks.read_current(spark, location).count()
    loads.append_new_dimension_rows(spark, location, docs)
    assert sinks.read_current(spark, location).count() == once
    plain = new_work_dir(spark, "dim-plain")
    sinks.reset_table(spark, plain, CUSTOMERS_DIM)
    loads.append_dimension_rows(spark, plain, docs)
    loads.append_dimension_rows(spark, plain, docs)
    assert sinks.read_current(spark, plain).count() == 2 * marts.customers_dim(docs).count()


def test_daily_batches_reject_whole_files(spark):
    # Invented raw batch files for the test: f2 repeats an id, f3 has a null id.
    def line(i, cust):
        return (f'{{"id": "{i}", "date": "20240302", "store_id": 12001, "items": [{{"product_id": "p", "price": 1.0}}], '
                f'"customer": {{"id": {cust}, "name": "A B"}}}}').encode()

    rows = [("f1", 1, line("a", 11)), ("f1", 2, line("b", 12)),
            ("f2", 1, line("c", 13)), ("f2", 2, line("c", 13)),
            ("f3", 1, b'{"id": null, "items": []}'), ("f4", 1, line("a", 14))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, payload binary")
    warehouse = loads.Warehouse(new_work_dir(spark, "warehouse-test"))
    dim = spark.createDataFrame([(10, "x", "y", None, None, None, None, None)], CUSTOMERS_DIM)
    loads.start_warehouse(spark, warehouse, dim)
    fact = loads.run_batches(spark, warehouse, lines)
    assert sorted(r.transaction_item_id for r in fact.collect()) == ["a-1", "a-1", "b-1"]
    marks = {r.file_name: (r.loaded, r.max_id_after) for r in warehouse.rows(spark, "load_marks").collect()}
    assert marks == {"f1": (True, 12), "f2": (False, 12), "f3": (False, 12), "f4": (True, 14)}
    assert warehouse.rows(spark, "customers_dim").count() == 4
    # Loaded files are passed over when they come again; the next file starts from the marks they left.
    assert loads.run_batches(spark, warehouse, lines).count() == 3
    later = spark.createDataFrame([("f5", 1, line("z", 12)), ("f6", 1, line("y", 99))], lines.schema)
    assert loads.run_batch_file(spark, warehouse, later, "f5").count() == 4
    last = warehouse.rows(spark, "load_marks").where("file_name = 'f5'").first()
    assert (last.documents, last.dim_rows, last.fact_rows, last.max_id_before, last.max_id_after) == (1, 1, 1, 14, 14)


def test_a_load_that_stops_halfway_changes_nothing(spark):
    warehouse = loads.Warehouse(new_work_dir(spark, "warehouse-stop"))
    loads.start_warehouse(spark, warehouse, None)
    load = sinks.new_generation(spark, warehouse.loads)
    spark.createDataFrame([(1, "x", "y", None, None, None, None, None)], CUSTOMERS_DIM).write.parquet(f"{load}/customers_dim")
    assert warehouse.rows(spark, "customers_dim").count() == 0


def test_resume_after_a_stop_loads_nothing_twice(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/batch_lines.parquet")
    audit = spark.read.parquet(f"{odd_dir}/load_audit.parquet")
    stopped = loads.LoadLog(spark, new_work_dir(spark, "resume-stopped"))
    stopped.start(audit)
    first = loads.resume_loads(spark, stopped, lines, stop_before_finish=True)
    assert first.count() > 0
    rerun = loads.resume_loads(spark, stopped, lines).collect()
    # Only files that failed are tried again, and they load nothing.
    assert rerun and all(not r.loaded and r.rows_loaded == 0 for r in rerun)
    clean = loads.LoadLog(spark, new_work_dir(spark, "resume-clean"))
    clean.start(audit)
    loads.resume_loads(spark, clean, lines)
    assert _same(stopped.staging(), clean.staging())
    keys = stopped.staging().groupBy("file_name", "line_no", "element").count().where("count > 1")
    assert keys.count() == 0
    statuses = stopped.audit_rows().where(F.col("run_id") > audit.agg(F.max("run_id")).first()[0])
    assert statuses.where("status = 'started'").count() == statuses.where("status != 'started'").count()
    assert all(not r.loaded for r in loads.resume_loads(spark, clean, lines).collect())


def test_archive_appends_never_repeat(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    archive = new_work_dir(spark, "archive-test")
    batches = [r.batch_file for r in docs.select("batch_file").distinct().orderBy("batch_file").collect()]
    loads.archive_batches(docs.where(F.col("batch_file").isin(batches[:100])), archive)
    loads.archive_batches(docs, archive)
    loads.archive_batches(docs, archive)
    back = loads.read_archive(spark, archive)
    assert _same(back, docs.select("id", "date", "store_id", "items", "customer"))
    # No file holds documents of two batches, and no batch was written by two appends.
    files = (spark.read.option("recursiveFileLookup", True).text(f"{archive}/data").select("_metadata.file_path").distinct()
             .select(F.regexp_extract("file_path", "(append-[^/]+)/batch_file=([^/]+)/[^/]+$", 1).alias("append"),
                     F.regexp_extract("file_path", "(append-[^/]+)/batch_file=([^/]+)/[^/]+$", 2).alias("batch")))
    appends = files.groupBy("batch").agg(F.count_distinct("append").alias("n")).collect()
    assert len(appends) == len(batches) and all(r.batch and r.n == 1 for r in appends)


def test_dev_views_hold_only_the_latest_batch(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    views = loads.publish_dev_marts(docs)
    latest = loads.latest_batch(docs)
    assert _same(spark.table("dev_transactions_fact"), marts.transactions_fact(latest))
    assert _same(views["customers_dim"], marts.customers_dim(latest))
    assert latest.select(F.countDistinct(F.regexp_extract("batch_file", "run_date=([0-9-]+)", 1))).first()[0] == 1


def test_one_day_end_to_end(spark, small_dir):
    warehouse = loads.Warehouse(new_work_dir(spark, "warehouse-day"))
    loads.start_warehouse(spark, warehouse, spark.read.parquet(f"{small_dir}/loaded_customers_dim.parquet"))
    fact = loads.run_elt_day(spark, small_dir, warehouse)
    from tillwise.plans import documents as doc_jobs

    built = doc_jobs.build_transactions(spark, small_dir)
    expected = marts.fact_rows(built.withColumn("loaded_at", F.current_timestamp()))
    assert _same(fact.select(*FACT_COLUMNS), expected.select(*FACT_COLUMNS))
    marks = warehouse.rows(spark, "load_marks").agg(F.max("max_id_after")).first()[0]
    assert marks == built.agg(F.max("customer.id")).first()[0]


def test_schema_routing():
    assert sinks.schema_name("  marts ", "analytics") == "marts"
    assert sinks.schema_name(None, "analytics") == "analytics"
    assert sinks.schema_name("   ", "dev") == "dev"
    assert sinks.table_path("/w/", "marts", "customers_dim") == "/w/marts/customers_dim"


def test_published_json_lines_keep_text_and_nulls(spark):
    # Invented document for the test.
    doc = [("a1", None, 12001, [("P1", None)], (5, "Zoé Côté", None, "1 rue A, Québec", None, None))]
    from tillwise.schemas import DOCUMENT

    df = spark.createDataFrame(doc, DOCUMENT)
    location = new_work_dir(spark, "publish-test")
    first = sinks.publish_json_lines(df, location)
    second = sinks.publish_json_lines(df.withColumn("id", F.lit("a2")), location)
    assert sinks.current_generation(spark, location) == second != first
    text = "".join(r.value for r in spark.read.text(f"{second}/data").collect())
    assert "Zoé Côté" in text and "\\u00e9" not in text
    assert '"date":null' in text and '"price":null' in text
    back = sinks.read_current(spark, location, fmt="json", schema=DOCUMENT).collect()
    assert [r.id for r in back] == ["a2"] and back[0].customer.name == "Zoé Côté"


def test_documents_of_one_file_stay_spread(spark):
    """A day's batch may be one file, so its documents must not meet in one task for sharing a file name.  These are made up."""
    payload = '{"id": "%d", "date": "20240301", "store_id": 1, "items": [{"product_id": "p", "price": 1.5}], "customer": {"id": 7}}'
    lines = spark.createDataFrame([("day", n, (payload % n).encode()) for n in range(40)], "file_name string, line_no bigint, payload binary")
    warehouse = loads.Warehouse(new_work_dir(spark, "one-file"))
    loads.start_warehouse(spark, warehouse, None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        fact = loads.batch_tables(spark, warehouse.staging, lambda table: warehouse.rows(spark, table), lines)["transactions_fact"]
        assert "hashpartitioning(file_name" not in fact._jdf.queryExecution().executedPlan().toString()
        assert fact.count() == 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
