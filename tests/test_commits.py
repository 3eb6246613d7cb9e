"""Merges that leave other buckets alone, and runs that change one table at once."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from tillwise.plans import documents, loads
from tillwise.plans.commits import BucketedTable, CommitLog
from tillwise.session import new_work_dir


def test_one_of_many_writers_gets_a_number(spark):
    log = CommitLog(spark, new_work_dir(spark, "commits"))
    assert log.latest() == (0, {})
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda writer: log.commit(1, {"writer": writer}), range(8)))
    assert won.count(True) == 1 and log.latest() == (1, {"writer": won.index(True)})


def test_updates_at_once_are_all_kept(spark):
    log = CommitLog(spark, new_work_dir(spark, "commits"))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: log.update(lambda state: {"held": [*state.get("held", []), i]}), range(12)))
    version, state = log.latest()
    assert version == 12 and sorted(state["held"]) == list(range(12))


def _keep_newer(stored, incoming):
    return stored.unionByName(incoming).groupBy("k").agg(F.max("v").alias("v"))


def test_a_small_merge_leaves_other_buckets_alone(spark):
    table = BucketedTable(spark, new_work_dir(spark, "buckets"), "k", "k bigint, v bigint", buckets=16)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k bigint, v bigint")
    assert table.read().count() == 0 and table.merge(rows(), _keep_newer) == []
    table.merge(spark.range(1000).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("v")), _keep_newer)
    before = table.log.latest()[1]["folders"]
    assert len(before) == 16
    touched = table.merge(rows((7, 5), (7, 3), (5000, 2)), _keep_newer)
    after = table.log.latest()[1]["folders"]
    assert 1 <= len(touched) <= 2 and {b for b in after if after[b] != before[b]} == set(touched)
    assert {(r.k, r.v) for r in table.read().where("v > 1").collect()} == {(7, 5), (5000, 2)} and table.read().count() == 1001


def test_merges_at_once_lose_nothing(spark):
    location, combined = new_work_dir(spark, "buckets"), []
    table = BucketedTable(spark, location, "k", "k bigint, v bigint", buckets=8)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k bigint, v bigint")
    table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("v")), _keep_newer)
    bucket = lambda k: rows((k, 0)).select(F.pmod(F.xxhash64("k"), F.lit(8))).first()[0]
    other = next(k for k in range(100) if bucket(k) != bucket(1))

    def interrupted(by):
        def combine(stored, incoming):
            combined.append(by)
            if combined.count(by) == 1:  # another run merges customer ``by`` while this one works
                BucketedTable(spark, location, "k", table.schema).merge(rows((by, 9)), _keep_newer)
            return _keep_newer(stored, incoming)
        return combine

    table.merge(rows((1, 5)), interrupted(other))
    table.merge(rows((1, 7)), interrupted(1))
    # Rows are combined again only if the other run changed the same bucket.
    assert combined == [other, 1, 1]
    assert {(r.k, r.v) for r in table.read().where("v > 1").collect()} == {(1, 9), (other, 9)} and table.read().count() == 100


def test_details_say_what_the_last_merge_did(spark):
    # Invented customers for the test.
    rows = lambda *people: spark.createDataFrame([(i, name, None, None, None, None, None, None) for i, name in people],
                                                 ", ".join(f"{c} {'bigint' if c == 'customer_id' else 'string'}" for c in loads.DIM_COLUMNS))
    location = new_work_dir(spark, "details")
    loads.merge_details(spark, location, rows(*[(i, "Ann") for i in range(300)]))
    loads.merge_details(spark, location, rows((1, "Ann"), (2, "Bea"), (900, "Cai")))
    actions = {r.customer_id: r.action for r in loads.read_details(spark, location).collect()}
    assert actions == {i: "kept" for i in range(300)} | {1: "unchanged", 2: "update", 900: "insert"}


def test_two_runs_never_give_an_id_twice(spark, monkeypatch):
    # Invented shoppers for the test.
    warehouse = loads.Warehouse(new_work_dir(spark, "warehouse-two-runs"))
    loads.start_warehouse(spark, warehouse, None)
    attempts = []

    def run(name, meanwhile=None):
        def build(table):
            attempts.append(name)
            mark = table("customers_dim").agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]
            people = spark.createDataFrame([(seq, f"{name}{seq}", name, None, None, None) for seq in range(3)],
                                           "seq bigint, customer_key string, name string, address string, phone string, card_number string")
            numbered = documents.documents.allocate_customer_ids(people, mark)
            if meanwhile and attempts.count(name) == 1:
                meanwhile()
            row = [F.col(c) if c == "customer_id" else F.lit(name if c == "first_name" else None).cast("string").alias(c) for c in loads.DIM_COLUMNS]
            empty = {t: spark.createDataFrame([], s) for t, s in warehouse.TABLES.items()}
            return empty | {"customers_dim": numbered.select(*row)}
        warehouse.load(spark, build)

    run("first", meanwhile=lambda: run("second"))
    given = sorted((r.customer_id, r.first_name) for r in warehouse.rows(spark, "customers_dim").collect())
    assert attempts == ["first", "second", "first"]
    assert given == [(1, "second"), (2, "second"), (3, "second"), (4, "first"), (5, "first"), (6, "first")]
