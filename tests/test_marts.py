"""The fact and dimension marts on the worked batch, their laws, and their plans."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.operators import analytics, documents, marts
from tillwise.schemas import DOCUMENT

LOADED = dt.datetime(2024, 3, 5, 1, 0, 0)


def _batch(spark):
    # Invented purchase documents for the test.
    docs = [
        ("t1", "20240302", 12002, [("P1", 10.1), ("P2", 5.25)],
         (1, "Marie Tremblay", "MarieTremblay@email.com", "1 rue A, Laval, QC", "+1 (450) 555-0142 x123", "0000000000000001")),
        ("t2", "20240303", 12001, [("P1", 10.2)],
         (1, "Marie Tremblay", "MarieTremblay@email.com", "1 rue A, Laval, QC", "+1 (450) 555-0142 x123", "0000000000000001")),
        ("t3", "20240303", 12003, [("P3", 0.1), ("P3", 0.1), ("P2", 5.3)],
         (2, "Jean Luc Côté", "JeanLucCôté@email.com", "2 rue B, Lévis, QC", "819.555.0177x5", "0000000000000002")),
        ("t4", "20240304", 12000, [],
         (3, "Zoé", "Zoé@email.com", "3 rue C, Québec", None, "0000000000000003")),
        ("t5", None, None, None, (4, None, None, None, "", None)),
    ]
    df = spark.createDataFrame(docs, DOCUMENT)
    return df.withColumn("batch_file", F.lit("b1")).withColumn("loaded_at", F.lit(LOADED))


def test_customers_dim_worked_batch(spark):
    rows = marts.customers_dim(_batch(spark)).collect()
    got = sorted((r.customer_id, r.first_name, r.last_name, r.phone, r.extension) for r in rows)
    assert got == [
        (1, "Marie", "Tremblay", "450-555-0142", "123"),
        (2, "Jean", "Luc", "819-555-0177", None),
        (3, "Zoé", "", None, None),
        (4, None, None, "--", None),
    ]


def test_transactions_fact_worked_batch(spark):
    rows = marts.transactions_fact(_batch(spark)).collect()
    got = sorted((r.transaction_item_id, r.product_id, str(r.item_price), str(r.total_price)) for r in rows)
    assert got == [
        ("t1-1", "P1", "10.10", "15.35"), ("t1-2", "P2", "5.25", "15.35"), ("t2-1", "P1", "10.20", "10.20"),
        ("t3-1", "P3", "0.10", "5.50"), ("t3-2", "P3", "0.10", "5.50"), ("t3-3", "P2", "5.30", "5.50"),
    ]


def test_daily_units_count_a_basket_once_without_grouping_by_transaction(spark):
    # Invented baskets: a product twice, a missing product twice, and one transaction delivered twice.
    again = [("P1", 1.0), (None, 2.0), ("P1", 1.5), (None, None)]
    docs = spark.createDataFrame([(i, "20240303", 12004, items, (1, None, None, None, None, None))
                                  for i, items in (("t-1", again), ("t-1", again), ("t-2", [("P2", None), ("P1", 3.0)]))], DOCUMENT)
    fact = marts.transactions_fact(docs.withColumn("batch_file", F.lit("b1")).withColumn("loaded_at", F.lit(LOADED)), first_lines=True)
    daily = analytics.product_daily_units(fact)
    got = {r.product_id: (r.units, r.transactions, r.revenue) for r in daily.collect()}
    assert got == {"P1": (3, 2, Decimal("5.50")), None: (2, 1, Decimal("2.00")), "P2": (1, 1, None)}
    keys = [line for line in daily._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys=" in line]
    assert keys and not any("transaction_id" in line for line in keys)


def test_fact_laws_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/purchase_docs.parquet")
    fact = marts.transactions_fact(docs).cache()
    distinct = marts.distinct_documents(docs, ["items"])
    expected_rows = distinct.select(F.sum(F.coalesce(F.array_size("items"), F.lit(0)))).first()[0]
    assert fact.count() == expected_rows
    assert fact.select("transaction_item_id").distinct().count() == expected_rows
    sums = fact.groupBy("transaction_id").agg(F.sum("item_price").alias("s"), F.first("total_price").alias("t"))
    assert sums.where(~F.col("s").eqNullSafe(F.col("t"))).count() == 0
    window_form = marts.fact_from_flat_items(marts.flattened_items(docs))
    assert window_form.exceptAll(fact).count() == 0 and fact.exceptAll(window_form).count() == 0
    fact.unpersist()


def test_nest_then_flatten_round_trips(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    nested = documents.nest_baskets(lines)
    flat = nested.select("seq", F.explode("items").alias("i")).select("seq", "i.pos", "i.product_id")
    distinct = lines.select("seq", "pos", "product_id").distinct()
    assert flat.exceptAll(distinct).count() == 0 and distinct.exceptAll(flat).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_rows_need_no_exchange(spark):
    plan = _plan(marts.fact_rows(_batch(spark)))
    assert "Exchange" not in plan and "Window" not in plan


def test_dimension_has_no_join(spark, small_dir):
    plan = _plan(marts.customers_dim(spark.read.parquet(f"{small_dir}/purchase_docs.parquet")))
    assert "Join" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    plan = _plan(marts.phone_extensions(docs))
    assert "items" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_prices_keep_cents(spark):
    row = marts.flattened_items(_batch(spark)).where("transaction_id = 't3'").orderBy("item_id").first()
    assert row.item_price == Decimal("0.10") and row.item_id == 0
