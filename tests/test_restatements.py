"""Daily revenue under corrections and replays, and what was known when a purchase was loaded."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import as_known, restatements
from tillwise.plans.restatements import RevenueTables
from tillwise.session import new_work_dir

DOCS = ("id string, date string, items array<struct<product_id:string,price:double>>, customer struct<id:bigint>, "
        "batch_file string, loaded_at timestamp")


def _docs(spark, *rows):
    """Rows of (id, date, prices, load day in May 2025); made up for the tests."""
    return spark.createDataFrame(
        [(i, date, None if prices is None else [("p", p) for p in prices], (1,), f"batch-{day}", dt.datetime(2025, 5, day, 20))
         for i, date, prices, day in rows], DOCS)


@pytest.fixture
def tables(spark):
    tables = RevenueTables(new_work_dir(spark, "revenue-test"))
    tables.create(spark)
    return tables


def _report(spark, tables):
    rows = restatements.restatements(tables.rows(spark, "daily_revenue")).collect()
    return {(r.load_day.day, r.transaction_date): tuple(r)[2:] for r in rows}


def test_a_correction_moves_revenue_between_its_days(spark, tables):
    tables.add(_docs(spark, ("a", "20250501", [1.0, None], 2), ("b", "20250501", [5.0], 2), ("c", None, None, 2)))
    tables.add(_docs(spark, ("a", "20250430", [2.5], 3)))
    assert _report(spark, tables) == {
        (2, "20250501"): (2, 3, Decimal("6.00"), Decimal("6.00")),
        (3, "20250501"): (-1, -2, Decimal("-1.00"), Decimal("5.00")),
        (3, "20250430"): (1, 1, Decimal("2.50"), Decimal("2.50"))}
    newest = tables.rows(spark, "daily_revenue").where("load_no = 2")
    assert {r.transaction_date for r in newest.collect()} == {"20250501", "20250430"}


def test_loading_a_delivery_again_adds_no_rows(spark, tables):
    first, second = _docs(spark, ("a", "20250501", [1.0], 2)), _docs(spark, ("a", "20250501", [3.0], 3), ("b", None, [4.0], 3))
    for docs in (first, second):
        tables.add(docs)
    before = {name: tables.rows(spark, name).count() for name in tables.TABLES}
    for docs in (second, first, first.limit(0)):
        tables.add(docs)
    assert {name: tables.rows(spark, name).count() for name in tables.TABLES} == before


def test_documents_of_an_earlier_load_day_count_on_the_last_one(spark, tables):
    tables.add(_docs(spark, ("a", "20250501", [1.0], 4)))
    tables.add(_docs(spark, ("b", "20250501", [2.0], 3)))
    assert _report(spark, tables) == {(4, "20250501"): (2, 2, Decimal("3.00"), Decimal("3.00"))}


def test_growing_replays_equal_one_load(spark, tables, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/purchase_docs.parquet")
    for end in ("2024-09-01", "2025-06-01", "2028-01-01"):
        tables.add(docs.where(F.col("loaded_at") < end))
    rebuilt = RevenueTables(new_work_dir(spark, "revenue-test"))
    rebuilt.create(spark)
    rebuilt.add(docs)
    a, b = (restatements.restatements(t.rows(spark, "daily_revenue")) for t in (tables, rebuilt))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_customer_with_many_purchases_matches_brute_force(spark):
    made = [(f"t{i}", i * 7919 % 23, i * 104729 % 61) for i in range(150)]  # day, minute of loading; both repeat
    start, epoch = dt.datetime(2025, 5, 1), dt.date(2025, 1, 1)
    rows = [(i, 1, epoch + dt.timedelta(day), start + dt.timedelta(hours=minute), Decimal(day)) for i, day, minute in made]
    purchases = spark.createDataFrame(rows + [("alone", 2, epoch, start, Decimal(9))],
                                      "transaction_id string, customer_id bigint, day date, loaded_at timestamp, spend decimal(20,2)")
    got = {r.transaction_id: (r.known_purchases, r.known_spend, r.last_known_day)
           for r in as_known.known_at_load(purchases).collect()}
    expected = {"alone": (0, 0, None)}
    for i, day, minute in made:
        known = [d for _, d, m in made if m < minute and d <= day]
        expected[i] = (len(known), sum(known), epoch + dt.timedelta(max(known)) if known else None)
    assert got == expected
