"""Erasing the details of customers who haven't been seen for long."""

from pathlib import Path

from tillwise.operators import marts
from tillwise.plans.retention import CustomerTables
from tillwise.session import new_work_dir


def _same(a, b):
    return a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_erasure_keeps_sales_and_leaves_no_copy(spark, odd_dir):
    docs, dim = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("purchase_docs", "loaded_customers_dim"))
    location = new_work_dir(spark, "retention-test")
    tables = CustomerTables(spark, location)
    tables.store(dim, docs)
    months = set(tables.log.latest()[1]["months"].values())
    assert tables.erase_expired(365) == []

    assert _same(marts.transactions_fact(tables.documents()), marts.transactions_fact(docs))
    assert _same(tables.dimension().groupBy("customer_id").count(), dim.groupBy("customer_id").count())
    erased = tables.documents().groupBy("customer.id").agg({"loaded_at": "max", "customer.name": "count"}).toDF("id", "last", "names")
    newest = docs.agg({"loaded_at": "max"}).first()[0]
    for row in erased.where("id IS NOT NULL").collect():
        assert row.names == 0 or (newest - row.last).days < 365 or (newest - row.last).total_seconds() == 365 * 86400
    state = tables.log.latest()[1]
    assert months & set(state["months"].values())  # newer months stay as they were
    stored = {f"{p.parent.relative_to(location)}" for p in Path(location).rglob("*.parquet")}
    assert stored == {state["dimension"], *state["months"].values()}

    before = tables.dimension().collect(), tables.documents().count()
    left = CustomerTables(spark, location).erase_expired(365)  # a later run doesn't delete what it didn't write
    assert left and all(Path(folder).exists() for folder in left)
    assert sorted(before[0], key=str) == sorted(tables.dimension().collect(), key=str) and before[1] == tables.documents().count()
