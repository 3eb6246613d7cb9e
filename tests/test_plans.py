"""Physical plans: no Python evaluation anywhere, narrow scans, and shuffles where expected."""

import importlib
import inspect
import pkgutil

import pytest

import tillwise.plans as plans
from tillwise.plans import pricing as pricing_jobs
from tillwise.operators import marts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _jobs():
    found = []
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name in ("sql", "sinks"):
            continue
        mod = importlib.import_module(f"tillwise.plans.{module.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "base_dir"]:
                found.append((module.name, name, fn))
    return found


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", _jobs(), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_in_plans(spark, small_dir, module, name, fn):
    plan = _plan(fn(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_shuffles_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    plan = _plan(marts.transactions_fact(docs))
    assert plan.count("Exchange") == 1 and "Window" not in plan


def test_lookups_are_broadcast(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet").select("seq", "pos", "date", "product_id")
    from tillwise.operators import pricing as ops

    priced = ops.price_lines(lines, pricing_jobs._catalog_prices(spark, small_dir), pricing_jobs._cross(spark, small_dir))
    assert _plan(priced).count("BroadcastHashJoin") == 2
