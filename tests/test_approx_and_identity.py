"""Approximate aggregates against exact answers, and identity clusters against union-find."""

from pyspark.sql import functions as F

from tillwise.operators import identity
from tillwise.plans import analytics


def test_distinct_customers_within_five_percent(spark, odd_dir):
    approx = analytics.approx_daily_distinct_customers(spark, odd_dir)
    measures = analytics._measures(spark, odd_dir).where(F.col("day").isNotNull())
    exact = measures.groupBy("day").agg(F.countDistinct("customer_id").alias("exact"))
    joined = approx.join(exact, "day", "full").collect()
    for r in joined:
        assert r.exact is not None and r.distinct_customers is not None
        if r.exact <= 1:
            assert r.distinct_customers == r.exact
        else:
            assert abs(r.distinct_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_error(spark, odd_dir):
    got = {r.store_id: r for r in analytics.approx_basket_total_quantiles(spark, odd_dir).collect()}
    measures = analytics._measures(spark, odd_dir).where(
        F.col("store_id").isNotNull() & F.col("total").isNotNull() & (F.col("size") > 0))
    per_store = {}
    for r in measures.select("store_id", F.col("total").cast("double").alias("t")).collect():
        per_store.setdefault(r.store_id, []).append(r.t)
    assert set(per_store) == set(got)

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        need = q * len(values)
        for i, v in enumerate(values):
            if i + 1 >= need:
                return v
        return values[-1]

    for store, values in per_store.items():
        values.sort()
        row = got[store]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert exact(values, q - 0.01) <= v <= exact(values, q + 0.01)


def test_top_units_are_the_largest(spark, odd_dir):
    top = analytics.approx_top_products(spark, odd_dir).collect()
    docs = analytics.marts.distinct_documents(analytics._docs(spark, odd_dir), ["items"])
    exact = (docs.select(F.explode("items.product_id").alias("p")).where(F.col("p").isNotNull())
             .groupBy("p").count().orderBy(F.desc("count"), "p").collect())
    assert len(top) == 20
    assert [(r.product_id, r.units) for r in top] == [(r.p, float(r["count"])) for r in exact[:20]]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_clusters_follow_chains(spark):
    # Invented contact rows for the test: a long chain alternating card and mail links.
    rows = []
    for i in range(1, 40):
        if i % 2:
            digits = f"{i:016d}"
            rows.append((i, digits, None))
            rows.append((i + 1, " ".join(digits[k:k + 4] for k in range(0, 16, 4)), None))
        else:
            rows.append((i, None, f"User{i}@Example.com"))
            rows.append((i + 1, None, f"user{i}@example.com"))
    rows += [(100, "1234", "x@y"), (101, "1234", None), (102, None, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, card_number string, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    nodes = {r[0] for r in rows}
    pairs = [(i, i + 1) for i in range(1, 40)]
    roots = _union_find(pairs, nodes)
    sizes = {}
    for n, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}
