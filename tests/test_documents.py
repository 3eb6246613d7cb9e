"""Customer id allocation and document building."""

from pyspark.sql import functions as F

from tillwise.operators import documents
from tillwise.plans import documents as jobs
from tillwise.session import new_work_dir


def test_gap_free_ids_in_first_seq_order(spark):
    # Invented shopper rows for the test.
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "c"), (5, None), (6, "b"), (7, None)]
    shoppers = spark.createDataFrame([(s, k, "N", "A", "P", "C") for s, k in rows],
                                     "seq bigint, customer_key string, name string, address string, phone string, card_number string")
    customers = documents.allocate_customer_ids(shoppers, 41)
    per_seq = documents.ids_per_seq(shoppers, customers)
    got = {r.seq: r.customer_id for r in per_seq.collect()}
    assert got == {1: 42, 2: 43, 3: 42, 4: 44, 5: 45, 6: 43, 7: 46}


def test_bucketed_numbering_equals_row_number(spark):
    df = spark.range(0, 50000).select((F.col("id") * 7 + (F.col("id") % 13) * 3).alias("k"))
    numbered = documents.number_in_order(df, "k", 100, "n")
    from pyspark.sql import Window

    expected = df.select("k", (F.lit(100) + F.row_number().over(Window.orderBy("k"))).alias("n"))
    assert numbered.select("k", "n").exceptAll(expected).count() == 0


def test_allocation_is_contiguous_and_repeatable(spark, odd_dir):
    a = jobs.allocate_customer_ids(spark, odd_dir).cache()
    high = jobs.max_customer_id(spark, odd_dir).first()[0]
    ids = a.select("customer_id").distinct()
    stats = ids.agg(F.min("customer_id"), F.max("customer_id"), F.count("*")).first()
    assert stats[0] == high + 1 and stats[1] - stats[0] + 1 == stats[2]
    again = jobs.allocate_customer_ids(spark, odd_dir)
    assert a.exceptAll(again).count() == 0


def test_built_documents_follow_the_producer(spark, odd_dir):
    docs = jobs.build_transactions(spark, odd_dir).cache()
    assert docs.where(F.col("store_id") != F.concat(F.lit("1200"), F.size("items").cast("string")).cast("int")).count() == 0
    assert docs.where(F.col("id") != F.md5(F.col("seq").cast("string"))).count() == 0
    emails = docs.where(F.col("customer.name").isNotNull()).where(
        F.col("customer.email") != F.concat(F.regexp_replace("customer.name", r"(?U)\s+", ""), F.lit("@email.com")))
    assert emails.count() == 0
    assert docs.where(F.col("customer.address").contains("\n")).count() == 0


def test_unpriced_list_holds_the_documents_lines_once(spark, odd_dir):
    work = new_work_dir(spark, "unpriced-test")
    docs = jobs.build_documents(spark, odd_dir, work)
    listed = spark.read.parquet(f"{work}/unpriced_lines")
    unpriced = docs.select("seq", F.explode("items").alias("item")).where("item.price is null")
    assert listed.count() > 0 and listed.distinct().count() == listed.count()
    assert listed.select("seq", "product_id").exceptAll(unpriced.select("seq", "item.product_id")).count() == 0
    assert unpriced.count() == listed.count()


def test_missing_dimension_counts_as_zero(spark, tmp_path):
    assert jobs.max_customer_id(spark, str(tmp_path)).first()[0] == 0


def test_one_very_large_value_leaves_numbering_spread(spark):
    rows = spark.range(20_000).select("id").union(spark.createDataFrame([(2**60,)], "id bigint")).repartition(4)
    # Partitions as small as these would otherwise be put together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = documents.number_in_order(rows, "id", 0, "n")
        assert numbered.where("id < 20000 AND n != id + 1 OR id >= 20000 AND n != 20001").count() == 0
        assert numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 5_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
