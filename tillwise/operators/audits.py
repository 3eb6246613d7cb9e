"""Data-quality audits over documents, catalog and dimension rows.

Each audit is one aggregation (partial before the exchange) or one filter over
already distinct rows, so hot keys are combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import contacts
from tillwise.functions.dates import is_valid_date_key
from tillwise.functions.money import decimal_sum, item_price, store_id_for
from tillwise.schemas import DIM_ATTRIBUTES, DIM_COLUMNS

CARD_DIGITS = 16


def invalid_dates(docs: DataFrame) -> DataFrame:
    """Documents whose date is null or not a real ``yyyyMMdd`` day."""
    order = F.struct(F.col("loaded_at"), F.col("batch_file"))
    per_id = docs.groupBy("id").agg(F.min_by("date", order).alias("date"), F.min("batch_file").alias("batch_file"))
    return per_id.where(~is_valid_date_key("date")).select("id", "date", "batch_file")


def duplicate_ids(docs: DataFrame) -> DataFrame:
    """Ids delivered more than once, with file count and a content check."""
    content = F.struct("date", "store_id", "items", "customer")
    agg = docs.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_file").alias("files"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        "id", "deliveries", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def store_id_mismatches(distinct_docs: DataFrame) -> DataFrame:
    count = F.array_size("items").cast("int")
    rows = distinct_docs.select("id", "store_id", count.alias("item_count"),
                                store_id_for(count).alias("expected_store_id"))
    return rows.where(~F.col("store_id").eqNullSafe(F.col("expected_store_id")))


def catalog_conflicts(clean_catalog: DataFrame) -> DataFrame:
    agg = clean_catalog.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("price")).alias("prices"),
    )
    return agg.where(F.col("listings") > 1).select(
        "product_id", "listings", "prices", (F.size("prices") > 1).alias("price_conflict"))


def email_name_mismatches(docs: DataFrame) -> DataFrame:
    c = F.col("customer")
    rows = docs.select(c["id"].alias("customer_id"), c["name"].alias("name"), c["email"].alias("email")).distinct()
    expected = contacts.strip_white_space("name")
    local = F.regexp_extract("email", r"(?s)^(.*)@[^@]*$", 1)
    bad = (F.col("email").isNull() | F.col("name").isNull() | ~F.col("email").contains("@")
           | (local != expected))
    return rows.where(bad).select("customer_id", "name", "email", expected.alias("expected_local"))


def unknown_products(distinct_docs: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    from tillwise.operators.joins import lookup_join

    elems = distinct_docs.select("id", F.explode("items").alias("item")).select(
        "id", F.col("item.product_id").alias("product_id"), item_price(F.col("item.price")).alias("price"))
    elems = elems.where(F.col("product_id").isNotNull())
    per_doc = elems.groupBy("product_id", "id").agg(F.count(F.lit(1)).alias("_n"), decimal_sum("price").alias("_r"))
    known = catalog_ids.select("product_id").distinct()
    unknown = lookup_join(per_doc, known, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("transactions"),
        decimal_sum("_r").alias("revenue"),
    )


def card_number_audit(docs: DataFrame) -> DataFrame:
    c = F.col("customer")
    pairs = docs.select(c["id"].alias("customer_id"), c["card_number"].alias("card_number")).distinct()
    card = F.col("card_number")
    plain = card.rlike(rf"^[0-9]{{{CARD_DIGITS}}}\z")
    compact = F.regexp_replace(card, "[ -]", "")
    issue = (F.when(card.isNull() | (card == ""), F.lit("missing"))
             .when(compact.rlike(rf"^[0-9]{{{CARD_DIGITS}}}\z"), F.lit("formatted"))
             .otherwise(F.lit("length")))
    digits = F.coalesce(F.length(F.regexp_replace(card, "[^0-9]", "")), F.lit(0)).cast("int")
    return pairs.where(~F.coalesce(plain, F.lit(False))).select(
        "customer_id", "card_number", issue.alias("issue"), digits.alias("digits"))


def address_region_audit(distinct_docs: DataFrame) -> DataFrame:
    a = F.col("customer.address")
    reason = (F.when(a.isNull(), F.lit("missing"))
              .when(a.contains("\n"), F.lit("multiline"))
              .when(~contacts.has_region(a), F.lit("region"))
              .when(contacts.has_unit(a), F.lit("unit")))
    rows = distinct_docs.select(F.col("id").alias("transaction_id"), a.alias("address"), reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def short_phone_numbers(distinct_docs: DataFrame) -> DataFrame:
    p = F.col("customer.phone")
    d = contacts.ascii_digits(F.substring_index(p, contacts.EXTENSION_MARKER, 1))
    n = F.length(d)
    rows = distinct_docs.where(p.isNotNull()).select(
        F.col("id").alias("transaction_id"), p.alias("phone"), n.cast("int").alias("digits"),
        contacts.format_phone(p).alias("formatted"), d.alias("_d"))
    bad = (F.col("digits") < 10) | (F.col("digits") > 11) | ((F.col("digits") == 11) & ~F.col("_d").startswith("1"))
    return rows.where(bad).drop("_d")


def orphan_customers(docs: DataFrame, distinct_docs: DataFrame, dim: DataFrame) -> DataFrame:
    first_loaded = (docs.where(F.col("customer.id").isNotNull())
                    .groupBy(F.col("customer.id").alias("customer_id"))
                    .agg(F.min("loaded_at").alias("first_loaded_at")))
    counts = (distinct_docs.where(F.col("customer.id").isNotNull())
              .groupBy(F.col("customer.id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("documents")))
    known = dim.select("customer_id").distinct()
    per_customer = counts.join(first_loaded, "customer_id")
    return per_customer.join(known, "customer_id", "left_anti").select("customer_id", "documents", "first_loaded_at")


def replayed_dimension_rows(dim: DataFrame) -> DataFrame:
    agg = dim.groupBy(*DIM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return agg.where(F.col("copies") > 1)


def attribute_conflicts(dim_rows: DataFrame) -> DataFrame:
    """Customer ids with several dimension rows and the attributes that differ.

    An attribute differs when the smallest and largest one-field structs of it
    differ, which treats null as a value of its own.
    """
    aggs = [F.count(F.lit(1)).alias("attribute_sets")]
    for a in DIM_ATTRIBUTES:
        aggs += [F.min(F.struct(F.col(a))).alias(f"_lo_{a}"), F.max(F.struct(F.col(a))).alias(f"_hi_{a}")]
    agg = dim_rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)
    names = F.array(*[F.when(~F.col(f"_lo_{a}").eqNullSafe(F.col(f"_hi_{a}")), F.lit(a)) for a in DIM_ATTRIBUTES])
    return agg.where(F.col("attribute_sets") > 1).select(
        "customer_id", "attribute_sets", F.filter(names, lambda x: x.isNotNull()).alias("differing"))


def mart_tests(fact: DataFrame, dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """``test, checked, failures, passed`` for six tests of the loaded marts.

    Rows are counted per key before keys are compared, so a hot customer or
    product is one row by then.
    """
    def result(test: str, counts: DataFrame, fails: Column | str) -> DataFrame:
        n = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        return (counts.agg(n("n").alias("checked"), n(F.when(fails, F.col("n"))).alias("failures"))
                .select(F.lit(test).alias("test"), "checked", "failures", (F.col("failures") == 0).alias("passed")))

    def unknown(column: str, known: DataFrame, key: str) -> tuple[DataFrame, Column]:
        listed = known.select(F.col(key).alias("_key")).distinct()
        counts = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return counts.join(listed, counts[column] == listed["_key"], "left"), F.col("_key").isNull()

    repeated = F.col("n") > 1
    per_date = fact.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("n"))
    prices = fact.groupBy(F.col("item_price").isNull().alias("missing")).agg(F.count(F.lit(1)).alias("n"))
    results = [
        result("fact_key_unique", fact.groupBy("transaction_item_id").agg(F.count(F.lit(1)).alias("n")), repeated),
        result("fact_customer_known", *unknown("customer_id", dim, "customer_id")),
        result("fact_product_known", *unknown("product_id", catalog, "product_id")),
        result("fact_date_valid", per_date, ~is_valid_date_key("transaction_date")),
        result("fact_price_filled", prices, F.col("missing")),
        result("dim_customer_unique", dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), repeated),
    ]
    return reduce(DataFrame.unionByName, results)
