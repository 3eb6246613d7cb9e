"""Building nested purchase documents from arriving order lines and shoppers.

The steps are table operators: baskets are nested per transaction, customers
are resolved per key, ids are allocated without gaps, and the document is
assembled with ``struct``.  No table data reaches the driver, only the
high-water mark.  The id allocation sorts customers by range, numbers each
range by itself and adds the sizes of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import contacts
from tillwise.functions.money import store_id_for
from tillwise.operators.ordering import sum_before
from tillwise.session import reuse

SHOPPER_ATTRIBUTES = ["name", "address", "phone", "card_number"]


def max_customer_id(dim: DataFrame) -> DataFrame:
    """One row: the largest ``customer_id`` of the dimension, 0 when it is empty."""
    return dim.agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("bigint").alias("max_customer_id"))


def high_water_mark(dim: DataFrame | None) -> int:
    """The high-water mark as a number, read once so later appends cannot shift it."""
    if dim is None:
        return 0
    return int(max_customer_id(dim).first()["max_customer_id"])


def distinct_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per ``seq`` (exact repeats count once; copies share content)."""
    cols = ["customer_key"] + SHOPPER_ATTRIBUTES
    picked = shoppers.groupBy("seq").agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"))
    return picked.select("seq", *[F.col(f"_r.{c}").alias(c) for c in cols])


def nest_baskets(lines: DataFrame) -> DataFrame:
    """One ordered basket per ``seq``: ``{pos, product_id}`` elements, repeats kept.

    Exactly repeated lines count once: ``collect_set`` drops them inside the
    one shuffle by ``seq``, so no separate ``distinct`` pass over the lines is
    needed.  The basket is the document's own item list, bounded by the basket
    size, not by the data.
    """
    line = F.struct(F.col("pos").cast("int").alias("pos"), F.col("product_id"), F.col("date"), F.col("customer_key"))
    grouped = lines.groupBy("seq").agg(F.array_sort(F.collect_set(line)).alias("_l"))
    items = F.transform("_l", lambda e: F.struct(e["pos"].alias("pos"), e["product_id"].alias("product_id")))
    return grouped.select("seq", F.array_min(F.transform("_l", lambda e: e["date"])).alias("date"),
                          F.size("_l").cast("int").alias("n_items"), items.alias("items"))


def customers_by_key(shoppers: DataFrame) -> DataFrame:
    """One row per customer: each non-null key, and each null-key ``seq`` on its own.

    Columns: ``customer_key, first_seq`` and the attributes of the first row.
    """
    attrs = F.struct(*[F.col(c) for c in SHOPPER_ATTRIBUTES])
    keyed = (shoppers.where(F.col("customer_key").isNotNull())
             .groupBy("customer_key")
             .agg(F.min("seq").alias("first_seq"), F.min_by(attrs, "seq").alias("_a")))
    unkeyed = shoppers.where(F.col("customer_key").isNull()).select(
        "customer_key", F.col("seq").alias("first_seq"), attrs.alias("_a"))
    both = keyed.unionByName(unkeyed)
    return both.select("customer_key", "first_seq", *[F.col(f"_a.{c}").alias(c) for c in SHOPPER_ATTRIBUTES])


def number_in_order(df: DataFrame, order_col: str, start: int, out_col: str) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` without gaps in ``order_col`` order, which must be unique.

    Tasks take ranges that hold about as many rows each, however the values are spread.
    """
    numbered = sum_before(df.withColumn("_one", F.lit(1)), order_col, "_one", "_before")
    return numbered.withColumn(out_col, (F.col("_before") + F.lit(start + 1)).cast("bigint")).drop("_one", "_before")


def allocate_customer_ids(shoppers: DataFrame, high_water: int) -> DataFrame:
    """Customers numbered above the high-water mark in order of first ``seq``.

    Returns one row per customer: ``customer_key, first_seq, customer_id`` and
    the first row's attributes.  Customers are stored before and after they are
    numbered, since several branches of a plan read both.
    """
    customers = reuse(customers_by_key(shoppers))
    return reuse(number_in_order(customers, "first_seq", high_water, "customer_id"))


def ids_per_seq(shoppers: DataFrame, customers: DataFrame) -> DataFrame:
    """``seq, customer_key, customer_id`` and the customer's first-row attributes.

    Keyed seqs join their customer on the key (adaptive execution splits the
    partition of a hot key); a null-key seq is its own customer.
    """
    keyed = shoppers.where(F.col("customer_key").isNotNull()).select("seq", "customer_key").join(
        customers.where(F.col("customer_key").isNotNull()), "customer_key")
    unkeyed = customers.where(F.col("customer_key").isNull()).withColumn("seq", F.col("first_seq"))
    cols = ["seq", "customer_key", "customer_id"] + SHOPPER_ATTRIBUTES
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def returning_customers(shoppers: DataFrame) -> DataFrame:
    """Per non-null key: first row's details, transaction count and a change flag.

    ``changed`` compares the smallest and largest attribute tuples of the key,
    which differ exactly when some row differs from the others (nulls equal).
    """
    rows = shoppers.distinct().where(F.col("customer_key").isNotNull())
    attrs = F.struct(*[F.col(c) for c in SHOPPER_ATTRIBUTES])
    agg = rows.groupBy("customer_key").agg(
        F.min("seq").alias("first_seq"),
        F.min_by(attrs, "seq").alias("_a"),
        F.count_distinct("seq").alias("transactions"),
        F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"),
    )
    return agg.select(
        "customer_key", "first_seq", *[F.col(f"_a.{c}").alias(c) for c in SHOPPER_ATTRIBUTES],
        "transactions", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
    )


def document_struct(customer_id="customer_id", name="name", address="address", phone="phone",
                    card_number="card_number") -> F.Column:
    """The nested ``customer`` object of a document from shopper columns."""
    return F.struct(
        F.col(customer_id).cast("bigint").alias("id"),
        F.col(name).alias("name"),
        contacts.email_from_name(F.col(name)).alias("email"),
        contacts.one_line_address(F.col(address)).alias("address"),
        F.col(phone).alias("phone"),
        F.col(card_number).alias("card_number"),
    )


def build_documents(priced_lines: DataFrame, shoppers: DataFrame, high_water: int) -> DataFrame:
    """Nested documents for every shopper ``seq``.

    ``priced_lines`` holds the arriving lines (``seq, date, customer_key, pos,
    product_id``) with their ``price_cad``; exact repeats count once, and lines
    whose ``seq`` has no shopper row are dropped.
    """
    people = reuse(distinct_shoppers(shoppers))
    return nested_documents(priced_lines, ids_per_seq(people, allocate_customer_ids(people, high_water)))


def customers_by_run(shoppers: DataFrame, high_water: int) -> DataFrame:
    """Customers numbered above the high-water mark run by run, each in the first run that had it.

    ``shoppers`` has a ``run_date`` besides the columns of ``distinct_shoppers``.
    Within a run, customers are numbered by their smallest ``seq`` in it.
    Returns the columns of ``allocate_customer_ids`` and ``first_run``.
    """
    arrival, attrs = F.struct("run_date", "seq"), F.struct(*SHOPPER_ATTRIBUTES)
    keyed = (shoppers.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
             .agg(F.min(arrival).alias("first"), F.min_by(attrs, arrival).alias("_a")))
    unkeyed = shoppers.where(F.col("customer_key").isNull()).select("customer_key", arrival.alias("first"), attrs.alias("_a"))
    numbered = sum_before(keyed.unionByName(unkeyed).withColumn("one", F.lit(1)), "first", "one", "before")
    return reuse(numbered.select("customer_key", F.col("first.run_date").alias("first_run"), F.col("first.seq").alias("first_seq"),
                                 (F.col("before") + F.lit(high_water + 1)).alias("customer_id"), "_a.*"))


def nested_documents(priced_lines: DataFrame, per_seq: DataFrame) -> DataFrame:
    """One document for every row of ``per_seq``, which is as ``ids_per_seq`` returns it."""
    line = F.struct(F.col("pos").cast("int").alias("pos"), F.col("product_id"), F.col("price_cad").alias("price"),
                    F.col("date"), F.col("customer_key"))
    baskets = priced_lines.groupBy("seq").agg(F.array_sort(F.collect_set(line)).alias("_l")).select(
        "seq", F.array_min(F.transform("_l", lambda e: e["date"])).alias("date"), F.col("_l").alias("_b"))
    docs = per_seq.join(baskets, "seq", "left")
    items = F.coalesce(F.transform("_b", lambda e: F.struct(e["product_id"].alias("product_id"),
                                                            e["price"].alias("price"))),
                       F.array().cast("array<struct<product_id:string,price:double>>"))
    return docs.select(
        F.lower(F.md5(F.col("seq").cast("string"))).alias("id"),
        "seq",
        "date",
        store_id_for(F.size(items)).alias("store_id"),
        items.alias("items"),
        document_struct().alias("customer"),
    )
