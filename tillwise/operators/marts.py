"""The two marts and their helper models.

``transactions_fact`` totals each basket on the array before exploding it, so
item numbering and the basket total need no window and no shuffle beyond the
one that removes repeated deliveries.  ``customers_dim`` is one projection and a
``distinct``: the phone and extension helpers are column expressions of the
same row, not self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import contacts
from tillwise.functions.money import basket_total, item_price
from tillwise.schemas import DIM_COLUMNS, FACT_COLUMNS


def customer_fields(*fields: str):
    """A slimmed ``customer`` column holding only ``fields``, for ``distinct_documents``.

    Carrying only the nested fields a job reads lets nested-schema pruning
    reach the Parquet scan and keeps the shuffle narrow.
    """
    return ("customer", F.struct(*[F.col(f"customer.{f}").alias(f) for f in fields]))


def distinct_documents(docs: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per document id: its first delivery (smallest ``loaded_at``, then
    ``batch_file``).  Repeated deliveries normally carry the same content; taking
    the first one keeps the result deterministic when they do not.

    ``columns`` lists what to carry besides ``id``: column names, or
    ``(name, Column)`` pairs such as ``customer_fields("id")``.  The pick is a
    ``min_by`` aggregate after a single hash exchange on ``id``.
    """
    specs = columns if columns is not None else [c for c in docs.columns if c not in ("id",)]
    named = [(c, F.col(c)) if isinstance(c, str) else c for c in specs if c != "id"]
    names = [n for n, _ in named]
    if "loaded_at" not in docs.columns or "batch_file" not in docs.columns:
        return docs.select("id", *[col.alias(n) for n, col in named]).dropDuplicates(["id"])
    payload = F.struct(*[col.alias(n) for n, col in named])
    order = F.struct(F.col("loaded_at"), F.col("batch_file"))
    # Hash-partition by id first: both aggregation steps then run after the one
    # exchange and share one sort, and the map side only scans and writes.
    keyed = docs.select("id", payload.alias("_p"), order.alias("_o")).repartition("id")
    picked = keyed.groupBy("id").agg(F.min_by("_p", "_o").alias("_doc"))
    return picked.select("id", *[F.col("_doc")[n].alias(n) for n in names])


def fact_inputs() -> list:
    """Document columns the fact table reads."""
    return [customer_fields("id"), "store_id", "date", "items"]


def flattened_items(docs: DataFrame) -> DataFrame:
    """One typed row per basket element, with its 0-based position."""
    d = distinct_documents(docs, fact_inputs())
    d = d.where(F.array_size("items") > 0)
    return d.select(
        F.col("id").alias("transaction_id"),
        F.col("customer.id").alias("customer_id"),
        "store_id",
        F.col("date").alias("transaction_date"),
        F.posexplode("items").alias("item_id", "item"),
    ).select(
        "transaction_id", "customer_id", "store_id", "transaction_date",
        F.col("item_id").cast("int").alias("item_id"),
        F.col("item.product_id").alias("product_id"),
        item_price(F.col("item.price")).alias("item_price"),
    )


def fact_rows(docs: DataFrame, carry: list[str] | None = None, first_lines: bool = False) -> DataFrame:
    """Fact rows of the given documents, without removing repeated ids.

    ``carry`` names extra input columns passed through after the fact columns.
    With ``first_lines``, a last column ``first_line`` is true on a basket's first
    line of each product.  Counting those counts a product's transactions
    without grouping lines by transaction.
    """
    carry = list(carry or [])
    # In a struct, a missing product equals another missing one.
    products = [F.transform("items", lambda e: F.struct(e["product_id"])).alias("products")] if first_lines else []
    first = [(F.array_position("products", F.struct("item.product_id")) == F.col("pos") + 1).alias("first_line")] if first_lines else []
    d = docs.where(F.array_size("items") > 0).select(
        "id", "customer", "store_id", "date", "items",
        basket_total("items").alias("total_price"), *carry,
    )
    return d.select(
        "id", F.col("customer.id").alias("customer_id"), "store_id", "date", "total_price", *carry, *products,
        F.posexplode("items").alias("pos", "item"),
    ).select(
        F.concat(F.col("id"), F.lit("-"), (F.col("pos") + 1).cast("string")).alias("transaction_item_id"),
        F.col("id").alias("transaction_id"),
        "customer_id",
        "store_id",
        F.col("date").alias("transaction_date"),
        F.col("item.product_id").alias("product_id"),
        item_price(F.col("item.price")).alias("item_price"),
        "total_price", *carry, *first,
    )


def transactions_fact(docs: DataFrame, first_lines: bool = False) -> DataFrame:
    """Line-item fact: one row per basket element with its key and basket total."""
    return fact_rows(distinct_documents(docs, fact_inputs()), first_lines=first_lines)


def fact_from_flat_items(items: DataFrame) -> DataFrame:
    """The fact from already flattened rows, numbering and totalling with windows.

    Used where the input is flat rather than nested; both windows share one
    exchange on ``transaction_id``.
    """
    from pyspark.sql import Window

    by_txn = Window.partitionBy("transaction_id")
    ordered = by_txn.orderBy("item_id")
    return items.select(
        F.concat(F.col("transaction_id"), F.lit("-"), F.row_number().over(ordered).cast("string")).alias("transaction_item_id"),
        "transaction_id", "customer_id", "store_id", "transaction_date", "product_id", "item_price",
        F.sum("item_price").over(by_txn).alias("total_price"),
    ).select(*FACT_COLUMNS)


def _phone_model(docs: DataFrame, expr) -> DataFrame:
    d = distinct_documents(docs, [customer_fields("phone")])
    return d.select(F.col("id").alias("transaction_id"), expr(F.col("customer.phone")).alias("phone"))


def phone_without_extension(docs: DataFrame) -> DataFrame:
    return _phone_model(docs, contacts.phone_without_extension)


def phone_with_extension(docs: DataFrame) -> DataFrame:
    return _phone_model(docs, contacts.phone_with_extension)


def format_phone(docs: DataFrame) -> DataFrame:
    return _phone_model(docs, contacts.format_phone)


def phone_extensions(docs: DataFrame) -> DataFrame:
    d = distinct_documents(docs, [customer_fields("phone")])
    return d.select(F.col("id").alias("transaction_id"),
                    contacts.phone_extension(F.col("customer.phone")).alias("extension"))


def dimension_rows(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The eight dimension columns of every document row (not yet distinct).

    ``carry`` names extra input columns passed through in front.
    """
    c = F.col("customer")
    return docs.select(
        *(carry or []),
        c["id"].alias("customer_id"),
        contacts.name_part(c["name"], 1).alias("first_name"),
        contacts.name_part(c["name"], 2).alias("last_name"),
        c["email"].alias("email"),
        contacts.format_phone(c["phone"]).alias("phone"),
        contacts.phone_extension(c["phone"]).alias("extension"),
        c["address"].alias("address"),
        c["card_number"].alias("card_number"),
    )


def customers_dim(docs: DataFrame) -> DataFrame:
    """One row per distinct eight-column tuple, nulls comparing equal.

    ``distinct`` aggregates partially before the exchange, so a hot customer
    repeated on many documents ships one row per map task, not one per document.
    """
    return dimension_rows(docs).distinct().select(*DIM_COLUMNS)
