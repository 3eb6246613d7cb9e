"""Explicit schemas of the documents and tables tillwise reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

CUSTOMER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("card_number", T.StringType()),
])

# One purchase document: the unit of the staging table and of a batch file.
DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("customer", CUSTOMER),
])
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

STAGING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("element", T.IntegerType()),
] + DOCUMENT.fields)

ITEM_PRICE = T.DecimalType(10, 2)
TOTAL_PRICE = T.DecimalType(20, 2)

CUSTOMERS_DIM = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("card_number", T.StringType()),
])
DIM_COLUMNS = [f.name for f in CUSTOMERS_DIM.fields]
DIM_ATTRIBUTES = DIM_COLUMNS[1:]

TRANSACTIONS_FACT = T.StructType([
    T.StructField("transaction_item_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("item_price", ITEM_PRICE),
    T.StructField("total_price", TOTAL_PRICE),
])
FACT_COLUMNS = [f.name for f in TRANSACTIONS_FACT.fields]

LOAD_AUDIT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])
