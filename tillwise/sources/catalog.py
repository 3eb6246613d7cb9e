"""Product catalog: read every value as a string, clean quotes, colours and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.text import parse_decimal_text, strip_quotes
from tillwise.session import reuse

CATALOG_COLUMNS = ["product_id", "product_name", "product_brand", "gender", "price_inr",
                   "num_images", "description", "primary_color"]
MISSING_COLOUR = "NA"  # the sentinel for an empty or missing primary colour

# Header names of the catalog CSV file and the column each one becomes.
CSV_HEADER = {
    "ProductID": "product_id", "ProductName": "product_name", "ProductBrand": "product_brand",
    "Gender": "gender", "Price (INR)": "price_inr", "NumImages": "num_images",
    "Description": "description", "PrimaryColor": "primary_color",
}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog CSV files: header row, UTF-8, every value a string.

    Quoted fields may hold commas and newlines; short rows are padded with nulls.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in CSV_HEADER.items() if src in raw.columns])


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Strip enclosing quotes everywhere, normalise missing colours, parse the price."""
    cols = [c for c in CATALOG_COLUMNS if c in catalog.columns]
    stripped = catalog.select(*[strip_quotes(F.col(c)).alias(c) for c in cols])
    colour = F.col("primary_color")
    stripped = stripped.withColumn(
        "primary_color",
        F.when(colour.isNull() | (colour == "") | (colour == MISSING_COLOUR), F.lit(MISSING_COLOUR)).otherwise(colour),
    )
    return stripped.withColumn("price", parse_decimal_text(F.col("price_inr")))


def catalog_prices(clean: DataFrame) -> DataFrame:
    """One row per product id with its smallest non-null price (null when none)."""
    return clean.groupBy("product_id").agg(F.min("price").alias("price_inr"))


def catalog_attributes(clean: DataFrame) -> DataFrame:
    """One row per product id: smallest colour, and brand and gender of the
    smallest (brand, gender) pair with nulls first."""
    return clean.groupBy("product_id").agg(
        F.min("primary_color").alias("primary_color"),
        F.min(F.struct(F.col("product_brand"), F.col("gender"))).alias("_bg"),
    ).select("product_id", "primary_color",
             F.col("_bg.product_brand").alias("product_brand"), F.col("_bg.gender").alias("gender"))


#: The end of a delivery's path: its feed and day.
DELIVERY = r"([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
#: A comma and the field after it, which may be quoted with quotes inside doubled.
CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record as an array of strings, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.startswith('"') & (F.length(f) > 1), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_delivered_catalogs(spark: SparkSession, path: str, max_columns: int = 64) -> DataFrame:
    """``file_name, record_no, fields`` of the catalog CSV files below ``path``, whose columns may differ in order.

    Lines end in a newline; quoted fields may hold some too.  One task reads a
    file from its first record on, so its rows can be numbered as they come.
    """
    columns = [f"c{i}" for i in range(max_columns)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in columns)).option("multiLine", True).option("lineSep", "\n")
           .option("escape", '"').option("encoding", "UTF-8").option("recursiveFileLookup", True).csv(path))
    rows = reuse(raw.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row"),
                            F.array(*columns).alias("fields")))
    first = rows.groupBy("path").agg(F.min("row").alias("first"))
    # Paths are given as in a URL, where only a plus sign stands for itself.
    name = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return rows.join(first, "path").select(name.alias("file_name"), (F.col("row") - F.col("first") + 1).alias("record_no"), "fields")


def delivered_products(records: DataFrame) -> DataFrame:
    """What ``listed_products`` gives for catalog deliveries held as ``file_name, record_no, record`` rows."""
    return listed_products(records.select("file_name", "record_no", csv_fields(F.col("record")).alias("fields")))


def listed_products(fields: DataFrame) -> DataFrame:
    """``file_name, product_id, product_name, price, primary_color`` for every product that a catalog delivery lists.

    ``fields`` has ``file_name, record_no, fields``; record 1 is the header, and
    columns go by its names.  A product listed repeatedly has its smallest name,
    price and colour.
    """
    headers = fields.where("record_no = 1").groupBy("file_name").agg(F.min("fields").alias("names"))
    value = lambda name: F.coalesce(F.get("fields", F.array_position("names", name).cast("int") - 1), F.lit(""))
    source = {column: name for name, column in CSV_HEADER.items()}
    colour = value(source["primary_color"])
    return (fields.where("record_no > 1").join(headers, "file_name")
            .select("file_name", value(source["product_id"]).alias("product_id"), value(source["product_name"]).alias("product_name"),
                    parse_decimal_text(strip_quotes(value(source["price_inr"]))).alias("price"),
                    F.when(colour == "", MISSING_COLOUR).otherwise(colour).alias("primary_color"))
            .where("product_id != ''")
            .groupBy("file_name", "product_id").agg(*[F.min(c).alias(c) for c in ("product_name", "price", "primary_color")]))


def delivery_feed() -> Column:
    """The feed of a delivery, from its file's name ``FEED/YYYY-MM-DD.csv``."""
    return F.regexp_extract("file_name", DELIVERY, 1)


def delivery_day() -> Column:
    """The day of a delivery, from its file's name ``FEED/YYYY-MM-DD.csv``."""
    return F.to_date(F.regexp_extract("file_name", DELIVERY, 2))


def catalog_history(records: DataFrame) -> DataFrame:
    """Versions of every product of every feed: from the delivery that lists it with new values to the first that doesn't.

    Files are named ``catalog/FEED/YYYY-MM-DD.csv``.
    """
    in_feed = Window.partitionBy("feed").orderBy("day")
    deliveries = (records.select("file_name").distinct()
                  .select("file_name", delivery_feed().alias("feed"), delivery_day().alias("day"))
                  .select("*", F.row_number().over(in_feed).alias("nth"), F.lead("day").over(in_feed).alias("next_day")))
    of_product = Window.partitionBy("feed", "product_id").orderBy("nth")
    values = F.struct("price", "primary_color")
    follows = (F.lag("nth").over(of_product) == F.col("nth") - 1) & F.lag(values).over(of_product).eqNullSafe(values)
    listed = (delivered_products(records).join(deliveries, "file_name")
              .withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("version", F.sum("starts").over(of_product)))
    return (listed.groupBy("feed", "product_id", "version")
            .agg(F.min("day").alias("valid_from"), F.max_by("next_day", "nth").alias("valid_to"),
                 F.first("price").alias("price"), F.first("primary_color").alias("primary_color"))
            .select("feed", "product_id", "valid_from", "valid_to", "price", "primary_color"))
