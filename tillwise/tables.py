"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "purchase_docs", "batch_lines", "product_catalog", "fx_rates", "order_lines",
    "shopper_records", "loaded_customers_dim", "load_audit", "order_runs", "catalog_files",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    A table stored in fewer splits (row groups) than the cluster has cores
    would run everything before its first shuffle in that few tasks; such a
    table is spread over all cores right after the scan.  Tables large enough
    to fill the cluster are read as they are, with no extra shuffle.
    """
    return spread(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
