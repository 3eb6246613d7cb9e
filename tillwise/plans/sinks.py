"""Table and file sinks: views, incremental appends, replaceable locations.

A *replaceable location* keeps each replacement in a new generation folder
(``gen-<time>-<id>``) and readers take the newest one.  Resetting a table or
replacing a published batch therefore never deletes or rewrites files: the
switch is atomic on any Hadoop file system, including object stores, and a
failed write leaves the previous generation current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GENERATION_PREFIX = "gen-"
READY_MARKER = "_READY"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists_path(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def schema_name(custom: str | None, default: str) -> str:
    """Route a sink: the trimmed custom schema name when given, else the default."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


def table_path(root: str, schema: str, name: str) -> str:
    return f"{root.rstrip('/')}/{schema}/{name}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a session view (the development target's marts)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_parquet(df: DataFrame, path: str) -> None:
    """Incremental sink: add files, never touching the files already there."""
    df.write.mode("append").parquet(path)


def generations(spark: SparkSession, location: str) -> list[str]:
    """Ready generation folders of a location, oldest first."""
    fs, hpath = _fs(spark, location)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(GENERATION_PREFIX) and fs.exists(status.getPath().suffix("/" + READY_MARKER)):
            names.append(name)
    return sorted(names)


def current_generation(spark: SparkSession, location: str) -> str | None:
    gens = generations(spark, location)
    return f"{location.rstrip('/')}/{gens[-1]}" if gens else None


def new_generation(spark: SparkSession, location: str) -> str:
    """A new, not yet ready generation folder name (sortable by creation time)."""
    return f"{location.rstrip('/')}/{GENERATION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_ready(spark: SparkSession, generation: str) -> None:
    _touch(spark, f"{generation}/{READY_MARKER}")


def reset_table(spark: SparkSession, location: str, schema: T.StructType) -> str:
    """Make the table at ``location`` empty with ``schema``; returns its folder."""
    gen = new_generation(spark, location)
    spark.createDataFrame([], schema).write.parquet(f"{gen}/data")
    mark_ready(spark, gen)
    return gen


def replace_table(spark: SparkSession, location: str, df: DataFrame) -> None:
    """Make ``df`` the table at ``location``; readers see the old table or the new one, never a mixture.

    ``df`` may read the old table.
    """
    gen = new_generation(spark, location)
    df.write.parquet(f"{gen}/data")
    mark_ready(spark, gen)


def append_to_table(spark: SparkSession, location: str, df: DataFrame) -> None:
    gen = current_generation(spark, location)
    if gen is None:
        raise FileNotFoundError(f"no table at {location}; reset it first")
    df.write.mode("append").parquet(f"{gen}/data")


def read_current(spark: SparkSession, location: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    gen = current_generation(spark, location)
    if gen is None:
        raise FileNotFoundError(f"nothing published at {location}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(f"{gen}/data")


def write_json_lines(df: DataFrame, path: str, mode: str = "append", folder_per: list[str] | None = None,
                     in_place: bool = False) -> None:
    """UTF-8 JSON lines, non-ASCII unescaped, null fields written as null.

    The columns of ``folder_per`` name the folders of the files instead of being
    written in them.  With ``in_place``, tasks put their files where they belong,
    instead of one process moving them all at the end.  For many small files that
    is much faster, but readers must wait for a mark of their own.
    """
    (df.write.mode(mode).partitionBy(*folder_per or []).option("ignoreNullFields", False).option("encoding", "UTF-8")
       .option("compression", "none")
       .option("mapreduce.fileoutputcommitter.algorithm.version", 2 if in_place else 1).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with an explicit schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def publish_json_lines(df: DataFrame, location: str) -> str:
    """Replace the batch published at ``location`` with ``df``; returns the folder."""
    spark = df.sparkSession
    gen = new_generation(spark, location)
    write_json_lines(df, f"{gen}/data", mode="errorifexists")
    mark_ready(spark, gen)
    return gen
