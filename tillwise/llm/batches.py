"""Helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import new_work_dir


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def row_numbers() -> Iterator[int]:
    """Numbers that no other task of the same job gives out; store the rows before using them twice."""
    from pyspark import TaskContext

    first = TaskContext.get().partitionId() << 33
    while True:
        yield first
        first += 1


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read from there.

    For intermediate tables with long columns, which Parquet compresses and
    prunes.  The files stay until whoever runs the job clears the shared folder.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
