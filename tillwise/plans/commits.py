"""Commits to tables that several runs may change at once.

A table's state, such as the folders it consists of, is a small JSON file with a
number.  A run reads the latest state, writes its data to new folders, and
commits by creating the file with the next number.  Only one run can create it.
Any other finds it taken, and works on from the state it then finds.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans import sinks
from tillwise.session import reuse


class CommitLog:
    """The numbered states of one table in ``folder``.

    A state names all that the table holds, so reading it takes one small file
    however many commits came before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def latest(self) -> tuple[int, dict]:
        """Number and content of the latest state; 0 and an empty one before the first commit."""
        fs, folder = sinks._fs(self.spark, self.folder)
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        version = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
        if not version:
            return 0, {}
        stream = fs.open(sinks._fs(self.spark, self._path(version))[1])
        try:
            return version, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, version: int, state: dict) -> bool:
        """Make ``state`` the one numbered ``version``; False if there is one already.

        The file gets its name only once it is complete, in a step that fails if
        the name is taken.
        """
        jvm = self.spark.sparkContext._jvm
        fs, written = sinks._fs(self.spark, f"{self.folder}/.{uuid.uuid4().hex}")
        stream = fs.create(written, False)
        stream.write(json.dumps(state).encode())
        stream.close()
        target = sinks._fs(self.spark, self._path(version))[1]
        if fs.getUri().getScheme() == "file":
            # Renaming would replace a local file, or one on a mounted share; a second link to a name can't be made.
            try:
                os.link(written.toUri().getPath(), target.toUri().getPath())
                return True
            except FileExistsError:
                return False
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(written, target, no_options)
            return True
        except Exception as error:
            if "FileAlreadyExistsException" in str(error):
                return False
            raise

    def update(self, change: Callable[[dict], dict | None], tries: int = 20) -> dict:
        """Commit what ``change`` makes of the latest state, and return it.

        ``change`` is called again with the newer state whenever another run
        commits first.  It returns None if there is nothing to commit.
        """
        for _ in range(tries):
            version, state = self.latest()
            changed = change(state)
            if changed is None or self.commit(version + 1, changed):
                return state if changed is None else changed
        raise RuntimeError(f"other runs committed first {tries} times: {self.folder}")


class BucketedTable:
    """A table with one row for each key, kept in hash buckets.

    A merge reads and writes only the buckets that its rows fall into.  All
    others keep their files.  Choose ``buckets`` so that one holds some hundred
    megabytes; the number is fixed by the first merge.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, schema: str, buckets: int = 64):
        self.spark, self.location, self.key, self.schema, self.buckets = spark, location.rstrip("/"), key, schema, buckets
        self.log = CommitLog(spark, f"{self.location}/commits")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.location}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self._rows(list(self.log.latest()[1].get("folders", {}).values()))

    def read_by_merge(self) -> tuple[DataFrame, DataFrame]:
        """The rows of the buckets that the last merge wrote, and those of all others."""
        state = self.log.latest()[1]
        folders, last = state.get("folders", {}), state.get("merged", [])
        return self._rows([folders[b] for b in last]), self._rows([folder for b, folder in folders.items() if b not in last])

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Replace the stored rows of all buckets that ``incoming`` touches by ``combine(stored, incoming)``.

        Returns the buckets written.  If another run changes one of them in the
        meantime, they are combined again with its rows; if it changes others,
        the rows already written are committed beside them.
        """
        incoming, touched, before, written = reuse(incoming), [], {}, ""

        def bucket(number: int) -> F.Column:
            return F.pmod(F.xxhash64(self.key), F.lit(number))

        def change(state: dict) -> dict | None:
            nonlocal touched, before, written
            number, folders = state.get("buckets", self.buckets), state.get("folders", {})
            touched = touched or [str(row[0]) for row in incoming.select(bucket(number)).distinct().collect()]
            if not touched:
                return None
            found = {b: folders[b] for b in touched if b in folders}
            if not written or found != before:
                before, written = found, f"data/{uuid.uuid4().hex}"
                merged = combine(self._rows(list(found.values())), incoming).withColumn("bucket", bucket(number))
                merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{self.location}/{written}")
            return {"buckets": number, "merged": touched, "folders": folders | {b: f"{written}/bucket={b}" for b in touched}}

        self.log.update(change)
        return touched
