"""Block lists applied to web captures as the lists stood when each page was fetched.

Lists change: an entry is added, removed and sometimes added again.  The dated
changes become validity intervals, and every capture joins the intervals that
were open at its fetch time.  A page fetched before its host was listed, or
after it was taken off, is not blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: scheme://user@HOST:port/path?query#fragment
URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)(?::[0-9]*)?([^?#]*)"


def _host(text: Column) -> Column:
    """A host in lower case, without the dot that may end it."""
    return F.rtrim(F.lower(text), F.lit("."))


def _path_parts(path: Column) -> Column:
    """The parts of a path in lower case, without the empty ones that doubled and closing slashes make."""
    return F.filter(F.split(F.lower(path), "/"), lambda part: part != "")


def entry_intervals(changes: DataFrame) -> DataFrame:
    """``list, entry, valid_from, valid_to`` from dated changes ``list, entry, changed_at, listed``.

    ``listed`` is true where a list starts to hold the entry and false where it
    stops.  ``valid_to`` is the next change, exclusive, or null while the entry
    is still listed.  Entries are written as ``url_entries`` writes them, so
    ``Example.com./a/`` and ``example.com/a`` are one entry.  Of several changes
    at one moment a removal wins.  Rows with a null in any of the four columns
    are ignored.
    """
    host = _host(F.regexp_extract("entry", "^[^/]*", 0))
    entry = F.array_join(F.concat(F.array(host), _path_parts(F.regexp_replace("entry", "^[^/]*", ""))), "/")
    moments = (changes.select("list", entry.alias("entry"), "changed_at", "listed").dropna()
               .groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    return (moments.withColumn("valid_to", F.lead("changed_at").over(history))
            .where("listed").select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_entries(url: Column) -> Column:
    """Every list entry that would cover ``url``.

    These are its host, each parent domain of at least two labels, and the host
    with each leading part of the path (``example.com/a``, ``example.com/a/b``).
    Null for a text that is no absolute URL.
    """
    host = _host(F.regexp_extract(url, URL, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = _path_parts(F.regexp_extract(url, URL, 2))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each capture that a list covered when it was fetched.

    ``captures`` has ``capture_id, url, fetched_at``.  Returns ``capture_id,
    lists`` (sorted names) and ``entry``, the longest entry that covers it.  A
    capture with a null URL or time is never blocked.  Rows that repeat a
    ``capture_id`` are one capture, blocked if any of them is.

    The join is on the entry, so a host with a third of all captures makes one
    large join partition, which adaptive execution splits; block lists small
    enough are broadcast instead.
    """
    wanted = captures.select("capture_id", "fetched_at", F.explode(url_entries(F.col("url"))).alias("entry"))
    intervals = entry_intervals(changes)
    active = ((F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    return (wanted.join(intervals, "entry").where(active)
            .groupBy("capture_id")
            .agg(F.sort_array(F.collect_set("list")).alias("lists"),
                 F.max(F.struct(F.char_length("entry").alias("length"), "entry"))["entry"].alias("entry")))


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with its verdict: ``capture_id, url, fetched_at, blocked, lists, entry``."""
    verdicts = blocked_captures(captures, changes).withColumnRenamed("capture_id", "blocked_id")
    rows = captures.select("capture_id", "url", "fetched_at")
    return (rows.join(verdicts, rows["capture_id"].eqNullSafe(verdicts["blocked_id"]), "left")
            .select("capture_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"), "lists", "entry"))
