"""Removal of lines that recur across documents, such as menus and notices.

Lines are compared by a normalised key.  Each document's keys are computed once
and stored.  Counting explodes every document's distinct keys and combines
counts on the map side, so a line found in a third of all documents sends one
row from each task.  The positions of recurring lines then join back to their
document, and the remaining lines are put together again by position.  Keys
found in a large share of the documents are few; they are broadcast, and only
the positions of the others are shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import ASCII_SPACE, fold_ascii
from tillwise.session import reuse

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
#: Keys in a larger share of the documents are broadcast: at most 1000 for each line that a document has on average.
FREQUENT = 0.001


def line_keys(text: Column, min_length: int) -> Column:
    """A digest for each line of ``text``, null for lines whose key is shorter than ``min_length``."""
    keys = F.transform(F.split(fold_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_length, F.md5(key)))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = MIN_KEY_LENGTH, min_documents: int = MIN_DOCUMENTS,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without lines that at least ``min_documents`` documents share.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case.  Keys under ``min_length`` characters never count.  The
    document with the largest id keeps all its copies of a shared line, the
    others lose all theirs.  Returns ``doc_id, text, n_lines`` (before) and
    ``n_dropped``, and in front of them the columns named in ``carry``.

    * A null or empty text is one empty line.  A text that loses every line is
      empty afterwards.
    * A null id is smaller than any other id.
    * Each row counts as a document of its own; rows that repeat both id and
      text lose the same lines.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # The text's hash beside the id tells apart different texts under one id.
    key = [docs[id_column].alias("doc_id"), F.xxhash64(text).alias("text_hash")]
    keyed = reuse(docs.select(*key, line_keys(text, min_length).alias("keys")))

    shared = reuse(keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
                   .where(F.col("key").isNotNull())
                   .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
                   .where(F.col("documents") >= min_documents))
    is_frequent = F.col("documents") > FREQUENT * keyed.count()
    frequent = F.broadcast(shared.where(is_frequent).select("key", "keeper"))
    positions = (keyed.select("doc_id", "text_hash", F.posexplode("keys").alias("position", "key"))
                 .where(F.col("key").isNotNull()))
    rare = positions.join(frequent, "key", "left_anti").join(shared.where(~is_frequent).select("key", "keeper"), "key")
    dropped = (positions.join(frequent, "key").unionByName(rare)
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("from_id"), F.col("text_hash").alias("from_hash"))
               .agg(F.collect_set("position").alias("dropped")))

    lines = docs.select(F.struct(*[docs[c] for c in carry] or [F.lit(None)]).alias("carried"), *key,
                        F.split(text, "\n").alias("lines"))
    joined = lines.join(dropped, lines["doc_id"].eqNullSafe(dropped["from_id"])
                        & (lines["text_hash"] == dropped["from_hash"]), "left")
    last = F.size("lines") - 1
    kept = F.transform(F.array_except(F.sequence(F.lit(0), last), F.col("dropped")), lambda i: F.get("lines", i))
    return joined.select(
        *[F.col("carried")[c].alias(c) for c in carry], "doc_id",
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
