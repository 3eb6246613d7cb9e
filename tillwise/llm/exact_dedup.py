"""Exact deduplication with a separate path for very frequent texts.

A text copied into a third of all rows would send a third of all rows to one
task if every copy were shuffled by its digest.  So the digests are split:

1. A Misra-Gries summary (``DataFrame.freqItems``) finds every digest that holds
   more than ``support`` of the rows.  It keeps at most ``1 / support`` counters.
2. Those digests are verified by an exact aggregate that combines on the map
   side.  The result, at most one row for each counter, is broadcast, and the
   rows with these digests get their answer where they are, without a shuffle.
3. All other digests have small groups and take an ordinary shuffle.

Only ids and digests move; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import fold_ascii
from tillwise.session import reuse


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     support: float = 0.001) -> DataFrame:
    """One row for each row of ``docs``, saying which copy of its text stays.

    Two texts are equal when they differ at most in the case of A-Z.  The row
    with the largest id stays.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256`` (the digest of the folded text).

    * A null text counts as an empty one; empty texts are copies of each other.
    * A null id is smaller than any other id.
    * Rows that repeat both id and text share their fate, and each counts in
      ``group_size``.
    * Other columns of ``docs`` are not read, whatever their names.
    """
    text = fold_ascii(F.coalesce(docs[text_column], F.lit("")))
    digests = reuse(docs.select(docs[id_column].alias("doc_id"), F.sha2(text, 256).alias("text_sha256")))

    frequent = (digests.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = reuse(digests.join(F.broadcast(frequent), "text_sha256")
                    .groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))

    settled = digests.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
            .withColumn("keep_id", F.max("doc_id").over(same_text))
            .withColumn("group_size", F.count(F.lit(1)).over(same_text)))
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
