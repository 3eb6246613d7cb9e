"""Groups of spelling variants: words one letter apart, each led by its most frequent form.

The words are put in a trie, and in a second one from their last letter to
their first.  A node of the first trie stands for a prefix, a node of the second
for a suffix, so a pair of node numbers stands for a word, or for a word with one
letter left out at a known place.  Two words are neighbours exactly if they have
such a pair in common, so the join needs no candidates and no distances.

A trie is numbered by range-sorted tasks.  A prefix that words of several tasks
share is a prefix of the first word of the later ones, so one word from each
task is all they need to agree on numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import fold_ascii
from tillwise.session import reuse

#: Letters of a word: ASCII and Latin-1 from U+00C0 on.  A group of words that share a pair has one for each at most.
LETTERS = r"([A-Za-zÀ-ÿ]+)"


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts, with A-Z in lower case, and how often they occur."""
    words = F.regexp_extract_all(fold_ascii(docs[text_column]), F.lit(LETTERS), F.lit(1))
    return (docs.select(F.explode(words).alias("word")).where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def boundary_nodes(firsts: list[str]) -> list[list[int]]:
    """Numbers below zero for all prefixes of the sorted ``firsts``, shortest first; equal prefixes have equal numbers."""
    nodes: list[list[int]] = []
    for task, word in enumerate(firsts):
        shared = len(commonprefix([firsts[task - 1], word])) + 1 if task else 0
        nodes.append((nodes[-1][:shared] if task else []) + [-1 - (task << 32) - size for size in range(shared, len(word) + 1)])
    return nodes


def trie_nodes(words: DataFrame, spelled: F.Column, out: str) -> DataFrame:
    """``word`` and, as ``out``, the trie nodes of all prefixes of ``spelled``, the empty one first."""
    tasks = reuse(words.select("word", spelled.alias("spelled")).repartitionByRange("spelled").withColumn("part", F.spark_partition_id()))
    firsts = tasks.groupBy("part").agg(F.min("spelled").alias("first")).orderBy("part").collect()
    shared = boundary_nodes([row["first"] for row in firsts])
    edges = {row["part"]: (nodes, later["first"] if later else "", later_nodes) for row, nodes, later, later_nodes
             in zip(firsts, shared, [*firsts[1:], None], [*shared[1:], shared[0] if shared else []])}

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes, unused = None, [], 0
        for batch in batches:
            found = []
            for word, part in zip(batch.column("spelled").to_pylist(), batch.column("part").to_pylist()):
                own, later, later_nodes = edges[part]
                if last is None:
                    last, nodes, unused = word, own, part << 32
                known = len(commonprefix([last, word])) + 1
                with_later = later_nodes[:len(commonprefix([later, word])) + 1]
                nodes = nodes[:known] + with_later[known:]
                nodes = nodes + list(range(unused, unused + len(word) + 1 - len(nodes)))
                last, unused = word, max(unused, nodes[-1] + 1)
                found.append(nodes)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(found, pa.list_(pa.int64()))], ["word", out])

    return tasks.sortWithinPartitions("spelled").mapInArrow(number, f"word string, {out} array<long>")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, nearest`` for each word of ``word, n`` with words one letter away.

    ``nearest`` is the most frequent of these (``cost``, its count below zero,
    and ``word``); of equally frequent ones the first in order of code points.
    """
    nodes = (trie_nodes(words, F.col("word"), "prefixes").join(trie_nodes(words, F.reverse("word"), "suffixes"), "word").join(words, "word"))
    size = F.char_length("word")
    pair = lambda i, rest, left_out: F.struct(F.get("prefixes", i).alias("prefix"), F.get("suffixes", rest).alias("suffix"), left_out.alias("left_out"))
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    # Leaving out any of several equal letters in a row gives the same word; only the first counts as its own.
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(
        i, size - i - 1, F.when((i == 0) | (letter(i) != letter(i - 1)), "new").otherwise("repeated")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, size - i, F.lit(None).cast("string")))
    pairs = nodes.select((-F.col("n")).alias("cost"), "word", F.inline(F.concat(skipped, whole)))

    entry = F.struct("cost", "word", "left_out")
    groups = (pairs.groupBy("prefix", "suffix")
              .agg(F.array_sort(F.collect_list(F.when(F.col("left_out").isNotNull(), entry))).alias("longer"),
                   F.max(F.when(F.col("left_out").isNull(), F.struct("cost", "word"))).alias("shorter"))
              .where(F.size("longer") + F.col("shorter").isNotNull().cast("int") > 1))
    plain = lambda e: F.when(e.isNotNull(), F.struct(e["cost"].alias("cost"), e["word"].alias("word")))
    joins = F.col("shorter").isNotNull() & (F.col("entry.left_out") == "new")
    # Of the words in a group, all but the shorter one differ from each other in the letter left out.
    longer = groups.select("longer", "shorter", F.explode("longer").alias("entry")).select(
        "entry.word", (F.size("longer") - 1 + joins.cast("int")).alias("near"),
        F.least(plain(F.get("longer", F.when(F.get("longer", F.lit(0))["word"] == F.col("entry.word"), 1).otherwise(0))),
                F.when(joins, F.col("shorter"))).alias("nearest"))
    inserted = F.filter("longer", lambda e: e["left_out"] == "new")
    shorter = groups.where("shorter IS NOT NULL").select("shorter.word", F.size(inserted).alias("near"), plain(F.get(inserted, F.lit(0))).alias("nearest"))
    return (longer.unionByName(shorter).where("near > 0").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest")))


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root`` from ``word, root``: each root replaced by the root's own, until none has one."""
    links = reuse(links)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reuse(links.join(further, "root", "left"))
        if moved.where("further IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's preferred form: the most frequent word one letter away, if ``ratio`` times as frequent or more.

    ``words`` has distinct words and their counts (``word, n``).  One letter away
    means one letter inserted, deleted or replaced.  Returns ``word, form, root,
    n, n_near, form_n``: ``root`` is where the forms lead in the end, the word
    itself without one, and ``n_near`` counts all words one letter away.

    * Of equally frequent forms, the first in order of code points counts.
    * Rows without a word are left out, and so are the words of an empty table.
    * Other columns of ``words`` are not read.
    """
    words = reuse(words.select("word", "n").where("word IS NOT NULL"))
    near = neighbours(words)
    frequent = F.when(-F.col("nearest.cost") >= ratio * F.col("n"), F.col("nearest"))
    forms = reuse(words.join(near, "word", "left").withColumn("nearest", frequent)
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.col("nearest.word").alias("form"), (-F.col("nearest.cost")).alias("form_n")))
    roots = last_forms(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
