"""Toxicity scores by gradient-boosted trees over a few dense features.

The lexicon of insults is learned from labelled texts: words, and word stems,
that occur mostly in toxic ones.  So it covers the languages of the corpus
without a list for each.  A text's features are how dense lexicon words are
overall and where they cluster, how near they come to second-person words, and
how much is in capitals, punctuation or disguised spelling.

A lexicon fits the texts it was learned from better than any others.  So the
trees learn from texts whose features come from a lexicon of the other half of
the texts.  Their output is calibrated by isotonic regression on labelled texts
that neither the lexicon nor the trees have seen.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices
from tillwise.session import reuse

STEMS = (4, 5)
#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine deinen ihr euch euer
    tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros
""".split())
#: Signs written in place of letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"\w+")
#: Letters with such signs between them.  It starts where letters start and never steps back, so long words take no longer.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0-9@$!*]++[^\W\d_]++)+")
FEATURES = ("density", "hits", "distinct", "cluster", "second_person", "capitals", "marks", "disguised", "disguised_hits", "words")


def entries(word: str) -> list[str]:
    """What the lexicon may hold of ``word``: itself and its stems, each marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def learn_lexicon(labelled: DataFrame, min_share: float = 0.01, min_texts: int = 3, min_ratio: float = 20.0) -> frozenset[str]:
    """Words and stems far more frequent in toxic texts (``label`` 1) than in others.

    An entry occurs in at least ``min_share`` of the toxic texts and in
    ``min_texts`` of them, so there are at most ``1 / min_share`` entries for
    each word of an average toxic text, however large the table is.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)))
    stem = lambda n: F.transform(F.filter(words, lambda w: F.char_length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))
    texts = labelled.select("label", F.explode(F.array_distinct(F.concat(words, *map(stem, STEMS)))).alias("entry"))
    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    counts = texts.groupBy("entry").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("other") + 0.5) / max(other, 1))
    found = counts.where((F.col("toxic") >= max(min_texts, min_share * toxic)) & (ratio >= min_ratio))
    return frozenset(row["entry"] for row in found.select("entry").collect())


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; all are 0 for an empty one."""
    words = WORD.findall(text.lower())
    short, long = STEMS
    hits = [i for i, w in enumerate(words) if w in lexicon or w[:short] + "-" in lexicon or w[:long] + "-" in lexicon] if lexicon else []
    count = len(words) + 20
    near = 0.0
    if hits:
        persons = [i for i, word in enumerate(words) if word in SECOND_PERSON]
        for i in hits:
            at = bisect_left(persons, i)
            near = max([near, *(1 / abs(i - j) for j in persons[max(0, at - 1):at + 1] if i != j)])
    cluster = max((bisect_left(hits, i + 30) - n for n, i in enumerate(hits)), default=0)
    disguised = [w for w in DISGUISED.findall(text) if not w.isdigit()]
    plain = [w.lower().replace("*", "").translate(DISGUISE) for w in disguised]
    letters = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [100 * len(hits) / count, float(len(hits)), float(len({words[i] for i in hits})), float(cluster), near,
            letters / (len(text) + 100), (text.count("!") + text.count("?")) / count, len(disguised) / count,
            float(sum(any(e in lexicon for e in entries(w)) for w in plain)), float(len(words))]


def toxicity_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id, features`` for every row of ``doc_id, text``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text_features(text, shared.value) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, features array<double>")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, trees: int = 20, depth: int = 3) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``, 1 for
    toxic and 0 for others; rows with another label or without a text to go with
    are ignored.  About ``max_labelled`` labelled texts at most are used, chosen by a hash of
    their id.  Three quarters of them train, the others calibrate.

    * A null or empty text is scored like any other.
    * Each row is scored by itself, also if it repeats an id; ids may be null.
    * If the training texts hold one label only, every score is the share of
      label 1 among them, or 0.5 without any.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    bucket: Column = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    share = max_labelled / max(labels.count(), 1)
    sample = reuse(labels.where(bucket < int(share * 1_000_000)).join(docs, "doc_id")
                   .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrates")), F.lit(4)) == 0))
    training = sample.where(~F.col("calibrates"))
    counts = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        return docs.select("doc_id", F.lit(float(next(iter(counts), 0.5))).alias("score"))

    vector = array_to_vector("features").alias("vector")
    labelled = lambda texts, lexicon: (toxicity_features(texts, lexicon).join(texts.select("doc_id", "label"), "doc_id")
                                       .select(F.col("label").cast("double").alias("label"), vector))
    lexicon = learn_lexicon(training)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    examples = reuse(labelled(training.where(half == 0), learn_lexicon(training.where(half == 1)))
                     .union(labelled(training.where(half == 1), learn_lexicon(training.where(half == 0)))))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, seed=1).fit(examples)
    raised = lambda df: model.transform(df).withColumn("raised", vector_to_array("probability")[1])
    held = raised(labelled(sample.where("calibrates"), lexicon)).select("raised", "label")
    scored = raised(toxicity_features(docs, lexicon).select("doc_id", vector))
    if held.isEmpty():
        return scored.select("doc_id", F.col("raised").alias("score"))
    calibration = IsotonicRegression(featuresCol="raised", labelCol="label", predictionCol="score").fit(held)
    # A little of the trees' own output keeps texts apart that calibration puts on one step.
    return (calibration.transform(scored.select("doc_id", "raised"))
            .select("doc_id", (0.99 * F.col("score") + 0.01 * F.col("raised")).alias("score")))
