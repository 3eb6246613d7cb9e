"""Document quality by a regularised quadratic discriminant.

A text becomes a few statistics, transformed so that each is roughly normal
among good documents.  Each class is a normal distribution with its own mean
and covariance.  Covariances are shrunk towards their diagonal and the pooled
variances, which keeps them invertible when a class is small or a statistic
hardly varies in it.  A document's score is the posterior probability of the
good class, from the difference of two log densities: Mahalanobis distances by
Cholesky factors that are computed once.

The class moments are plain aggregates, so every labelled row counts and none
has to be brought together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices

FEATURES = ("length", "symbols", "capitals", "digits", "exclamations", "word_length", "line_words",
            "word_repeats", "pair_repeats", "top_word", "loose_marks")
_UPPER, _LOWER, _DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))
#: ASCII signs that running prose hardly uses.
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``FEATURES``; an empty text has well-defined ones."""
    data, tokens = text.encode("utf-8", "replace"), text.split()
    # The constants keep one sign or word in a very short text from looking like a habit.
    size, count = len(data) + 50, len(tokens) + 5
    of = lambda signs: len(data) - len(data.translate(None, signs))
    upper, lower = of(_UPPER), of(_LOWER)
    pairs, counts = len(set(zip(tokens, tokens[1:]))), Counter(tokens)
    rare = lambda share: math.log(share + 0.002)
    return [
        math.log1p(len(tokens)),
        rare(of(_SYMBOLS) / size),
        rare(upper / (upper + lower + 20)),
        rare(of(_DIGITS) / size),
        rare(data.count(b"!") / size),
        math.log((len(text) + 30) / count),
        math.log(count / (text.count("\n") + 1)),
        rare(sum(map(eq, tokens, tokens[1:])) / count),
        rare(max(0, len(tokens) - 1 - pairs) / count),
        math.log((max(counts.values(), default=0) + 1) / count),
        rare(sum(counts[mark] for mark in "|-*") / count),
    ]


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, features`` for every row of ``docs``; a null text counts as empty."""
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, features array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions, of label 0 and of label 1, ready to score."""

    means: np.ndarray
    factors: np.ndarray  # inverses of the Cholesky factors of the covariances
    offsets: np.ndarray  # log prior less half the log determinant

    @classmethod
    def fit(cls, labelled: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
        """Fit to all rows of ``features, label`` with label 0 or 1; None unless both labels occur."""
        size = len(FEATURES)
        pairs = list(combinations_with_replacement(range(size), 2))
        value = lambda i: F.col("features")[i]
        found = (labelled.where(F.col("label").isin(0, 1)).groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(value(i)) for i in range(size)]).alias("mean"),
                      F.array(*[F.covar_pop(value(i), value(j)) for i, j in pairs]).alias("covariance"))
                 .orderBy("label").collect())
        if len(found) < 2:
            return None
        counts = np.array([row["n"] for row in found], float)
        covariances = np.zeros((2, size, size))
        for covariance, row in zip(covariances, found):
            for (i, j), v in zip(pairs, row["covariance"]):
                covariance[i, j] = covariance[j, i] = v
        own = np.stack([np.diag(np.diag(c)) for c in covariances])
        pooled = np.average(own, axis=0, weights=counts)
        covariances = (1 - shrinkage) * covariances + shrinkage * (own + pooled) / 2 + 1e-4 * np.eye(size)
        factors = np.linalg.cholesky(covariances)
        offsets = np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(np.array([row["mean"] for row in found]), np.linalg.inv(factors), offsets)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Posterior probability of label 1 for each row."""
        whitened = np.einsum("cij,ncj->nci", self.factors, features[:, None] - self.means)
        density = self.offsets - (whitened**2).sum(2) / 2
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def quality_scores(features: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """``doc_id, score`` from ``doc_id, features``; without a model every score is 0.5."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: QuadraticDiscriminant | None, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``; all rows without a model.

    Statistics are computed anew here: reading texts twice costs less than
    shuffling them to join their scores.
    """
    if model is None:
        return docs
    at = docs.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = np.array([statistics(text or "") for text in batch.column(at).to_pylist()])
            yield batch.filter(pa.array(model.score(features) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
