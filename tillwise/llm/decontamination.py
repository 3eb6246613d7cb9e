"""Training documents that contain passages of a benchmark.

The training texts get a positional inverted index: for every document, the
positions of each term, sorted by term.  Only terms of the benchmark are
indexed, since no other can be part of a match.  The index lies in files that
any number of tasks search at once.

A phrase is looked up from its rarest term: each posting of that term proposes
a start, and the postings of the other terms, shifted by their place in the
phrase, confirm or reject it, rarest first.  With some slack around each place
the same search finds proximity matches: the rarest term may then be out of its
place too, so every start within the slack is tried.

The benchmark is the query set.  It goes to the tasks in blocks of bounded size,
each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.llm.batches import slices, stored

#: Bytes of words: digits, letters in lower case, and all of other scripts. The rest separates words.
_KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_FOLD = bytes(b if b in _KEPT else b + 32 if b + 32 in _KEPT and b < 128 and chr(b).isalpha() else 32 for b in range(256))
#: Candidate starts checked at a time.
CANDIDATES = 2_000_000


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of all other scripts, A-Z in lower case."""
    return text.translate(_FOLD).split()


@dataclass
class Phrases:
    """Windows of benchmark words, coded by the benchmark's own vocabulary."""

    terms: dict[bytes, int]
    codes: np.ndarray  # a row for each window; -1 after the end of a short one
    lengths: np.ndarray
    items: list[str]  # for each window

    @classmethod
    def of(cls, items: Iterable[Row], size: int) -> Phrases:
        terms: dict[bytes, int] = {}
        windows: dict[tuple, None] = {}
        for item in items:
            coded = [terms.setdefault(word, len(terms)) for word in words(bytes(item["text"]))]
            windows |= {(item["item_id"], *coded[i:i + size]): None for i in range(max(1, len(coded) - size + 1)) if coded}
        codes = np.full((len(windows), size), -1, np.int64)
        for i, (_, *coded) in enumerate(windows):
            codes[i, :len(coded)] = coded
        return cls(terms, codes, (codes >= 0).sum(1), [window[0] for window in windows])

    def find(self, documents: np.ndarray, terms: np.ndarray, positions: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Matches as arrays of document, window, start, end and whether every word is exactly in place.

        The three arrays are postings, sorted by document, term and position.
        """
        if not len(terms) or not len(self.codes):
            return
        margin = self.codes.shape[1] + 4 * slack
        span = int(positions.max()) + 2 * margin + 1
        key = lambda document, term, position: (document * len(self.terms) + term) * span + position + margin
        postings = key(documents, terms, positions)

        frequency = np.append(np.bincount(terms, minlength=len(self.terms)), len(terms) + 1)  # the last is for -1
        present = np.flatnonzero((frequency[self.codes] > 0).all(1))
        order = np.argsort(frequency[self.codes[present]], axis=1, kind="stable")  # rarest term first
        rarest = self.codes[present, order[:, 0]]
        by_term = np.argsort(rarest, kind="stable")
        first = np.searchsorted(rarest[by_term], np.arange(len(self.terms) + 1))

        def confirmed(document: np.ndarray, window: np.ndarray, start: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
            """The candidates that have every word within ``reach`` places of its own."""
            for rank in range(self.codes.shape[1]):
                place = order[window, rank]
                term = self.codes[present[window], place]
                wanted = key(document, term, start + place)
                at = np.minimum(np.searchsorted(postings, wanted - reach), len(postings) - 1)
                keep = ((postings[at] >= wanted - reach) & (postings[at] <= wanted + reach)) | (term < 0)
                document, window, start = document[keep], window[keep], start[keep]
            return document, window, start

        proposing = np.flatnonzero(np.diff(first)[terms])
        proposed = np.diff(first)[terms[proposing]]
        parts = np.cumsum(proposed) // CANDIDATES
        near = []
        for part in np.split(np.arange(len(proposing)), np.flatnonzero(np.diff(parts)) + 1):
            posting, times = np.repeat(proposing[part], proposed[part]), proposed[part]
            nth = np.arange(len(posting)) - np.repeat(np.cumsum(times) - times, times)
            window = by_term[first[terms[posting]] + nth]
            start = positions[posting] - order[window, 0]
            # A start within the slack of this one can only match if all words are within twice the slack here.
            possible = start >= -slack
            document, window, start = confirmed(documents[posting][possible], window[possible], start[possible], 2 * slack)
            at = start >= 0
            document_at, window_at, start_at = confirmed(document[at], window[at], start[at], 0) if slack else (document, window, start)
            yield (document_at, present[window_at], start_at, start_at + self.lengths[present[window_at]], np.ones(len(start_at), bool))
            for shift in range(-slack, slack + 1) if slack else ():
                at = start + shift >= 0
                near.append(np.stack(confirmed(document[at], window[at], start[at] + shift, slack)))
        if near:
            document, window, start = np.unique(np.concatenate(near, axis=1), axis=1)
            exact = confirmed(document, window, start, 0)
            document, window, start, end = merged_starts((document, window, start), exact, slack)
            yield document, present[window], start, end + self.lengths[present[window]], np.zeros(len(start), bool)


def merged_starts(near: tuple[np.ndarray, ...], exact: tuple[np.ndarray, ...], slack: int) -> tuple[np.ndarray, ...]:
    """Document, window, first and last start of each run of neighbouring starts.

    Both arguments are document, window and start, sorted.  Starts within
    ``slack`` of an exact one only repeat it and are left out.
    """
    document, window, start = near
    span = int(start.max(initial=0)) + 2 * slack + 2
    windows = int(window.max(initial=0)) + 1
    place = lambda document, window, start: (document * windows + window) * span + start + slack
    found, sure = place(*near), place(*exact)
    if len(sure):
        at = np.minimum(np.searchsorted(sure, found - slack), len(sure) - 1)
        own = (sure[at] < found - slack) | (sure[at] > found + slack)
        document, window, start, found = document[own], window[own], start[own], found[own]
    first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    last = np.append(first[1:], len(found))[:len(first)] - 1
    return document[first], window[first], start[first], start[last]


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """The benchmark in blocks of about ``block_bytes`` of text, at least one."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()


def positional_index(docs: DataFrame, terms: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text_hash, n_words, terms, positions``: each document's postings for ``terms``, sorted by term."""
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = vocabulary.value.get
        for batch in slices(batches):
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                coded = np.array([code(word, -1) for word in words(text)], np.int32)
                positions = np.flatnonzero(coded >= 0)
                positions = positions[np.argsort(coded[positions], kind="stable")]
                counts.append(len(coded))
                found.append((coded[positions], positions.astype(np.int32)))
            offsets = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), *lists],
                                             ["doc_id", "text_hash", "n_words", "terms", "positions"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(index, f"doc_id {id_type}, text_hash long, n_words long, terms array<int>, positions array<int>")


def find_phrases(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    """``doc_id, text_hash, start, end, item_id, exact`` for every window of ``phrases`` found in ``index``."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in slices(batches, 2048):
            terms, positions = (batch.column(c).flatten().to_numpy() for c in ("terms", "positions"))
            documents = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
            for document, window, start, end, exact in wanted.find(documents, terms.astype(np.int64), positions.astype(np.int64), slack):
                source = pa.array(document)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(source), batch.column("text_hash").take(source), pa.array(start),
                     pa.array(end), pa.array([wanted.items[i] for i in window.tolist()], pa.string()), pa.array(exact)],
                    ["doc_id", "text_hash", "start", "end", "item_id", "exact"])

    id_type = index.schema["doc_id"].dataType.simpleString()
    return (index.select("doc_id", "text_hash", "terms", "positions")
            .mapInArrow(search, f"doc_id {id_type}, text_hash long, start long, end long, item_id string, exact boolean"))


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0,
                      block_bytes: int = 32 << 20, **columns: str) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages it contains.

    ``items`` has ``item_id, text``.  Any ``window`` consecutive words of an item
    are a phrase; an item of fewer words is one phrase.  Returns ``doc_id,
    n_words, n_hit`` (words inside exact matches), ``matches`` (an array of
    ``start, end, item_id, exact``, word positions from 0, sorted) and
    ``text_hash``.  With ``slack``, a phrase whose words all lie within that many
    places of their own also matches, with ``exact`` false.  Neighbouring starts
    of one phrase are one such match, from the first start to the last end.

    * Null and empty texts have no words, in documents and in items.
    * An item with a null id is found under an empty id.
    * Rows that repeat both id and text get the same matches.
    * Other columns are not read.
    """
    indexes, found = [], []
    for block in item_blocks(items, block_bytes):
        phrases = Phrases.of(block, window)
        indexes.append(stored(positional_index(docs, phrases.terms, **columns), "positional-index"))
        found.append(find_phrases(indexes[-1], phrases, slack))
    matches = (reduce(DataFrame.union, found)
               .groupBy(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash"))
               .agg(F.sort_array(F.collect_set(F.struct("start", "end", "item_id", "exact"))).alias("matches")))
    # Matches overlap, so count from the furthest end so far.
    covered = F.aggregate(
        F.filter("matches", lambda m: m["exact"]), F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto")),
        lambda done, m: F.struct((done["words"] + F.greatest(m["end"] - F.greatest(m["start"], done["upto"]), F.lit(0))).alias("words"),
                                 F.greatest(m["end"], done["upto"]).alias("upto")),
        lambda done: done["words"])
    rows = indexes[0].select("doc_id", "text_hash", "n_words")
    return (rows.join(matches, rows["doc_id"].eqNullSafe(matches["in_id"]) & (rows["text_hash"] == matches["in_hash"]), "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                    F.coalesce("matches", F.array().cast(matches.schema["matches"].dataType)).alias("matches"), "text_hash"))
