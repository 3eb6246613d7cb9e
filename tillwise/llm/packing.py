"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut; the pieces are packed by best-fit
decreasing: longest piece first, each into the open sequence that it fills
best.  The open sequences sit in a segment tree over their remaining capacity,
so finding the tightest one takes logarithmic time.

Pieces are dealt at random to shards of a bounded number of pieces, and each
shard is packed in one task.  A task holds two numbers for each piece, so shards
can be large, and what packing them apart costs is a few sequences each.  Only
piece lengths are shuffled; the token ids stay where they were written.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import row_numbers, slices, stored

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def load_tokenizer(ranks: bytes):
    """The tokenizer of a rank file: a line for each token with its bytes in base64 and its id."""
    import tiktoken

    tokens = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


#: White space that the split pattern may not get through, as its search for the last sign before a word is limited.
LONG_SPACE = re.compile(r"\s{100000,}")


def token_ids(tokenizer, text: str) -> list[int]:
    """The ids of ``text``.

    A run of white space is a word of its own but for its last sign, which goes
    with what follows.  So a run that is too long for the split pattern is
    encoded apart, without that sign.
    """
    encode = lambda part: tokenizer.encode(part, allowed_special="all")
    try:
        return encode(text)
    except ValueError:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += encode(text[at:run.start()]) + tokenizer._encode_single_piece(text[run.start():end])
            at = end
        return ids + encode(text[at:])


def piece_bounds(tokens: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece of a document: all are ``length`` long but the first, which may be shorter."""
    start, end = 0, tokens % length or length
    while start < tokens:
        yield start, end
        start, end = end, end + length


def tokenized_pieces(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row, doc_id, piece, start, length, tokens``: every document's ids and ``end_id``, cut to ``length``.

    ``row`` is a number of the piece's own, and ``tokens`` holds the ids as
    unsigned 32-bit integers, lowest byte first.  The rank file is read here and
    shipped with the job, so executors need no copy of it.  The pieces are stored,
    so that packing and writing them doesn't tokenise twice.

    * A null or empty text is a document of one token, ``end_id``.
    * The end-of-text mark counts as one token also where a text spells it out.
    * Each row is a document of its own, also if it repeats an id; ids may be null.
    * Other columns of ``docs`` are not read.
    """
    ranks = Path(ranks_path).read_bytes()
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, numbers = load_tokenizer(ranks), row_numbers()
        for batch in slices(batches):
            out: list[tuple] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(array("I", token_ids(tokenizer, text) + [end_id]), "<u4")
                out += [(next(numbers), i, piece, a, b - a, ids[a:b].tobytes())
                        for piece, (a, b) in enumerate(piece_bounds(len(ids), length))]
            row, source, piece, start, size, tokens = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), batch.column("doc_id").take(pa.array(source)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(tokens, pa.binary())],
                ["row", "doc_id", "piece", "start", "length", "tokens"])

    pieces = rows.mapInArrow(cut, f"row long, doc_id {id_type}, piece int, start long, length long, tokens binary")
    return stored(pieces, "pieces")


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of their counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, capacity: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            self._change(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least capacity of at least ``length``, and that capacity; None if none has it."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each length; give them in decreasing order."""
    bins, used = OpenSequences(capacity), 0
    for length in lengths:
        found = bins.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence, left = found
        yield sequence, capacity - left
        bins.add(sequence, left - length)


def pack_pieces(pieces: DataFrame, length: int = 1024, shard_pieces: int = 262_144) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, and without ``row``.

    ``pieces`` has ``row``, a number of its own in each row, and ``length``, at
    most the ``length`` of a sequence.  The pieces of a sequence fill it from
    offset 0 without gaps.  Sequence numbers are unique but not consecutive.
    Columns that aren't needed, such as the tokens, are best dropped before.
    """
    shards = pieces.count() // shard_pieces + 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row"], ascending=False, ignore_index=True)
        places = np.array(list(best_fit(shard["length"].tolist(), length)), "int64")
        return pd.DataFrame({"packed_row": shard["row"], "sequence_id": shard["shard"] * 2**32 + places[:, 0],
                             "offset": places[:, 1]})

    places = (pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
              .groupBy("shard").applyInPandas(pack, "packed_row long, sequence_id long, offset long"))
    return pieces.join(places, F.col("row") == F.col("packed_row")).drop("row", "packed_row")
