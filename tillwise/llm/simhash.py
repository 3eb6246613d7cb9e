"""Near-duplicate documents by SimHash, with BK-trees for the neighbour search.

Each document gets a 64-bit fingerprint.  Equal fingerprints are merged first,
so exact copies cost one row from then on.  Two fingerprints link when at most
``max_distance`` bits differ, and linked documents form one component.

All pairs would be too many.  If the 64 bits are cut into ``max_distance +
exact_blocks`` blocks, two linked fingerprints agree on at least
``exact_blocks`` whole blocks.  So each fingerprint goes to one shard for every
choice of that many blocks, and every link lies inside some shard.  A BK-tree
over the shard then finds each member's neighbours.

A shard larger than ``shard_size`` is cut into parts, and every two parts meet
in a shard of their own: no task holds more than two parts, and no link is lost.
From a shard come only enough links to connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices
from tillwise.operators.components import connected_components
from tillwise.session import reuse

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash over shingles of ``shingle`` words: a bit is 1 if more than half of the hashes set it.

    Words are what ASCII white space separates, A-Z in lower case.  A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    joined = b" ".join(words)
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(SEED)),
                         np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row of ``docs``."""
    rows = docs.select(docs[id_column].alias("doc_id"),
                       F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance from the parent.

    By the triangle inequality, a value within ``radius`` of a query lies below
    an edge whose distance is within ``radius`` of the query's own distance to
    the parent; other edges are not followed.  Small subtrees stay arrays.
    """

    LEAF = 128

    def __init__(self, values: np.ndarray):
        self.values, self.pivot = values, values[0]
        self.children: dict[int, BKTree] = {}
        if len(values) > self.LEAF:
            self.values, rest = values[:1], values[1:]
            distance = np.bitwise_count(rest ^ self.pivot)
            self.children = {int(d): BKTree(rest[distance == d]) for d in np.unique(distance)}

    def take(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Remove and return every value within ``radius`` of any query."""
        near = np.zeros(len(self.values), bool)
        if len(near):
            for part in np.array_split(queries, len(queries) // 4096 + 1):
                near |= (np.bitwise_count(part[:, None] ^ self.values) <= radius).any(0)
        found = [self.values[near]]
        self.values = self.values[~near]
        if self.children:
            distance = np.bitwise_count(queries ^ self.pivot).astype(int)
            for edge, child in self.children.items():
                if len(follow := queries[abs(distance - edge) <= radius]):
                    found.append(child.take(follow, radius))
        return np.concatenate(found)


def shard_links(values: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links that connect every group of ``values`` chained by distances of at most ``radius``.

    Grows one group at a time from its first member.  Each value leaves the
    tree when it is found, so a dense group soon leaves little to search, and
    gives one link for each member.
    """
    tree, links = BKTree(values), []
    for seed in values:
        found = tree.take(np.array([seed]), 0)
        while len(found):
            found = tree.take(found, radius)
            links.append(np.stack([np.full(len(found), seed), found]))
    return links


def shard_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints sorted by shard and the start of each shard, every shard whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        if held and shards[-1] == held[0].column("shard")[0].as_py():
            held.append(batch)
            continue
        last = int(np.searchsorted(shards, shards[-1]))
        yield _run([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield _run(held)


def _run(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    shards = np.concatenate([b.column("shard").to_numpy() for b in batches])
    values = np.concatenate([b.column("fingerprint").to_numpy() for b in batches]).view(np.uint64)
    return values, np.flatnonzero(np.diff(shards, prepend=shards[:1] - 1))


def near_links(prints: DataFrame, max_distance: int, exact_blocks: int, shard_size: int) -> DataFrame:
    """``a, b``: links that connect the distinct fingerprints of ``prints`` within ``max_distance`` bits."""
    blocks = max_distance + exact_blocks
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), exact_blocks)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    members = prints.select("fingerprint", F.explode(shards).alias("shard"))

    # At most one row for each shard_size members, so small enough to broadcast.
    large = reuse(members.groupBy("shard").count().where(F.col("count") > shard_size)
                  .select(F.col("shard").alias("large"), F.ceil(F.col("count") / shard_size).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.xxhash64("shard", F.least(part, other), F.greatest(part, other)))
    members = (members.join(F.broadcast(large), F.col("shard") == F.col("large"), "left")
               .select("fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(meetings)).alias("shard")))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, starts in shard_runs(b for b in batches if b.num_rows):
            sizes = np.diff(starts, append=len(values))
            first = starts[sizes == 2]  # most shards hold one or two members: no tree needed
            pairs = np.stack([values[first], values[first + 1]])
            links = [pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += shard_links(values[start:start + size], max_distance)
            a, b = np.concatenate(links, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return members.repartition("shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, exact_blocks: int = 2,
                    shard_size: int = 1 << 17, **columns: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    ``exact_blocks`` only moves work: each fingerprint goes to ``C(max_distance +
    exact_blocks, exact_blocks)`` shards, and with each block more, shards
    shrink about a thousandfold or more.  Raise it to 3 beyond some billion
    distinct texts.

    * Null, empty and blank texts have fingerprint 0 and link like any other.
    * Null ids are passed over when the smallest is chosen; a component with
      none else has a null ``component_id``.
    * Rows that repeat an id or a text get the same answer each.
    """
    prints = reuse(fingerprints(docs, shingle, **columns))
    unique = reuse(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(unique.select("fingerprint"), max_distance, exact_blocks, shard_size))
    members = (unique.join(linked, unique["fingerprint"] == linked["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = members.join(smallest, "component").select(F.col("fingerprint").alias("of"), "component_id")
    return (prints.join(answer, F.col("fingerprint") == F.col("of"))
            .select("doc_id", "fingerprint", "component_id"))
