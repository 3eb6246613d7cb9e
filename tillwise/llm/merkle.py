"""A Merkle tree over a dataset, so that any row can be proved to belong to it.

Each group of rows, such as a source, has a tree of its own, and the roots of
these trees are the leaves of one more.  A node is the digest of up to ``FAN``
consecutive nodes below it.

The nodes are kept in logs, in postorder: a node is appended as soon as its last
child is.  A builder hashes an aligned run of ``BLOCK`` leaves, so builders need
nothing from each other, and a tree of any size takes as many as it has such
runs.  The last nodes of the logs are the leaves of the next round of builders.
Where a node stands in its log follows from the sizes of the subtrees before it,
so a proof picks its siblings by position, without searching.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ordering import sum_before
from tillwise.session import reuse

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS


def leaf_digest(*columns: Column) -> Column:
    """SHA-256, in lower-case hex, of the columns' values: each its length in bytes, a colon and the value, or ``-`` for null."""
    def framed(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def folded_root(leaf: Column, left: Column, right: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of a proof."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a subtree with ``leaves`` leaves and ``levels`` levels."""
    end = min((index + 1) * FAN**level, leaves)  # leaves appended before the node
    return (sum(-(-end // FAN**m) for m in range(level + 1))
            + sum((end - 1) // FAN**m for m in range(level + 1, levels + 1)) - 1)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes of a subtree in postorder."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == FAN and level < levels:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        append(level + 1, sha256("".join(children).encode()).hexdigest())

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def siblings(log: list[str], leaves: int, levels: int) -> Callable[[int], tuple[tuple[str, ...], tuple[str, ...]]]:
    """A function that gives, for a leaf, what stands left and right of its branch on each level."""
    @cache
    def path(level: int, index: int) -> tuple[tuple[str, ...], tuple[str, ...]]:
        if level == levels:
            return (), ()
        first, count = index - index % FAN, -(-leaves // FAN**level)
        node = lambda i: log[position(level, i, leaves, levels)]
        run = children(level, first, count)
        above = path(level + 1, index // FAN)
        return ("".join(run[:index - first]), *above[0]), ("".join(run[index - first + 1:]), *above[1])

    @cache
    def children(level: int, first: int, count: int) -> list[str]:
        return [log[position(level, i, leaves, levels)] for i in range(first, min(first + FAN, count))]

    return lambda leaf: path(0, leaf)


def _block_size(rank: str = "block") -> Column:
    return F.least(F.lit(BLOCK), F.col("size") - F.col(rank) * BLOCK)


def _levels(size: int) -> int:
    """Levels that a builder adds in a tree of ``size`` leaves."""
    return min(height(size), BLOCK_LEVELS)


def _proofs(leaves: DataFrame, trees: int | None) -> DataFrame:
    """``leaves`` with their ``subroot``, ``root`` and siblings (``left``, ``right``).

    ``leaves`` has ``tree``, ``rank`` (from 0), ``size`` (of the tree), ``digest``
    and ``carried``.  ``trees`` is the number of trees whose roots are to be
    joined, or None in the tree of these roots.
    """
    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("rank")
        tree, size, block = (rows.column(c)[0].as_py() for c in ("tree", "size", "block"))
        log = append_log(rows.column("digest").to_pylist(), _levels(size))
        return pa.table({"tree": [tree], "size": pa.array([size], pa.int64()), "block": [block], "log": pa.array([log], pa.list_(pa.string()))})

    leaves = leaves.withColumn("block", F.floor(F.col("rank") / BLOCK))
    blocks = reuse(leaves.select("tree", "rank", "size", "block", "digest").groupBy("tree", "block")
                   .applyInArrow(build, "tree long, size long, block long, log array<string>"))
    top = F.element_at("log", -1)
    nothing = F.array().cast("array<string>")
    if (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        above = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("digest"),
                              F.struct("tree", "block").alias("carried"))
        above = _proofs(above, trees)
    elif trees is not None:
        above = blocks.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(trees).cast("long").alias("size"),
                              top.alias("digest"), F.struct("tree", "block").alias("carried"))
        above = _proofs(above, None).withColumn("subroot", F.col("digest"))
    else:
        above = blocks.select(F.struct("tree", "block").alias("carried"), F.lit(None).cast("string").alias("subroot"), top.alias("root"),
                              nothing.alias("left"), nothing.alias("right"))
    above = above.select("carried.*", "subroot", "root", F.col("left").alias("above_left"), F.col("right").alias("above_right"))

    def prove(members: pa.Table, logs: pa.Table) -> pa.Table:
        log = logs.to_pylist()[0]
        first, size = log["block"] * BLOCK, log["size"]
        path = siblings(log["log"], min(BLOCK, size - first), _levels(size))
        found = [path(rank - first) for rank in members.column("rank").to_pylist()]
        side = lambda i, above: pa.array([[*p[i], *log[above]] for p in found], pa.list_(pa.string()))
        same = lambda name: pa.array([log[name]] * len(found), pa.string())
        return pa.table({"digest": members.column("digest"), "carried": members.column("carried"), "subroot": same("subroot"),
                         "root": same("root"), "left": side(0, "above_left"), "right": side(1, "above_right")})

    carried = leaves.schema["carried"].dataType.simpleString()
    return (leaves.select("tree", "block", "rank", "digest", "carried").groupBy("tree", "block")
            .cogroup(blocks.join(above, ["tree", "block"]).groupBy("tree", "block"))
            .applyInArrow(prove, f"digest string, carried {carried}, subroot string, root string, left array<string>, right array<string>"))


def merkle_proofs(rows: DataFrame, columns: list[str], group_column: str = "source", id_column: str = "doc_id",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """A proof for every row of ``rows``: ``doc_id, leaf, subroot, root, left, right``, after the columns named in ``carry``.

    A leaf is the digest of the row's ``columns``.  Leaves are ordered by id
    within their group, and the groups' roots by group, nulls first in both.
    ``left`` and ``right`` hold what stands beside the leaf's branch on each
    level from the leaf to the root; ``folded_root`` puts them together.

    * Null values, also of the id or the group, differ from empty ones.
    * Rows that repeat an id are ordered by their leaf; equal rows are leaves of their own.
    * A table of one row has a proof without siblings, and an empty one has no proofs.
    * Other columns of ``rows`` don't count and may have any names.
    """
    carried = F.struct(rows[id_column].alias("doc_id"), *[rows[c].alias(f"carried_{i}") for i, c in enumerate(carry)])
    leaves = reuse(rows.select(rows[group_column].alias("grouped"), leaf_digest(*[rows[c] for c in columns]).alias("digest"),
                               carried.alias("carried")))
    order = ["carried.doc_id", "digest"]
    sorted_leaves = reuse(leaves.repartitionByRange("grouped", *order).withColumn("part", F.spark_partition_id()))
    counts = sorted_leaves.groupBy("grouped", "part").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grouped")
    offsets = counts.select("grouped", "part", F.sum("n").over(group).alias("size"),
                            (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before"))
    groups = reuse(sum_before(counts.select("grouped", F.lit(1).alias("one")).distinct(), "grouped", "one", "tree"))
    offsets = (offsets.join(groups.select(F.col("grouped").alias("of"), "tree"), F.col("grouped").eqNullSafe(F.col("of")))
               .select("of", F.col("part").alias("of_part"), "tree", "size", "before"))
    here = Window.partitionBy("grouped", "part").orderBy(*order)
    ranked = (sorted_leaves.withColumn("at", F.row_number().over(here) - 1)
              .join(offsets, F.col("grouped").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
              .select("tree", (F.col("before") + F.col("at")).alias("rank"), "size", "digest", "carried"))
    found = _proofs(ranked, groups.count())
    return found.select(*[F.col(f"carried.carried_{i}").alias(c) for i, c in enumerate(carry)], "carried.doc_id",
                        F.col("digest").alias("leaf"), "subroot", "root", "left", "right")
