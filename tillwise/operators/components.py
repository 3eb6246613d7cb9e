"""Connected components of a graph given as a table of edges.

Alternates two steps on the edges until they stop changing.  The large-star
step points every neighbour larger than a node at the smallest node around it;
the small-star step does the same for the smaller neighbours.  Every edge then
points at the smallest node of its component.  Chains shorten by a factor in
each round, so the number of rounds grows with the logarithm of the longest
chain, and no step gathers the neighbours of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """``node, neighbour, smallest``: edges with the smallest of ``node`` and all its neighbours."""
    smallest = (edges.groupBy(F.col("node").alias("around"))
                .agg(F.min("neighbour").alias("least")))
    return (edges.join(smallest, edges["node"] == smallest["around"])
            .select("node", "neighbour", F.least("node", "least").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    return (_point_at_smallest(both).where(F.col("neighbour") > F.col("node"))
            .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")))


def _small_star(edges: DataFrame) -> DataFrame:
    pointed = _point_at_smallest(edges)
    return (pointed.select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour"))
            .union(pointed.select("node", F.col("smallest").alias("neighbour")))
            .where(F.col("node") != F.col("neighbour")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` that has a neighbour.

    ``edges`` has two columns of one orderable type; their order within a row,
    repeated edges, self-loops and rows with a null don't matter.  ``component``
    is the smallest node that can be reached.  Loops until nothing changes.
    """
    checkpoint_root(edges.sparkSession)
    first, second = edges.columns
    edges = (edges.dropna().where(F.col(first) != F.col(second))
             .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("neighbour"))
             .distinct().checkpoint())
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        new_state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour")),
                              F.sum(F.xxhash64("neighbour", "node").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("neighbour").alias("node")).distinct()
    return edges.select("node", F.col("neighbour").alias("component")).union(roots.select("node", F.col("node").alias("component")))
