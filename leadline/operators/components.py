"""Connected components of a graph given as edges.

Alternating large-star and small-star rounds (Kiveris et al., 2014, "Connected
Components in MapReduce and Beyond").  The smallest neighbour of a node comes from
a partial aggregate joined back to the edges, so a node with very many neighbours
is neither collected nor handled by one task.  Each round is written to the shared
checkpoint folder: lineage stays short and a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), without self-loops or repeats."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m"))
    linked = both.filter(F.col("b") > F.col("a")).join(lowest, "a")
    return _orient(linked.select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _orient(moved.unionByName(lowest.select("a", F.col("m").alias("b"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node has two edges down, or one down and one up.

    Rounds keep each component connected, so it is then one star around its smallest node.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("e")).select("e.*")
    busy = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return busy.filter("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is its smallest node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Rounds go on until
    nothing changes, whatever the length of the chains.  Null ends are left out.
    """
    current = saved_table(_orient(edges))
    while not _is_star_forest(current):
        current = saved_table(_small_star(_large_star(current)))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
