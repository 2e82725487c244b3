"""Connected components of an undirected graph with DataFrame joins.

The alternating large-star / small-star algorithm of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", SoCC 2014) needs O(log^2 n) rounds however long the chains are,
where plain minimum-label propagation needs as many rounds as the graph's
diameter. Each round is two joins and two aggregations over the edge list;
the edge list is checkpointed every round so the plan stays short, and the
loop on the driver only reads one flag per round. A component's centre is on
most of its edges, so the joins let such a key be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.operators.joins import join_splitting_hot_keys
from motionlake.scratch import written


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (lo, hi) pairs without self-loops."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    least = _both_ways(edges).groupBy("a").agg(F.min("b").alias("m"))
    moved = join_splitting_hot_keys(edges, least.select("a", F.least("a", "m").alias("m")), ["a"])
    return _normalized(moved.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of that set."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = join_splitting_hot_keys(edges, least, ["b"]).select("a", F.col("m").alias("b"))
    return _normalized(moved.unionByName(least.select(F.col("b").alias("a"), F.col("m").alias("b"))))


def _settled(edges: DataFrame) -> bool:
    """True once every component is a star: each larger end has one edge and is nobody's centre."""
    ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("a").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the component's least node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Nodes without
    edges are not returned; callers add them as their own components.
    """
    current = written(_normalized(edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())))
    while not _settled(current):
        current = written(_small_star(_large_star(current)))
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.unionByName(leaves).distinct()
