"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.common import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (long columns ``a``, ``b``) to its component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each step
    is a minimum per node and a join, so a node with very many neighbours is
    pre-aggregated and its join partition can be split.  The number of rounds
    grows with the logarithm of the longest chain.  Nodes without edges, loops
    and null ends are not in the result; an empty graph gives an empty result.
    """
    edges = written(edges.filter("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest).distinct())
        edges = written(edges, "edges")
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
