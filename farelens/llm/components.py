"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farelens.llm.shared import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the lowest ``b`` among all edges of the same ``a``."""
    lows = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    return edges.join(lows, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The ``component`` of each ``node`` that has an edge to another one, in ``edges`` (two columns of numbers).

    A component is named by its lowest node.  Edges with a null are ignored.  In each round, every node first
    hands its higher neighbours and then its lower ones over to its lowest neighbour, until only stars are
    left.  The number of rounds grows with the logarithm of a component's size.
    """
    a, b = edges.columns
    low, high = F.least(a, b).alias("b"), F.greatest(a, b).alias("a")
    edges = stored(edges.where(F.col(a) != F.col(b)).select(high, low).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        higher = stored(higher, "higher")
        lower = _lowest(higher)
        edges = stored(lower.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lower.select("a", F.col("low").alias("b"))).distinct(), "edges")
