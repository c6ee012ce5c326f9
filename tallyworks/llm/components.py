"""Connected components of a graph that is stored as a table of edges.

Alternates two steps, each a grouped minimum and a join: every node links its larger
neighbours to the smallest node it knows, then itself and its smaller neighbours to it. Both
keep the components as they are and shorten all paths, so a few dozen rounds suffice even for
long chains, and no node ever gathers its neighbours in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import stage


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (a, b) with a > b; again edges with a > b."""
    known = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if larger:
        known = known.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("next")))
    smallest = known.groupBy("node").agg(F.min("next").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    joined = known.join(smallest, "node")
    if larger:
        linked = joined.where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("next").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node of its component.

    Returns (node, component) for every node that has an edge to another node. Edges may
    repeat and point either way; those with a null end or equal ends are ignored. No edges
    give an empty table.
    """
    spark = edges.sparkSession
    now = stage(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = _state(now)
    while before[0]:
        now = stage(spark, _link_to_smallest(_link_to_smallest(now, True), False), "components")
        after = _state(now)
        if after == before:
            break
        before = after
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
