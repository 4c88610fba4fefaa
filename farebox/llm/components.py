"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import Workspace


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node around them (large-star or small-star step).

    ``edges`` hold (node, low) with node > low. The least neighbour is a partial
    aggregate, and the join that follows can split a node with very many neighbours.
    """
    flipped = edges.select(F.col("low").alias("node"), F.col("node").alias("low"))
    around = edges.unionByName(flipped) if larger else edges
    least = around.groupBy("node").agg(F.min("low").alias("least"))
    if larger:
        least = least.select("node", F.least("node", "least").alias("least"))
        linked = flipped.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        linked = edges.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        linked = linked.unionByName(least.withColumnRenamed("least", "low"))
    return linked.where("node > low").distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its least node.

    ``edges`` has two bigint columns, in any direction, with loops and repeats allowed.
    Alternating large-star and small-star steps keep at most one edge per node and
    neighbourhood, and end after a number of rounds that grows with the logarithm of the
    longest path. Each round is a stored table, so a lost executor costs one round.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    current = work.save(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "edges"
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            break
        seen = state
        current = work.save(_star(_star(current, larger=True), larger=False), "edges")
    return current.select("node", F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
