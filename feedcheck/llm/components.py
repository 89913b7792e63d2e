"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.runtime import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    With ``larger_only`` the neighbours above the node move; else those below it and the
    node itself. The smallest neighbour is aggregated before it meets the edges again, so a
    hub is an ordinary (splittable) key of a join and never a group held by one task.
    """
    if larger_only:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = near.join(least, "a")
    if larger_only:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its least node.

    Alternates the two star operations until each component is a star around its least node.
    Every round writes the edges to the shared folder, so no lineage builds up and a lost
    executor costs one round at most. Loops and repeated edges are ignored; nodes without
    another neighbour are absent.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "edges")
