"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node `m` seen from `u`, itself included."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return edges.join(least, edges["u"] == least["w"]).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = _nearest_smallest(both).where("v > u")
    return seen.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    seen = _nearest_smallest(down)
    moved = seen.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of `edges` (two columns of one orderable type) to its component's smallest node.

    Returns `node`, `root`; nodes without an edge to another node do not appear. Null ends and
    self-loops are ignored. Alternates large-star and small-star rewiring, which keeps at most
    one edge per pair and ends when every node points straight at its root. The smallest
    neighbour is a partial aggregate, so a node with very many edges costs one row per task.
    Each pass is checkpointed, so a lost executor repeats one pass only.
    """
    a, b = edges.columns
    now = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    mark = None
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = seen
