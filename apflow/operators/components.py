"""Connected components of a graph that no single task could hold.

Alternating large-star and small-star steps hang every node under the smallest
node it can see.  The number of rounds grows with the logarithm of the longest
chain, not with its length.  Each step is one grouped minimum and one join on
the edge list, so the neighbours of a busy node are combined before the
shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    """A value that changes when the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges lead from larger to smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of the edge list with the smallest node of its component: ``node``, ``component``.

    Edges have no direction and may repeat or join a node to itself; those with a null end are
    ignored.  Each round's edges are checkpointed, which needs a checkpoint folder.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    ends = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    alone = ends.where("u = v").select("u", "v")
    links = ends.where("u > v")
    before, now = None, _mark(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _mark(links)
    roots = links.select(F.col("v").alias("u"), "v").distinct()
    labels = links.unionByName(roots)
    return labels.unionByName(alone.join(labels, "u", "left_anti")).select(
        F.col("u").alias("node"), F.col("v").alias("component")
    )
