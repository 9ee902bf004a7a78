"""Connected components of a graph given as a table of links.

Alternating star contraction: a round points every node and its neighbours at
the smallest node they can see, first over larger neighbours, then over
smaller ones.  Components of any shape, long chains included, collapse to
stars in a number of rounds that grows with the logarithm of the node count.
No round ever gathers a component in one task, and the table of links never
grows past its first size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.runtime import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its smallest member.

    ``links`` may repeat links, hold both directions, and link a node to
    itself; links with a NULL end are ignored.  Nodes that appear in no link
    are absent; a node linked only to itself is its own component.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    ends = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    alone = ends.where("u = v").select("u")
    edges, before = ends.where("u > v"), None
    while True:
        edges = _small_star(_large_star(edges))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    single = alone.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(roots).unionByName(single).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "links")
    return stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "links")
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stored(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
