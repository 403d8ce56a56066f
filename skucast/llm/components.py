"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.session import materialize


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node with the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours with the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for nodes that have an edge.

    ``edges`` has two columns of comparable ids, in any direction; repeats and
    loops do no harm, and edges with a null end are left out.  Every step sums up
    a node's neighbours by their minimum before the shuffle, so a node with very
    many edges does not gather them in one task.  Steps repeat until the edges no
    longer change, when each points from a node to its component.
    """
    left, right = edges.columns
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    edges, seen = materialize(edges.distinct()), None
    while True:
        edges = materialize(small_star(large_star(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
