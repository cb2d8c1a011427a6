"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.frames import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_smallest(neighbours: DataFrame) -> DataFrame:
    """Connect every neighbour ``b`` of ``a``, and ``a`` itself, with the smallest of them all."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b")


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node of ``a - b`` edges; the root is the component's smallest node.

    Alternates two star steps: larger neighbours move to a node's smallest neighbour, then smaller ones do. The
    number of rounds grows with the logarithm of the graph's size, not with its diameter. Both steps keep the components.
    """
    edges = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before = None
    while True:
        large = _both_ways(edges)
        least = large.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = large.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tops = least.filter("a != least").select("a", F.col("least").alias("b"))
        large = large.unionByName(tops).filter("a != b").distinct()
        edges = saved(_hang_on_smallest(large).distinct(), "graph")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.count_distinct("a")).first()
        if state == before or state[0] == 0:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
