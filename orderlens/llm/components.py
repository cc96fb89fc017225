"""Connected components of a graph that is too large for one machine.

Alternating large-star and small-star steps: each step points the neighbours of every vertex at
the smallest vertex among them, until every component is a star around its smallest vertex. The
number of steps grows with the logarithm of the longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a vertex at the smallest vertex of its neighbourhood."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("lowest"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("lowest").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a vertex, and the vertex itself, at the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("lowest"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("lowest").alias("v")).where("u > v")
    return moved.union(lowest.select("u", F.col("lowest").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) of every vertex of ``edges`` (a, b); the root is the component's smallest vertex.

    Self-loops and repeated edges are allowed; a self-loop alone names no vertex. Null ends are ignored.
    """
    stars = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        # Equal edge sets have equal counts and equal exclusive-or of their hashes.
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = saved(_small_star(_large_star(stars)))
    return stars.select(F.col("u").alias("vertex"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct()
    )
