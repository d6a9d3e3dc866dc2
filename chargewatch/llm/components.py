"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.llm.staging import Workspace


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node."""
    both = edges if larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # ``a`` is the node whose neighbours are joined; with larger_only these are its smaller ones.
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.where("a != least").select("a", F.col("least").alias("b"))).distinct()
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has two long columns; loops and repeats do no harm.  Each round
    links nodes to smaller ones until only stars are left, which takes a number
    of rounds that grows with the logarithm of the longest path.  Rounds are
    stored, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, previous, turn = work.save(edges, f"{name}-0"), None, 0
    while True:
        turn += 1
        stars = _toward_minimum(_toward_minimum(edges, larger_only=False), larger_only=True)
        following = work.save(stars, f"{name}-{turn}")
        state = following.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(f"{name}-{turn - 1}")
        edges = following
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        previous = state
