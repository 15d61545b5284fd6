"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def _to_smallest(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Connect the neighbours ``b`` of every ``a`` to the smallest of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    if keep_self:
        return (edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.where("a != least")).distinct())
    return edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``: long).

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest chain.  Minima
    are combined before each shuffle, so a node with very many neighbours
    is no burden.  Rounds are stored, which cuts the lineage.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
                   .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_smallest(_to_smallest(both, keep_self=False), keep_self=True), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
