"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of the
    edges (``a``, ``b``). Edges may repeat and point either way.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Both keep
    the number of edges, and long chains shrink by a constant factor. Every round is
    stored in the shared checkpoint folder.
    """
    def smallest(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return links.join(least, "a")

    edges = edges.where("a != b").select("a", "b")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = smallest(down)
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
            .where("a != b").distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
