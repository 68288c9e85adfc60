"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketeer.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (columns a and b, longs).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows. The
    number of rounds grows with the logarithm of a component's size, and each
    round is a join and an aggregation, so no component is gathered anywhere.
    """
    links = materialise(_ordered(edges).distinct(), "component-edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialise(_ordered(large).distinct(), "component-edges")
        # links go from a smaller node a to a larger node b: the smaller neighbours of b are its a's.
        nearest = links.groupBy("b").agg(F.min("a").alias("least"))
        small = links.join(nearest, "b").select("a", "b", "least")
        links = materialise(
            small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .transform(_ordered).distinct(), "component-edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
