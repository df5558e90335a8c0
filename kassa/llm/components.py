"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id of ``links`` (a, b: long) with the smallest id it can reach.

    Returns ``id`` and ``component``; null ends and loops are ignored. In turn, each node hands its larger
    neighbours, then its smaller ones, to the smallest of them, until the links no longer change. That takes a
    number of rounds logarithmic in the longest path, and no round makes more links than there are. Nodes are
    reduced with partial aggregation, and every round is stored, so nothing is recomputed.
    """
    edges = stored(links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
