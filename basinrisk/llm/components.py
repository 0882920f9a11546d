"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.session import cut_lineage


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link nodes to the least node next to them: larger neighbours, or smaller ones and the node itself."""
    if both_ways:
        links = links.union(links.select("b", "a"))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
    near = links.join(least, "a")
    if both_ways:
        return near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
    return (near.where(F.col("b") != F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
            .union(least.select("a", F.col("_m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it reaches) for each end of ``links`` (``a``, ``b``).

    Rounds of two steps turn every component into a star around its least node.
    Each round is written to the shared checkpoint folder; the number of rounds
    grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.where("a != b").distinct())
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
        links = cut_lineage(_to_least(_to_least(links, both_ways=True), both_ways=False))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b"))).distinct())
