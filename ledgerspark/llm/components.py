"""Connected components of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerspark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a, b``) but the roots; a root is its component's smallest node.

    Every round points the larger neighbours of each node to its smallest
    neighbour and then does the same with the smaller ones. Only minima are
    gathered by node, so a node with many links burdens no task. Rounds grow
    with the logarithm of the longest chain, and each ends in a stored table.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    now, mark = stored(ordered(links), "links"), None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = total
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = ordered(both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("least").alias("b"))
        now = stored(ordered(small), "links")
