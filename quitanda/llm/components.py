"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that can be reached) for every id in links ``a, b``.

    Each round points every id's neighbours at the smallest of them, first the larger and then the smaller ones,
    until the links form stars. The number of rounds grows with the logarithm of the longest path.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.join(least, "a").where("b > a").select(F.col("root").alias("a"), "b").distinct()
        least = links.groupBy("b").agg(F.min("a").alias("root"))
        links = links.join(least, "b").select(F.col("root").alias("x"), F.explode(F.array("a", "b")).alias("y"))
        links = links.where("x < y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
