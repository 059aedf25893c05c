"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for each node of links (a, b): the smallest node that it reaches.

    Links are replaced by links to the smallest neighbour, in turn over larger
    and smaller neighbours, until nothing changes (about log2 of the longest
    path). Only minima are gathered, never a node's neighbours, so a hub is no
    heavier than its links. Each turn is written under folder, which cuts the
    lineage.
    """
    spark = links.sparkSession
    now = links.select("a", "b").where("a <> b").distinct()
    before = None
    for turn in range(200):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select("b", "m").union(least.select("a", "m")).where("b <> m")
        path = f"{folder}/turn-{turn}"
        smaller.toDF("a", "b").distinct().write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        now.select("b", "b").distinct())
