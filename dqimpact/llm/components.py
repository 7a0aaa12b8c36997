"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.session import new_output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of edges ``a``, ``b``.

    Every round hangs each node's larger, then its smaller neighbours below the smallest one, until only
    stars are left; their number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared folder. Neighbours are never collected, so a node may have any number.
    """
    spark, folder, turn = edges.sparkSession, new_output_dir(edges.sparkSession, "components"), 0

    def save(df: DataFrame) -> DataFrame:
        nonlocal turn
        turn += 1
        df.write.parquet(f"{folder}/{turn}")
        return spark.read.parquet(f"{folder}/{turn}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is the larger node of each edge
    links = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = larger.distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        smaller = stars.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = save(smaller.union(least.select("a", "least")).where("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
