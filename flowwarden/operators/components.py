"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest node it can reach.

    Alternates two steps until the edges stop changing. The first links each node's larger
    neighbours to its smallest one, the second its smaller neighbours. Both keep components
    intact, never add edges, and halve long chains, so few rounds are needed.
    """
    current = checkpoint(edges.filter("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = larger.filter("a > b")
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        current = checkpoint(smaller.union(least.select("a", F.col("low").alias("b"))).distinct())
        # Equal row counts and hash sums mean an unchanged edge set.
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(members.select(F.col("root").alias("node"), "root").distinct())
