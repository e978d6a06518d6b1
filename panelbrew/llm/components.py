"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbrew.llm.storage import stored


def _towards_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them.

    With ``only_smaller`` a node hands over its smaller neighbours, else its larger ones.
    """
    both = links if only_smaller else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("root"))
    least = least.withColumn("root", F.least("a", "root"))
    joined = both.join(least, "a")
    moved = joined.where((F.col("b") != F.col("root")) & (F.lit(only_smaller) | (F.col("b") > F.col("a"))))
    return (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.where(F.col("a") != F.col("root")).select("a", F.col("root").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Stars replace paths until
    every node points at its root (alternating steps for larger and smaller neighbours), so
    the number of steps grows with the logarithm of the longest path and no component is
    ever gathered in one place. Nodes without links are not returned.
    """
    now = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(now.distinct(), "links"), None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        now = stored(_towards_smallest(_towards_smallest(now, False), True), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
