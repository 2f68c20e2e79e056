"""Groups of linked items, found without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_links(links: DataFrame) -> DataFrame:
    """The smallest member of each linked item's group: item and root, for every item with a link.

    ``links`` has columns a and b.  In turn each item hooks its larger, then its smaller neighbours to the
    least item near it, until nothing changes; the number of turns grows with the logarithm of a
    group's size.  Only sums over the links reach the driver.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        far = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = far.where(F.col("a") != F.col("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        near = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where(F.col("a") != F.col("b"))
        edges = near.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct())
        before = state
