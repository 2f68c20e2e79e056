"""Groups of linked ids, found by Spark joins that no much-linked id can clog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grading import require_checkpoint_dir

#: A key's rows are dealt over at most this many tasks.
SPREAD = 32


def with_least(rows: DataFrame, keys: list[str], value: str, spread: int = SPREAD) -> DataFrame:
    """Adds `least`, the smallest `value` among all rows of the same keys.

    Rows of one key are dealt over `spread` parts by their value.  Each part is
    reduced first, and the result returns to every part, so one key may
    hold a large share of all rows.
    """
    placed = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(spread)))
    parts = placed.groupBy(*keys, "_part").agg(F.min(value).alias("least"))
    whole = parts.groupBy(*keys).agg(F.min("least").alias("least"), F.collect_set("_part").alias("_part"))
    return placed.join(whole.withColumn("_part", F.explode("_part")), [*keys, "_part"]).drop("_part")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns item and root, without the roots themselves.

    `links` has columns a and b.  In each round every id ties its larger
    neighbours, then its smaller ones, to the smallest id near it.  This keeps groups
    whole, and the rounds grow with the logarithm of the longest chain.
    """
    require_checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_least(both, ["a"], "b").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = with_least(larger, ["a"], "b")
        edges = (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(smaller.select("a", F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
