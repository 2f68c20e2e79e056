"""Who could introduce us to people we have never met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import SPREAD
from ..operators.scoring import eligible_constituents
from ..operators.summaries import KEY


def _first_per(rows: DataFrame, key: str, order: list[str], most: int) -> DataFrame:
    """The first rows of each key; each task drops the others before rows are shuffled."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def door_openers(constituent: DataFrame, engagement: DataFrame, external: DataFrame, least_rating: int = 500_000,
                 openers: int = 3) -> DataFrame:
    """For wealthy prospects never visited, volunteers and board members who support the same outside organisation.

    Two people are linked by the organisation with the fewest supporters among those they
    share.  Each prospect gets the `openers` closest people, linked by the fewest supporters, then by smallest id.

    An organisation never pairs all its supporters.  Only its `openers` + 1 smallest volunteer
    ids can be among anyone's closest (one of them may be the prospect), as each of these comes before
    all its other volunteers.  So work grows with the rows of the gift table, not with their pairs.
    Supporters of one organisation are dealt over many tasks.
    """
    name = F.nullif(F.lower(F.trim("organization_name")), F.lit(""))
    supports = (external.select(KEY, name.alias("organization")).where(F.col("organization").isNotNull()).distinct()
                .withColumn("_part", F.pmod(F.xxhash64(KEY), F.lit(SPREAD))))
    eligible = eligible_constituents(constituent)
    visited = engagement.where(F.col("engagement_type") == "Personal Visit").select(KEY).distinct()
    prospects = eligible.where(F.col("research_rating_amt") >= least_rating).select(KEY).distinct().join(visited, KEY, "left_anti")
    active = engagement.where(F.col("engagement_type").isin("Board", "Volunteer")).select(KEY).distinct()
    helpers = active.join(eligible.select(KEY), KEY, "left_semi")

    sizes = (supports.groupBy("organization", "_part").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("organization").agg(F.sum("n").alias("supporters"), F.collect_list("_part").alias("_part")))
    known = _first_per(supports.join(helpers, KEY, "left_semi").select("organization", F.col(KEY).alias("opener_id")),
                       "organization", ["opener_id"], openers + 1)
    offers = known.join(sizes, "organization").withColumn("_part", F.explode("_part"))
    links = (supports.join(prospects, KEY, "left_semi").join(offers, ["organization", "_part"])
             .where(F.col(KEY) != F.col("opener_id"))
             .groupBy(KEY, "opener_id").agg(F.min(F.struct("supporters", "organization")).alias("link"))
             .select(KEY, "opener_id", F.col("link.organization").alias("shared_organization"), F.col("link.supporters").alias("supporters")))
    return _first_per(links, KEY, ["supporters", "opener_id"], openers)
