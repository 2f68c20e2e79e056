"""Households: relatives who are approached as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.scoring import combined_score
from ..operators.summaries import KEY, giving_summary, hard_credit

SCORES = ("total_affinity_score", "total_propensity_score", "combined_score")


def household_gift_counts(members: DataFrame, gift: DataFrame, parts: int = 16) -> DataFrame:
    """Distinct hard-credit gifts per household; one credited to several members counts once.

    A donor's gifts are dealt over `parts` by gift id, and their
    households are copied to the parts in use, so a roll-up donor's gifts never meet in one task.
    """
    gifts = hard_credit(gift).where(F.col("gift_id").isNotNull()).select(KEY, "gift_id").distinct()
    gifts = gifts.withColumn("part", F.pmod(F.xxhash64("gift_id"), F.lit(parts)))
    placed = members.join(gifts.select(KEY, "part").distinct(), KEY)
    return (placed.join(gifts, [KEY, "part"]).select("household_id", "gift_id").distinct()
            .groupBy("household_id").agg(F.count(F.lit(1)).alias("gift_count")))


def household_rollup(household: DataFrame, constituent: DataFrame, gift: DataFrame, engagement: DataFrame,
                     external: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members, giving and best scores of every household.

    A person in several households counts in full in each, and repeated
    household rows change nothing.  Giving covers all members, scores only those who may be solicited.
    People are reduced to one row each before they meet their households, whose sums are
    begun where the rows lie, so a household of very many members is no burden.
    """
    members = household.select("household_id", KEY).distinct()
    giving = giving_summary(gift, config).select(KEY, "lifetime_giving", "most_recent_fy")
    scores = (combined_score(constituent, gift, engagement, external, config)
              .groupBy(KEY).agg(*[F.max(c).alias(c) for c in SCORES]))
    people = members.join(giving, KEY, "left").join(scores.withColumn("eligible", F.lit(1)), KEY, "left")
    rolled = people.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("eligible").alias("eligible_members"),
        F.coalesce(F.sum("lifetime_giving"), F.lit(0)).cast("decimal(35,2)").alias("lifetime_giving"),
        F.max("most_recent_fy").alias("most_recent_fy"), *[F.max(c).alias(c) for c in SCORES])
    return (rolled.join(household_gift_counts(members, gift), "household_id", "left")
            .select("household_id", "members", "eligible_members", "lifetime_giving",
                    F.coalesce("gift_count", F.lit(0)).cast("bigint").alias("gift_count"), "most_recent_fy", *SCORES))
