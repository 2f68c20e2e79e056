"""Per-person summaries of giving, engagement and outside philanthropy.

Each summary returns one row per `constituent_id` found in its input
(orphans and ineligible people included).

Exact distinct counts are computed by explicit pre-aggregation rather than
by Spark's rewrite of several `count(DISTINCT)` in one aggregate (which
expands every input row once per distinct column before shuffling):

* measures over years (sums, maxima, flags, distinct years) are first
  aggregated per (person, year), then per person;
* distinct record ids are counted as groups of (person, id).

Both first steps aggregate map-side and shuffle on a compound key, so a
person holding a large share of all rows (a roll-up record) is spread over
many tasks and reaches the per-person step already reduced.  The two
per-person results are joined on the person key, on which both are already
hash-partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.columns import any_row
from ..functions.rounding import exact_mean

KEY = "constituent_id"


def hard_credit(gift: DataFrame) -> DataFrame:
    """Gift rows credited to the donor; a false or NULL flag drops the row."""
    return gift.where(F.col("is_hard_credit"))


def consistency_points(campaign_years: Column, config: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Points for the number of campaign years given in (first matching tier wins)."""
    expr = None
    for min_years, points in config.consistency_points:
        cond = campaign_years >= min_years
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")


def _in_campaign(fy: Column, config: ModelConfig) -> Column:
    return fy.between(config.campaign_first_fy, config.campaign_last_fy)


def distinct_count(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL `value` per `keys`, as a count of (keys, value) groups."""
    return (df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def grouped_with_distinct(df: DataFrame, keys: list[str], distinct: dict[str, str],
                          *aggregates: Column) -> DataFrame:
    """Ordinary aggregates and several exact distinct counts per `keys`.

    `distinct` maps each count's name to its column (NULLs are not counted).
    Every count is a pruned pass of its own, so no row is multiplied before a
    shuffle; the small per-key results are then merged, NULL keys included.
    """
    base = df.groupBy(*keys).agg(*aggregates) if aggregates else df.select(*keys).distinct()
    counts = [distinct_count(df, keys, value, name) for name, value in distinct.items()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, base)
    return merged.groupBy(*keys).agg(
        *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in distinct],
        *[F.max(c).alias(c) for c in base.columns if c not in keys])


def giving_summary(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hard-credit giving per person with the campaign consistency score.

    Gift ids are counted once however often they repeat; sums and the mean
    run over rows, so a repeated row adds its amount again.  The mean is
    exact, rounded half away from zero to 6 decimals.
    """
    fy = F.col("fiscal_year")
    hard = hard_credit(gift)
    levels = [(f"has_{label.lower()}_gift", F.col("gift_level") == label) for label in config.gift_levels]
    per_year = hard.groupBy(KEY, "fiscal_year").agg(
        F.sum("gift_amount").alias("_sum"), F.count("gift_amount").alias("_n"),
        F.max("gift_amount").alias("_max"), *[any_row(cond).alias(name) for name, cond in levels])
    per_person = per_year.groupBy(KEY).agg(
        F.count(fy).alias("giving_years"),
        F.sum("_sum").cast("decimal(25,2)").alias("lifetime_giving"),
        F.max("_max").alias("largest_gift"),
        F.sum("_n").alias("_amounts"),
        F.min(fy).alias("first_giving_fy"),
        F.max(fy).alias("most_recent_fy"),
        *[F.max(name).alias(name) for name, _ in levels],
        any_row(fy.isin(*config.recent_gift_years)).alias("recent_giver_flag"),
        F.count(F.when(_in_campaign(fy, config), fy)).alias("campaign_giving_years"))
    gifts = distinct_count(hard, [KEY], "gift_id", "total_gift_count")
    return per_person.join(gifts, KEY, "left").select(
        KEY, F.coalesce(F.col("total_gift_count"), F.lit(0)).cast("bigint").alias("total_gift_count"),
        "giving_years", "lifetime_giving", "largest_gift",
        exact_mean(F.col("lifetime_giving"), F.col("_amounts"), 6, 19, 2).alias("avg_gift"),
        "first_giving_fy", "most_recent_fy", *[name for name, _ in levels], "recent_giver_flag",
        "campaign_giving_years",
        consistency_points(F.col("campaign_giving_years"), config).alias("consistency_score"))


def giving_consistency(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaign years given in (hard credit) and the 0-2 consistency points."""
    fy = F.col("fiscal_year")
    years = hard_credit(gift).select(KEY, "fiscal_year").distinct()
    return (years.groupBy(KEY)
            .agg(F.count(F.when(_in_campaign(fy, config), fy)).alias("campaign_giving_years"))
            .withColumn("consistency_score", consistency_points(F.col("campaign_giving_years"), config)))


def engagement_measures(engagement: DataFrame, config: ModelConfig = DEFAULT_CONFIG,
                        with_declined: bool = False) -> DataFrame:
    """Engagement summary; optionally also a 0/1 `declined` flag per person.

    Folding the declined-opportunity test into the same pass saves the model
    a second scan and join of the engagement table.
    """
    etype = F.col("engagement_type")
    fy = F.col("fiscal_year")
    is_visit = etype == config.visit_type
    per_year = engagement.groupBy(KEY, "fiscal_year").agg(
        any_row(is_visit & fy.isin(*config.recent_visit_years)).alias("_recent_visit"),
        any_row(etype == config.declined_type).alias("_declined"))
    year_measures = [F.max("_recent_visit").alias("recent_visit_flag"),
                     F.max(fy).alias("most_recent_engagement_fy"),
                     F.count(fy).alias("engagement_years")]
    if with_declined:
        year_measures.append(F.max("_declined").alias("declined"))
    per_person = per_year.groupBy(KEY).agg(*year_measures)
    per_interaction = (engagement.where(F.col("engagement_id").isNotNull())
                       .groupBy(KEY, "engagement_id").agg(any_row(is_visit).alias("_visit")))
    counts = per_interaction.groupBy(KEY).agg(F.count(F.lit(1)).alias("total_engagements"),
                                              F.sum("_visit").cast("bigint").alias("total_visits"))
    cols = [KEY, F.coalesce(F.col("total_engagements"), F.lit(0)).cast("bigint").alias("total_engagements"),
            F.coalesce(F.col("total_visits"), F.lit(0)).cast("bigint").alias("total_visits"),
            "recent_visit_flag", "most_recent_engagement_fy", "engagement_years"]
    if with_declined:
        cols.append("declined")
    return per_person.join(counts, KEY, "left").select(*cols)


def engagement_summary(engagement: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """All recorded interactions per person: counts, visits, recency and years."""
    return engagement_measures(engagement, config)


def external_giving_summary(external: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Philanthropy to other organisations per person.

    Amounts use the upper bound of each reported range.  Recipient names are
    compared exactly, so case and blanks distinguish organisations.  Rows are
    reduced per (person, outside gift id) first; rows with a NULL gift id
    still add to the amounts and flags but not to the gift counts.
    """
    year = F.col("gift_year")
    higher_ed = F.col("org_category") == config.higher_ed_category
    per_gift = external.groupBy(KEY, "ext_gift_id").agg(
        any_row(higher_ed).alias("_higher_ed"),
        F.sum("high_gift_amount").alias("_sum"), F.max("high_gift_amount").alias("_max"),
        F.max(year).alias("_year"), any_row(F.col("is_nonprofit")).alias("_nonprofit"),
        any_row(year >= config.recent_ext_first_year).alias("_recent"))
    gid = F.col("ext_gift_id")
    per_person = per_gift.groupBy(KEY).agg(
        F.count(gid).alias("total_ext_gifts"),
        F.max("_year").alias("most_recent_ext_gift_year"),
        F.sum("_sum").cast("decimal(25,2)").alias("total_ext_giving_high"),
        F.max("_max").alias("largest_ext_gift"),
        F.count(F.when(gid.isNotNull() & (F.col("_higher_ed") == 1), gid)).alias("higher_ed_gift_count"),
        F.max("_nonprofit").alias("has_nonprofit_affiliation"),
        F.max("_recent").alias("recent_ext_giver_flag"))
    orgs = distinct_count(external, [KEY], "organization_name", "total_orgs_supported")
    n_orgs = F.coalesce(F.col("total_orgs_supported"), F.lit(0)).cast("bigint")
    return per_person.join(orgs, KEY, "left").select(
        KEY, "total_ext_gifts", n_orgs.alias("total_orgs_supported"), "most_recent_ext_gift_year",
        "total_ext_giving_high", "largest_ext_gift", "higher_ed_gift_count", "has_nonprofit_affiliation",
        (n_orgs >= config.broad_min_orgs).cast("int").alias("broad_giving_flag"),
        (F.col("total_ext_gifts") >= config.frequent_min_gifts).cast("int").alias("high_frequency_flag"),
        "recent_ext_giver_flag")
