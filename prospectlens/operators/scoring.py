"""Eligibility and the two points scores.

A scorecard is a set of named components, each a first-match list of
(condition, points).  The components are built once as Columns from the
model configuration and shared by the affinity and propensity views, the
unified model and what-if runs, so every rule exists in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.columns import full_name
from .summaries import KEY, engagement_measures, external_giving_summary, giving_summary

AFFINITY_COMPONENTS = (
    "amount_score", "consistency_score", "constituent_score", "recency_score", "visit_score",
    "recent_visit_score", "nu_affiliation_score", "declined_opp_penalty",
)
PROPENSITY_COMPONENTS = (
    "ext_amount_score", "ext_recency_score", "ext_spread_score", "ext_frequency_score",
    "nonprofit_affiliation_score", "higher_ed_bonus_score",
)


def eligibility() -> Column:
    """Not deceased and not disqualified; a NULL in either flag is not eligible."""
    return (F.col("is_deceased") == F.lit(False)) & (F.col("is_disqualified") == F.lit(False))


def eligible_constituents(constituent: DataFrame) -> DataFrame:
    """Person rows that may be scored and solicited, unchanged, with full_name."""
    rows = constituent.where(eligibility())
    if "full_name" not in rows.columns:
        rows = rows.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))
    return rows


def _first_match(pairs, default: int = 0) -> Column:
    expr = None
    for cond, points in pairs:
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("int")


def constituent_type_points(config: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Points for the person type, compared exactly; anything else scores 0."""
    return _first_match([(F.col("constituent_type") == t, p) for t, p in config.constituent_type_points])


def affiliation_points(config: ModelConfig = DEFAULT_CONFIG) -> Column:
    return F.when(F.col("nu_affiliation_flag") == F.lit(True), F.lit(config.affiliation_points)) \
        .otherwise(F.lit(0)).cast("int")


def affinity_components(config: ModelConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The eight affinity components over a row carrying the person's summaries.

    Expects the giving columns (`has_*_gift`, `consistency_score`,
    `recent_giver_flag`), the engagement columns (`total_visits`,
    `recent_visit_flag`, `declined`) and the person's own type and flag;
    a missing summary (NULL) scores 0.
    """
    level = [(F.col(f"has_{label.lower()}_gift") == 1, pts) for label, pts in config.gift_level_points]
    return {
        "amount_score": _first_match(level),
        "consistency_score": _zero("consistency_score"),
        "constituent_score": constituent_type_points(config),
        "recency_score": (_zero("recent_giver_flag") * config.recent_gift_points).cast("int"),
        "visit_score": F.when(F.coalesce(F.col("total_visits"), F.lit(0)) > 0,
                              F.lit(config.visit_points)).otherwise(F.lit(0)).cast("int"),
        "recent_visit_score": (_zero("recent_visit_flag") * config.recent_visit_points).cast("int"),
        "nu_affiliation_score": affiliation_points(config),
        "declined_opp_penalty": F.when(F.col("declined") == 1, F.lit(config.declined_points))
                                 .otherwise(F.lit(0)).cast("int"),
    }


def propensity_components(config: ModelConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The six propensity components over a row carrying the outside-giving summary."""
    largest = F.coalesce(F.col("largest_ext_gift"), F.lit(0))
    higher_ed = F.coalesce(F.col("higher_ed_gift_count"), F.lit(0))
    return {
        "ext_amount_score": _first_match([(largest >= t, p) for t, p in config.ext_amount_tiers]),
        "ext_recency_score": _zero("recent_ext_giver_flag") * config.ext_recency_points,
        "ext_spread_score": _zero("broad_giving_flag") * config.ext_spread_points,
        "ext_frequency_score": _zero("high_frequency_flag") * config.ext_frequency_points,
        "nonprofit_affiliation_score": _zero("has_nonprofit_affiliation") * config.nonprofit_points,
        "higher_ed_bonus_score": _first_match([
            (largest >= config.higher_ed_bonus_min_gift, config.higher_ed_bonus_gift_points),
            (higher_ed >= config.higher_ed_bonus_min_count, config.higher_ed_bonus_count_points),
        ]),
    }


def total(components: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a + b, components.values()).cast("int")


def score_people(people: DataFrame, giving: DataFrame, engagement_measures_: DataFrame,
                 external_summary: DataFrame | None, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Join precomputed per-person summaries to eligible people and add both scorecards.

    `engagement_measures_` must carry the `declined` flag next to the
    engagement summary columns.  Summaries are one row per person, so the
    left joins are one-to-one; all sides are hash-partitioned on the person
    key, which lets Spark chain the joins without reshuffling the people.
    Summaries grow with the population, so no side is forced to broadcast.
    """
    rows = people.join(giving, KEY, "left").join(engagement_measures_, KEY, "left")
    aff = affinity_components(config)
    rows = rows.withColumns(aff).withColumn("total_affinity_score", total(aff))
    if external_summary is not None:
        rows = rows.join(external_summary, KEY, "left")
        prop = propensity_components(config)
        rows = rows.withColumns(prop).withColumn("total_propensity_score", total(prop))
    return rows


def scored_people(constituent: DataFrame, gift: DataFrame, engagement: DataFrame,
                  external: DataFrame | None, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible person rows with their summaries and both scorecards.

    One row per eligible constituent row.  The summaries are aggregated
    before the join (never the raw child rows).
    """
    return score_people(eligible_constituents(constituent), giving_summary(gift, config),
                        engagement_measures(engagement, config, with_declined=True),
                        None if external is None else external_giving_summary(external, config), config)


def affinity_score(constituent: DataFrame, gift: DataFrame, engagement: DataFrame,
                   config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attachment to the institution: eight components and their total (-2 to 12)."""
    rows = scored_people(constituent, gift, engagement, None, config)
    return rows.select(KEY, "full_name", "constituent_type", "research_rating", "research_rating_amt",
                       *AFFINITY_COMPONENTS, "total_affinity_score")


def propensity_score(constituent: DataFrame, external: DataFrame,
                     config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Generosity to other organisations: six components and their total (0 to 8)."""
    people = eligible_constituents(constituent)
    rows = people.join(external_giving_summary(external, config), KEY, "left")
    prop = propensity_components(config)
    rows = rows.withColumns(prop).withColumn("total_propensity_score", total(prop))
    return rows.select(KEY, "full_name", *PROPENSITY_COMPONENTS, "total_propensity_score")


def declined_penalty(constituent: DataFrame, engagement: DataFrame,
                     config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """-2 for eligible people who ever declined an opportunity, else 0.

    A left join to the distinct ids with a declined interaction (a marking
    semi-join); the distinct step aggregates map-side first.
    """
    declined_ids = (engagement.where(F.col("engagement_type") == config.declined_type)
                    .select(KEY).distinct().withColumn("declined", F.lit(1)))
    people = eligible_constituents(constituent)
    return (people.join(declined_ids, KEY, "left")
            .select(KEY, F.when(F.col("declined") == 1, F.lit(config.declined_points))
                    .otherwise(F.lit(0)).cast("int").alias("declined_opp_penalty")))


def combined_score_column(affinity: Column, propensity: Column) -> Column:
    """Equal-weight mean of the two totals; halves are exact at 2 decimals."""
    return ((affinity + propensity).cast("decimal(10,0)") / F.lit(2)).cast("decimal(5,2)")


def combined_score(constituent: DataFrame, gift: DataFrame, engagement: DataFrame,
                   external: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both totals and their equal-weight mean for each eligible person row."""
    rows = scored_people(constituent, gift, engagement, external, config)
    return rows.select(KEY, "total_affinity_score", "total_propensity_score",
                       combined_score_column(F.col("total_affinity_score"),
                                             F.col("total_propensity_score")).alias("combined_score"))


def best_combined_scores(constituent: DataFrame, gift: DataFrame, engagement: DataFrame, external: DataFrame,
                         config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per eligible person id, with the highest combined score among its records."""
    return combined_score(constituent, gift, engagement, external, config).groupBy(KEY).agg(F.max("combined_score").alias("combined_score"))
