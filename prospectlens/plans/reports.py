"""Reports over the graded unified model.

Every report takes the graded rows (see `plans.model.graded_rows`) so one
grading serves them all; filters are applied after grading, never before.
Averages and rates are exact ratios rounded half away from zero.  Sorts add
tie-breakers so the order is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.columns import any_row
from ..functions.rounding import percentage, rounded_quotient
from ..operators.summaries import KEY

TOP_PROSPECT_COLUMNS = ("constituent_id", "full_name", "constituent_type", "research_rating",
                        "total_affinity_score", "total_propensity_score", "combined_score",
                        "prospect_grade", "nu_lifetime_giving", "ext_largest_gift", "total_visits",
                        "recent_visit_flag")
HIGH_CAPACITY_COLUMNS = ("constituent_id", "full_name", "constituent_type", "research_rating",
                         "research_rating_amt", "prospect_grade", "total_affinity_score",
                         "total_propensity_score", "nu_lifetime_giving", "ext_largest_gift")


def _mean(total: Column, count: Column, precision: int, value_scale: int) -> Column:
    return rounded_quotient(total, count, 2, precision, value_scale)


def unassigned(config: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Rows with no officer status, or a status that still counts as open."""
    status = F.col("assignment_status")
    return status.isNull() | status.isin(*config.unassigned_statuses)


def top_unassigned_prospects(graded: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The best-scoring unassigned rows (a top-k: Spark keeps k rows per task)."""
    return (graded.where(unassigned(config))
            .orderBy(F.col("combined_score").desc(), F.col(KEY).asc_nulls_first(),
                     F.col("prospect_grade").asc_nulls_first())
            .limit(config.top_prospects)
            .select(*TOP_PROSPECT_COLUMNS))


def grade_distribution(graded: DataFrame) -> DataFrame:
    """Size and average profile of each grade."""
    agg = (graded.groupBy("prospect_grade")
           .agg(F.count(F.lit(1)).alias("prospect_count"),
                F.sum("total_affinity_score").alias("_aff"),
                F.sum("total_propensity_score").alias("_prop"),
                F.sum("combined_score").alias("_comb"),
                F.sum("nu_lifetime_giving").alias("_life"),
                F.count_if(F.col("has_major_gift") == 1).alias("count_with_major_gift")))
    n = F.col("prospect_count")
    return agg.select(
        "prospect_grade", "prospect_count",
        _mean(F.col("_aff"), n, 10, 0).alias("avg_affinity_score"),
        _mean(F.col("_prop"), n, 10, 0).alias("avg_propensity_score"),
        _mean(F.col("_comb"), n, 10, 2).alias("avg_combined_score"),
        _mean(F.col("_life"), n, 21, 2).alias("avg_lifetime_giving"),
        F.col("count_with_major_gift").cast("bigint")).orderBy("prospect_grade")


def high_capacity_unvisited(graded: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Grade A/B prospects rated at the capacity threshold or more, never visited."""
    return (graded.where((F.col("total_visits") == 0)
                         & (F.col("research_rating_amt") >= config.capacity_min_rating)
                         & F.col("prospect_grade").isin(*config.capacity_grades))
            .orderBy(F.col("research_rating_amt").desc(), F.col("combined_score").desc(),
                     F.col(KEY).asc_nulls_first(), F.col("prospect_grade").asc_nulls_first())
            .select(*HIGH_CAPACITY_COLUMNS))


def participation_by(graded: DataFrame, key: str) -> DataFrame:
    """Participation and giving per value of `key`, largest total giving first.

    Distinct people and donors are counted once; totals and means run over
    rows, so a person with several assignment rows counts several times.
    Rows are reduced per (key, person) first, which also makes the distinct
    counts plain counts.
    """
    per_person = graded.groupBy(key, KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("nu_lifetime_giving").alias("_life"),
        F.sum("total_affinity_score").alias("_aff"),
        F.max(F.when(F.col("nu_lifetime_giving") > 0, 1).otherwise(0)).alias("_donor"))
    agg = per_person.groupBy(key).agg(
        F.count(F.col(KEY)).alias("total_constituents"),
        F.count(F.when((F.col("_donor") == 1) & F.col(KEY).isNotNull(), 1)).alias("total_donors"),
        F.sum("_life").alias("total_lifetime_giving"), F.sum("_rows").alias("_rows"),
        F.sum("_aff").alias("_aff"))
    return (agg.select(
        key, "total_constituents", "total_donors",
        percentage(F.col("total_donors"), F.col("total_constituents")).alias("donor_participation_rate"),
        F.col("total_lifetime_giving").cast("decimal(35,2)").alias("total_lifetime_giving"),
        _mean(F.col("total_lifetime_giving"), F.col("_rows"), 21, 2).alias("avg_lifetime_giving"),
        _mean(F.col("_aff"), F.col("_rows"), 10, 0).alias("avg_affinity_score"))
        .orderBy(F.col("total_lifetime_giving").desc(), F.col(key).asc_nulls_first()))


def constituent_type_performance(graded: DataFrame) -> DataFrame:
    return participation_by(graded, "constituent_type")


def officer_portfolio(graded: DataFrame) -> DataFrame:
    """Each officer's portfolio: rows, people, active people, giving and mean score."""
    per_person = (graded.where(F.col("assigned_to").isNotNull())
                  .groupBy("assigned_to", KEY)
                  .agg(F.count(F.lit(1)).alias("_rows"), any_row(F.col("assignment_status") == "Active").alias("_active"),
                       F.sum("nu_lifetime_giving").alias("_life"), F.sum("combined_score").alias("_comb")))
    agg = per_person.groupBy("assigned_to").agg(
        F.sum("_rows").alias("portfolio_rows"), F.count(KEY).alias("prospects"),
        F.count(F.when(F.col("_active") == 1, F.col(KEY))).alias("active_prospects"),
        F.sum("_life").alias("total_lifetime_giving"), F.sum("_comb").alias("_comb"))
    return agg.select("assigned_to", "portfolio_rows", "prospects", "active_prospects",
                      F.col("total_lifetime_giving").cast("decimal(35,2)").alias("total_lifetime_giving"),
                      _mean(F.col("_comb"), F.col("portfolio_rows"), 10, 2).alias("avg_combined_score"))


def stage_summary(graded: DataFrame) -> DataFrame:
    """Unified rows per cultivation stage (no assignment counts as NULL)."""
    agg = (graded.groupBy("prospect_stage")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct(KEY).alias("prospects"),
                F.sum("total_affinity_score").alias("_aff"),
                F.sum("total_propensity_score").alias("_prop"),
                F.count_if(F.col("has_major_gift") == 1).alias("with_major_gift")))
    return agg.select("prospect_stage", "rows", "prospects",
                      _mean(F.col("_aff"), F.col("rows"), 10, 0).alias("avg_affinity_score"),
                      _mean(F.col("_prop"), F.col("rows"), 10, 0).alias("avg_propensity_score"),
                      F.col("with_major_gift").cast("bigint"))


def officer_grade_agreement(graded: DataFrame) -> DataFrame:
    """Officer-stored grade against model grade, for rows carrying an assignment."""
    return (graded.where(F.col("assignment_id").isNotNull())
            .groupBy(F.col("officer_grade"), F.col("prospect_grade").alias("model_grade"))
            .agg(F.count(F.lit(1)).alias("rows")))


def score_histogram(scored: DataFrame) -> DataFrame:
    """Eligible person rows per (affinity total, propensity total)."""
    return (scored.groupBy("total_affinity_score", "total_propensity_score")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("people")))


def score_quantiles(rows: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate cut points of score_sum (rank error about 1/accuracy of n)."""
    qs = list(quantiles)
    agg = rows.agg(F.percentile_approx(F.col("score_sum"), qs, accuracy).alias("_cuts"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_cuts").alias("score_sum"))
    return (agg.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").cast("double").alias("quantile"),
                    F.col("p.score_sum").cast("int").alias("score_sum")))
