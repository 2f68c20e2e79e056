"""Continuously updated summaries with exact distinct counts.

Structured Streaming has no exact `count(DISTINCT)`.  Each distinct count is
instead a deduplicated branch of the same stream - `dropDuplicates` on
(group key, value), whose state is keyed by the pair and so spread over the
state store - that contributes 1 per first occurrence.  The branches are
unioned with the raw rows (which carry sums, maxima and small year sets) and
folded by one streaming aggregation per group key.  No watermark is set, so
no row is ever dropped as late.

The complete result is written by `foreachBatch` as the new content of a
stored table; a re-run micro-batch after a restart rewrites the same
content, so the stored result is exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.columns import any_row
from ..functions.rounding import exact_mean
from ..operators.summaries import KEY, consistency_points
from ..sources.tables import read_table, replace_table
from .sources import arriving_extract


@dataclass(frozen=True)
class DistinctCount:
    """Count of distinct non-NULL `value` per group, over rows where `where` holds."""
    name: str
    value: Column
    where: Column | None = None


def exact_stream_aggregate(rows: DataFrame, keys: list[str], values: dict[str, Column],
                           distincts: list[DistinctCount], aggregates: list[Column]) -> DataFrame:
    """Group a stream by `keys` with ordinary aggregates and exact distinct counts.

    `values` are the per-row columns the `aggregates` read; on the
    deduplicated branches they are NULL, so aggregates must ignore NULLs
    (sum, max, min, count of a column, collect_set, `any_row`).
    """
    value_cols = list(values)
    names = [d.name for d in distincts]
    raw = rows.select(*keys, *[v.alias(k) for k, v in values.items()],
                      *[F.lit(0).alias(n) for n in names])
    branches = [raw]
    for d in distincts:
        sel = rows if d.where is None else rows.where(d.where)
        firsts = (sel.select(*keys, d.value.alias("_distinct_value"))
                  .where(F.col("_distinct_value").isNotNull())
                  .dropDuplicates([*keys, "_distinct_value"]))
        branches.append(firsts.select(
            *keys, *[F.lit(None).cast(raw.schema[c].dataType).alias(c) for c in value_cols],
            *[F.lit(1 if n == d.name else 0).alias(n) for n in names]))
    unioned = reduce(DataFrame.unionByName, branches)
    counts = [F.sum(n).cast("bigint").alias(n) for n in names]
    return unioned.groupBy(*keys).agg(*aggregates, *counts)


def giving_summary_updates(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming giving summary (same columns and values as the batch summary)."""
    fy = F.col("fiscal_year")
    hard = gift.where(F.col("is_hard_credit"))
    in_campaign = fy.between(config.campaign_first_fy, config.campaign_last_fy)
    level_flags = {f"_is_{label.lower()}": (F.col("gift_level") == label) for label in config.gift_levels}
    values = {"fiscal_year": fy, "gift_amount": F.col("gift_amount"),
              "_campaign_fy": F.when(in_campaign, fy), **level_flags}
    aggs = [F.size(F.collect_set("fiscal_year")).cast("bigint").alias("giving_years"),
            F.sum("gift_amount").alias("lifetime_giving"),
            F.max("gift_amount").alias("largest_gift"),
            F.count("gift_amount").alias("_amounts"),
            F.min("fiscal_year").alias("first_giving_fy"),
            F.max("fiscal_year").alias("most_recent_fy"),
            *[any_row(F.col(c)).alias(f"has_{c[4:]}_gift") for c in level_flags],
            any_row(F.col("fiscal_year").isin(*config.recent_gift_years)).alias("recent_giver_flag"),
            F.size(F.collect_set("_campaign_fy")).cast("bigint").alias("campaign_giving_years")]
    agg = exact_stream_aggregate(hard, [KEY], values, [DistinctCount("total_gift_count", F.col("gift_id"))], aggs)
    level_cols = [f"has_{label.lower()}_gift" for label in config.gift_levels]
    return agg.select(
        KEY, "total_gift_count", "giving_years", "lifetime_giving", "largest_gift",
        exact_mean(F.col("lifetime_giving"), F.col("_amounts"), 6, 19, 2).alias("avg_gift"),
        "first_giving_fy", "most_recent_fy", *level_cols, "recent_giver_flag", "campaign_giving_years",
        consistency_points(F.col("campaign_giving_years"), config).alias("consistency_score"))


def engagement_summary_updates(engagement: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming engagement summary (same columns and values as the batch summary)."""
    is_visit = F.col("engagement_type") == config.visit_type
    values = {"fiscal_year": F.col("fiscal_year"),
              "_recent_visit": is_visit & F.col("fiscal_year").isin(*config.recent_visit_years)}
    aggs = [any_row(F.col("_recent_visit")).alias("recent_visit_flag"),
            F.max("fiscal_year").alias("most_recent_engagement_fy"),
            F.size(F.collect_set("fiscal_year")).cast("bigint").alias("engagement_years")]
    agg = exact_stream_aggregate(
        engagement, [KEY], values,
        [DistinctCount("total_engagements", F.col("engagement_id")),
         DistinctCount("total_visits", F.col("engagement_id"), is_visit)], aggs)
    return agg.select(KEY, "total_engagements", "total_visits", "recent_visit_flag",
                      "most_recent_engagement_fy", "engagement_years")


def external_summary_updates(external: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming outside-giving summary (same columns and values as the batch summary)."""
    values = {"gift_year": F.col("gift_year"), "high_gift_amount": F.col("high_gift_amount"),
              "is_nonprofit": F.col("is_nonprofit")}
    aggs = [F.max("gift_year").alias("most_recent_ext_gift_year"),
            F.sum("high_gift_amount").alias("total_ext_giving_high"),
            F.max("high_gift_amount").alias("largest_ext_gift"),
            any_row(F.col("is_nonprofit")).alias("has_nonprofit_affiliation"),
            any_row(F.col("gift_year") >= config.recent_ext_first_year).alias("recent_ext_giver_flag")]
    agg = exact_stream_aggregate(
        external, [KEY], values,
        [DistinctCount("total_ext_gifts", F.col("ext_gift_id")),
         DistinctCount("total_orgs_supported", F.col("organization_name")),
         DistinctCount("higher_ed_gift_count", F.col("ext_gift_id"),
                       F.col("org_category") == config.higher_ed_category)], aggs)
    return agg.select(
        KEY, "total_ext_gifts", "total_orgs_supported", "most_recent_ext_gift_year", "total_ext_giving_high",
        "largest_ext_gift", "higher_ed_gift_count", "has_nonprofit_affiliation",
        (F.col("total_orgs_supported") >= config.broad_min_orgs).cast("int").alias("broad_giving_flag"),
        (F.col("total_ext_gifts") >= config.frequent_min_gifts).cast("int").alias("high_frequency_flag"),
        "recent_ext_giver_flag")


def giving_trend_updates(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming fiscal-year giving trend (same columns and values as the batch report)."""
    fy = F.col("fiscal_year")
    rows = gift.where(F.col("is_hard_credit") & fy.between(config.trend_first_fy, config.trend_last_fy))
    amount = F.col("gift_amount")
    values = {"gift_amount": amount,
              "_major": F.when(F.col("gift_level") == config.major_level, amount).otherwise(F.lit(0)),
              "_leadership": F.when(F.col("gift_level") == config.leadership_level, amount).otherwise(F.lit(0))}
    aggs = [F.sum("gift_amount").alias("total_giving"), F.count("gift_amount").alias("_amounts"),
            F.max("gift_amount").alias("largest_gift"),
            F.sum("_major").cast("decimal(25,2)").alias("major_gift_total"),
            F.sum("_leadership").cast("decimal(25,2)").alias("leadership_gift_total")]
    agg = exact_stream_aggregate(
        rows, ["fiscal_year"], values,
        [DistinctCount("unique_donors", F.col(KEY)), DistinctCount("total_gifts", F.col("gift_id"))], aggs)
    return agg.select("fiscal_year", "unique_donors", "total_gifts", "total_giving",
                      exact_mean(F.col("total_giving"), F.col("_amounts"), 2, 19, 2).alias("avg_gift"),
                      "largest_gift", "major_gift_total", "leadership_gift_total")


def gift_entry_updates(gift: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Gift rows entered per calendar day (a one-day window on created_at)."""
    rows = gift.where(F.col("created_at").isNotNull())
    day = F.window(F.col("created_at"), "1 day")
    entry_date = F.to_date(F.col("created_at"))
    late = F.datediff(entry_date, F.col("gift_date")) > late_after_days
    agg = (rows.groupBy(day.alias("day"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(F.col("is_hard_credit"), F.col("gift_amount")).otherwise(F.lit(0))).alias("_hard"),
                F.count_if(late).alias("late_rows")))
    return agg.select(F.to_date(F.col("day.start")).alias("entry_date"), "rows",
                      F.coalesce(F.col("_hard"), F.lit(0)).cast("decimal(25,2)").alias("hard_credit_total"),
                      F.col("late_rows").cast("bigint"))


UPDATES = {
    "giving_summary": ("gift", giving_summary_updates),
    "engagement_summary": ("engagement", engagement_summary_updates),
    "external_giving_summary": ("external_giving", external_summary_updates),
    "giving_trend": ("gift", giving_trend_updates),
    "gift_entry_by_day": ("gift", lambda df, config=DEFAULT_CONFIG: gift_entry_updates(df)),
}


def run_summary_stream(spark: SparkSession, landing_dir: str, summary: str, target_dir: str,
                       checkpoint_location: str, config: ModelConfig = DEFAULT_CONFIG,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every file available now into a stored summary and return it.

    Restarting with the same checkpoint location continues from the stored
    state; files already counted are not read again.
    """
    table, build = UPDATES[summary]
    updates = build(arriving_extract(spark, landing_dir, table, max_files_per_trigger), config)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target_dir)

    query = (updates.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, target_dir)
