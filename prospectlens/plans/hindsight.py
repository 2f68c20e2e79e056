"""The scores as they stood earlier, compared with what came after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.rounding import percentage
from ..operators.scoring import combined_score, eligible_constituents, score_people, scored_people
from ..operators.summaries import KEY, engagement_measures, external_giving_summary, giving_summary, hard_credit


def score_backtest(constituent: DataFrame, gift: DataFrame, engagement: DataFrame, external: DataFrame,
                   config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per score sum known before the forecast year: people, and who of them gave in that year and how much.

    The year begins in July of the calendar year before it, so outside gifts
    count up to the last full calendar year.  Gifts of the year are reduced to one row per person first.
    """
    year = config.forecast_fy
    scores = combined_score(constituent, gift.where(F.col("fiscal_year") < year), engagement.where(F.col("fiscal_year") < year),
                            external.where(F.col("gift_year") < year - 1), config)
    people = scores.select(KEY, (F.col("total_affinity_score") + F.col("total_propensity_score")).alias("score_sum")).distinct()
    given = (hard_credit(gift).where(F.col("fiscal_year") == year)
             .groupBy(KEY).agg(F.sum("gift_amount").alias("given"), F.lit(1).alias("gave")))
    rates = people.join(given, KEY, "left").groupBy("score_sum").agg(
        F.count(F.lit(1)).alias("people"), F.count("gave").alias("donors"), F.sum("given").alias("given"))
    return rates.select("score_sum", "people", "donors", percentage(F.col("donors"), F.col("people")).alias("donor_rate"),
                        F.coalesce("given", F.lit(0)).cast("decimal(25,2)").alias("total_giving"))


def score_changes(constituent: DataFrame, gift: DataFrame, engagement: DataFrame, external: DataFrame, last_run: dt.datetime,
                  config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible person rows whose scores moved since `last_run`, because of rows entered since then.

    Both sets of summaries are joined to the person rows, so a repeated person record stays with its own
    scores and no record is compared with another.
    """
    known = F.col("created_at").isNull() | (F.col("created_at") < F.lit(last_run))
    totals = ("total_affinity_score", "total_propensity_score")
    now = scored_people(constituent, gift, engagement, external, config)
    people = eligible_constituents(constituent).columns
    now = now.select(*people, *[F.col(c).alias(f"new_{c}") for c in totals])
    both = score_people(now, giving_summary(gift.where(known), config), engagement_measures(engagement.where(known), config, with_declined=True),
                        external_giving_summary(external.where(known), config), config)
    old = [F.col(c) for c in totals]
    new = [F.col(f"new_{c}") for c in totals]
    change = ((new[0] + new[1] - old[0] - old[1]) / F.lit(2)).cast("decimal(5,2)")
    return (both.where((old[0] != new[0]) | (old[1] != new[1]))
            .select(KEY, old[0].alias("old_affinity_score"), new[0].alias("new_affinity_score"), old[1].alias("old_propensity_score"),
                    new[1].alias("new_propensity_score"), change.alias("combined_change")))
