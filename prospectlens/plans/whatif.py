"""What-if scoring: rebuild scores, grades and reports under changed parameters.

The standard and the variant model are graded independently over the same
conformed tables.  `compare_reports` sets the standard reports of both side by
side; `compare_models` counts how people move between grades.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.rounding import rounded_quotient
from ..operators.summaries import KEY
from . import model
from .deploy import build_reports

# A model refreshed one fiscal year later: every recency window moves on a year.
NEXT_YEAR_VARIANT = DEFAULT_CONFIG.with_changes(
    recent_gift_years=(2016, 2017), recent_visit_years=(2015, 2016, 2017), recent_ext_first_year=2012,
    campaign_first_fy=2011, campaign_last_fy=2017)


def best_grade_per_person(graded: DataFrame, labels: tuple[str, ...] = DEFAULT_CONFIG.grade_labels) -> DataFrame:
    """Each person's best grade (first in `labels`) and score sum over their unified rows."""
    order = F.array(*[F.lit(x) for x in labels])
    best = F.min(F.array_position(order, F.col("prospect_grade")))
    return (graded.groupBy(KEY)
            .agg(best.alias("_best"), F.sum("score_sum").alias("_score"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("grade", F.element_at(order, F.col("_best").cast("int")))
            .drop("_best"))


def compare_models(tables: dict[str, DataFrame], variant: ModelConfig,
                   standard: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """People per (standard grade, variant grade), with the mean change in score sum.

    Each model is graded over the whole population; a person's grade is the
    best grade among their unified rows.  One row per person on each side,
    joined on the person id, then counted per grade pair.
    """
    std = best_grade_per_person(model.graded_rows(tables, standard), standard.grade_labels)
    var = best_grade_per_person(model.graded_rows(tables, variant), variant.grade_labels)
    pairs = std.alias("s").join(var.alias("v"), KEY).select(
        F.col("s.grade").alias("standard_grade"), F.col("v.grade").alias("variant_grade"),
        (F.col("v._score") - F.col("s._score")).alias("_change"), F.col("s._rows").alias("_rows"))
    return (pairs.groupBy("standard_grade", "variant_grade")
            .agg(F.count(F.lit(1)).alias("people"), F.sum("_change").alias("_change"),
                 F.sum("_rows").alias("_rows"))
            .select("standard_grade", "variant_grade", "people",
                    rounded_quotient(F.col("_change"), F.col("_rows"), 2, 10, 0).alias("mean_score_change"))
            .orderBy("standard_grade", "variant_grade"))


def _measures(report: DataFrame, name: str, side: str) -> DataFrame:
    """A report's numbers as (report, item, measure, side, value); its first column names the item."""
    item = report.columns[0]
    numbers = [c for c, kind in report.dtypes if c != item and kind.startswith(("int", "bigint", "decimal"))]
    return (report.select(F.col(item).cast("string").alias("item"), *[F.col(c).cast("decimal(35,2)") for c in numbers])
            .unpivot("item", numbers, "measure", "value")
            .select(F.lit(name).alias("report"), "item", "measure", F.lit(side).alias("side"), "value"))


def compare_reports(tables: dict[str, DataFrame], variant: ModelConfig,
                    standard: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every number of the five standard reports under both models.

    Columns: report, item (the report's first column), measure, standard,
    variant; a side is NULL where its report lacks the item.  A person listed
    on several rows of a report has the largest value.
    """
    parts = [_measures(report, name, side)
             for side, config in (("standard", standard), ("variant", variant))
             for name, report in build_reports(model.graded_rows(tables, config), tables["gift"], config).items()]
    return (reduce(DataFrame.unionByName, parts).groupBy("report", "item", "measure")
            .agg(F.max(F.when(F.col("side") == "standard", F.col("value"))).alias("standard"),
                 F.max(F.when(F.col("side") == "variant", F.col("value"))).alias("variant")))
