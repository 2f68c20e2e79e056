"""Whole-model build and report publishing.

`deploy_prospect_model` loads and conforms the five extracts, stores the
constraint report and the base tables, builds summaries, scores and the
graded unified model from the stored copies, stores each of them and
publishes the six derived views.  Every dataset is written with
`replace_table`, so a rerun - also one after a stop part way - leaves
exactly one current copy of each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators import scoring, summaries
from ..operators.summaries import KEY
from ..sources import loaders, quality
from ..sources.tables import read_table, replace_table
from . import activity, model, reports

BASE_TABLES = ("constituent", "gift", "engagement", "external_giving", "assignment")
VIEW_NAMES = {
    "v_nu_giving_summary": "giving_summary",
    "v_engagement_summary": "engagement_summary",
    "v_external_giving_summary": "external_giving_summary",
    "v_affinity_score": "affinity_score",
    "v_propensity_score": "propensity_score",
    "v_unified_prospect_model": "unified_prospect_model",
}


def _store(df: DataFrame, path: str) -> DataFrame:
    replace_table(df, path)
    return read_table(df.sparkSession, path)


def _row_counts(spark: SparkSession, datasets: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per dataset with its stored row count (counts read Parquet metadata)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in datasets.items()]
    return reduce(DataFrame.unionByName, parts)


def build_derived(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG,
                  keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> dict[str, DataFrame]:
    """Summaries, scores and the graded unified model from conformed tables.

    `keep` may store a frame under its name and return the stored copy; each
    summary and the scored people are then computed once, and everything after
    them reads the copies.  The graded rows are returned under `graded` (they
    keep assignment_id and score_sum for downstream reports).
    """
    gift_s = keep(summaries.giving_summary(tables["gift"], config), "giving_summary")
    eng_m = keep(summaries.engagement_measures(tables["engagement"], config, with_declined=True), "engagement_summary")
    ext_s = keep(summaries.external_giving_summary(tables["external_giving"], config), "external_giving_summary")
    people = scoring.eligible_constituents(tables["constituent"])
    scored = keep(scoring.score_people(people, gift_s, eng_m, ext_s, config), "scored_people")
    copies = model.most_copies(tables["constituent"], tables["assignment"])
    graded = model.quantile_groups(model.rows_from_scored(scored, tables["assignment"], config, most_copies=copies),
                                   F.col("score_sum"), config.grade_labels)
    return {
        "giving_summary": gift_s,
        "engagement_summary": eng_m.drop("declined"),
        "external_giving_summary": ext_s,
        "affinity_score": scored.select(KEY, "full_name", "constituent_type", "research_rating",
                                        "research_rating_amt", *scoring.AFFINITY_COMPONENTS,
                                        "total_affinity_score"),
        "propensity_score": scored.select(KEY, "full_name", *scoring.PROPENSITY_COMPONENTS,
                                          "total_propensity_score"),
        "graded": graded,
    }


def register_views(spark: SparkSession, derived: dict[str, DataFrame]) -> DataFrame:
    """Publish the six derived views by name; returns each view's row count.

    Registering again replaces the definitions.
    """
    frames = dict(derived)
    frames.setdefault("unified_prospect_model", model.unified_columns(derived["graded"]))
    for view, name in VIEW_NAMES.items():
        frames[name].createOrReplaceTempView(view)
    return _row_counts(spark, {v: spark.table(v) for v in VIEW_NAMES}, "view_name")


def store_prospect_model(spark: SparkSession, data_dir: str, out_dir: str,
                         config: ModelConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Build and store the whole model, publish its views and return every stored dataset by name."""
    out = out_dir.rstrip("/")
    raw = loaders.load_all(spark, data_dir)
    _store(quality.check_constraints(raw), f"{out}/quality/constraint_violations")
    base = {t: _store(raw[t], f"{out}/base/{t}") for t in BASE_TABLES}
    derived = build_derived(base, config, lambda df, name: _store(df, f"{out}/model/{name}"))
    stored = base | {name: derived[name] for name in ("giving_summary", "engagement_summary", "external_giving_summary")}
    for name in ("affinity_score", "propensity_score"):
        stored[name] = _store(derived[name], f"{out}/model/{name}")
    stored["unified_prospect_model"] = _store(model.unified_columns(derived["graded"]),
                                              f"{out}/model/unified_prospect_model")
    register_views(spark, {**{k: stored[k] for k in VIEW_NAMES.values()}, "graded": derived["graded"]})
    return stored


def deploy_prospect_model(spark: SparkSession, data_dir: str, out_dir: str,
                          config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build and store the whole model; returns (dataset, rows) for every stored dataset."""
    return _row_counts(spark, store_prospect_model(spark, data_dir, out_dir, config), "dataset")


def _ordered(report: DataFrame) -> DataFrame:
    """Attach the report's row order as a column (increasing along the sort)."""
    return report.withColumn("row_order", F.monotonically_increasing_id())


def build_reports(graded: DataFrame, gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The five standard reports from one graded model."""
    return {
        "top_unassigned_prospects": reports.top_unassigned_prospects(graded, config),
        "grade_distribution": reports.grade_distribution(graded),
        "giving_trend": activity.giving_trend(gift, config),
        "constituent_type_performance": reports.constituent_type_performance(graded),
        "high_capacity_unvisited": reports.high_capacity_unvisited(graded, config),
    }


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str,
                    config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Grade once, store the five standard reports (with their row order); returns (report, rows)."""
    out = out_dir.rstrip("/")
    tables = loaders.load_all(spark, data_dir)
    graded = model.graded_rows(tables, config)
    stored = {name: _store(_ordered(df), f"{out}/reports/{name}")
              for name, df in build_reports(graded, tables["gift"], config).items()}
    return _row_counts(spark, stored, "report")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A stored report in its original row order."""
    return read_table(spark, f"{out_dir.rstrip('/')}/reports/{name}").orderBy("row_order").drop("row_order")
