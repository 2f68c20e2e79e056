"""Runnable jobs: each takes a SparkSession and the folder holding the five
raw extracts (`<data_dir>/<table>.parquet`) and returns a DataFrame.

Jobs that store tables write under `output_root(spark)`: the folder named
by the session setting `prospectlens.output.dir`, or else a `prospectlens`
folder inside the session's checkpoint folder (`spark.checkpoint.dir`), which
on a cluster is shared storage (see `operators.grading.require_checkpoint_dir`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import fill_fiscal_year
from ..operators import assignments, identity, scoring, summaries
from ..operators.grading import require_checkpoint_dir
from ..operators.summaries import KEY
from ..sources import loaders, quality, standardize
from ..sources.tables import store_and_read
from . import activity, households, merging, model, officers, pledges, release, reports

OUTPUT_SETTING = "prospectlens.output.dir"
SECRET_SETTING = "prospectlens.release.secret"


def output_root(spark: SparkSession) -> str:
    """Shared folder for stored tables (see module docstring)."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{require_checkpoint_dir(spark).rstrip('/')}/prospectlens"


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return loaders.load_all(spark, data_dir)


def _table(spark, data_dir, name):
    return loaders.load_table(spark, data_dir, name)


# ---- loads -----------------------------------------------------------------

def _load_and_store(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return store_and_read(_table(spark, data_dir, table), f"{output_root(spark)}/base/{table}")


def load_constituents_job(spark, data_dir):
    """Conform the person extract (17 columns) and store it as the base table."""
    return _load_and_store(spark, data_dir, "constituent")


def load_gifts_job(spark, data_dir):
    """Conform the gift extract (11 columns) and store it as the base table."""
    return _load_and_store(spark, data_dir, "gift")


def load_engagements_job(spark, data_dir):
    """Conform the interaction extract (8 columns) and store it as the base table."""
    return _load_and_store(spark, data_dir, "engagement")


def load_external_giving_job(spark, data_dir):
    """Conform the outside-giving extract (9 columns) and store it as the base table."""
    return _load_and_store(spark, data_dir, "external_giving")


def load_assignments_job(spark, data_dir):
    """Conform the assignment extract (8 columns) and store it as the base table."""
    return _load_and_store(spark, data_dir, "assignment")


def with_full_name_job(spark, data_dir):
    """Generated full name of every person row."""
    return _table(spark, data_dir, "constituent").select("constituent_id", "first_name", "last_name", "full_name")


def with_fiscal_year_job(spark, data_dir):
    """Gift fiscal year, filled from the gift date where missing."""
    gift = _table(spark, data_dir, "gift")
    return gift.select("gift_id", "constituent_id", "gift_date",
                       fill_fiscal_year(F.col("fiscal_year"), F.col("gift_date")).alias("fiscal_year"))


def engagement_fiscal_year_job(spark, data_dir):
    """Interaction fiscal year, filled from the interaction date where missing."""
    eng = _table(spark, data_dir, "engagement")
    return eng.select("engagement_id", "constituent_id", "engagement_date",
                      fill_fiscal_year(F.col("fiscal_year"), F.col("engagement_date")).alias("fiscal_year"))


def replace_table_job(spark, data_dir):
    """Store the conformed gift table in a folder (replacing it) and read it back."""
    return store_and_read(_table(spark, data_dir, "gift"), f"{output_root(spark)}/replace_table/gift")


# ---- quality ---------------------------------------------------------------

def check_constraints_job(spark, data_dir):
    """Count rule violations in all five tables and store the report."""
    report = quality.check_constraints(tables(spark, data_dir))
    return store_and_read(report, f"{output_root(spark)}/quality/constraint_violations")


def quarantine_invalid_rows_job(spark, data_dir):
    """Store valid rows per table and, apart from them, rows that break a declared rule; count both."""
    root = f"{output_root(spark)}/quality"
    halves = {t: quality.split_invalid(t, df) for t, df in tables(spark, data_dir).items()}
    valid = {t: store_and_read(rows, f"{root}/valid/{t}") for t, (rows, _) in halves.items()}
    invalid = store_and_read(reduce(DataFrame.unionByName, [rows for _, rows in halves.values()]), f"{root}/quarantine")
    return quality.stored_row_counts(valid, invalid)


def orphan_child_rows_job(spark, data_dir):
    """Child rows whose person is not on file, per child table."""
    return quality.orphan_child_rows(tables(spark, data_dir))


def repeated_keys_report_job(spark, data_dir):
    """Record ids on more than one row, per raw table."""
    return quality.repeated_keys_report(tables(spark, data_dir))


def latest_constituent_records_job(spark, data_dir):
    """Current person table: the latest row per id, stored."""
    latest = quality.latest_constituent_records(_table(spark, data_dir, "constituent"))
    stored = store_and_read(latest, f"{output_root(spark)}/base/current_constituent")
    return stored.select("constituent_id", "first_name", "last_name", "constituent_type", "city", "state",
                         "is_deceased", "is_disqualified", "research_rating_amt", "updated_at")


# ---- summaries and scores --------------------------------------------------

def giving_summary_job(spark, data_dir):
    return summaries.giving_summary(_table(spark, data_dir, "gift"))


def giving_consistency_job(spark, data_dir):
    return summaries.giving_consistency(_table(spark, data_dir, "gift"))


def engagement_summary_job(spark, data_dir):
    return summaries.engagement_summary(_table(spark, data_dir, "engagement"))


def external_giving_summary_job(spark, data_dir):
    return summaries.external_giving_summary(_table(spark, data_dir, "external_giving"))


def eligible_constituents_job(spark, data_dir):
    people = scoring.eligible_constituents(_table(spark, data_dir, "constituent"))
    return people.select("constituent_id", "full_name", "constituent_type", "is_deceased",
                         "is_disqualified", "updated_at")


def declined_penalty_job(spark, data_dir):
    return scoring.declined_penalty(_table(spark, data_dir, "constituent"), _table(spark, data_dir, "engagement"))


def affinity_score_job(spark, data_dir):
    t = tables(spark, data_dir)
    return scoring.affinity_score(t["constituent"], t["gift"], t["engagement"])


def propensity_score_job(spark, data_dir):
    t = tables(spark, data_dir)
    return scoring.propensity_score(t["constituent"], t["external_giving"])


def combined_score_job(spark, data_dir):
    t = tables(spark, data_dir)
    return scoring.combined_score(t["constituent"], t["gift"], t["engagement"], t["external_giving"])


def attach_assignments_job(spark, data_dir):
    t = tables(spark, data_dir)
    return assignments.eligible_with_assignments(t["constituent"], t["assignment"])


def score_histogram_job(spark, data_dir):
    t = tables(spark, data_dir)
    scored = scoring.scored_people(t["constituent"], t["gift"], t["engagement"], t["external_giving"])
    return reports.score_histogram(scored)


# ---- unified model and its reports -----------------------------------------

def graded(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Graded unified rows with the named columns (all, if none is named)."""
    return model.graded_rows(tables(spark, data_dir), columns=columns)


def _participation(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    rows = graded(spark, data_dir, key, KEY, "nu_lifetime_giving", "total_affinity_score")
    return reports.participation_by(rows, key)


def unified_prospect_model_job(spark, data_dir):
    return model.unified_columns(graded(spark, data_dir))


def prospect_grade_job(spark, data_dir):
    return model.prospect_grade(graded(spark, data_dir, KEY, "assignment_id"))


def approx_score_quantiles_job(spark, data_dir):
    return reports.score_quantiles(model.ungraded_rows(tables(spark, data_dir)))


def top_unassigned_prospects_job(spark, data_dir):
    return reports.top_unassigned_prospects(
        graded(spark, data_dir, *reports.TOP_PROSPECT_COLUMNS, "assignment_status"))


def grade_distribution_job(spark, data_dir):
    return reports.grade_distribution(
        graded(spark, data_dir, "total_affinity_score", "total_propensity_score", "combined_score",
               "nu_lifetime_giving", "has_major_gift"))


def constituent_type_performance_job(spark, data_dir):
    return _participation(spark, data_dir, "constituent_type")


def state_performance_job(spark, data_dir):
    return _participation(spark, data_dir, "state")


def class_year_performance_job(spark, data_dir):
    return _participation(spark, data_dir, "class_year")


def rating_band_performance_job(spark, data_dir):
    return _participation(spark, data_dir, "research_rating")


def high_capacity_unvisited_job(spark, data_dir):
    return reports.high_capacity_unvisited(
        graded(spark, data_dir, *reports.HIGH_CAPACITY_COLUMNS, "total_visits", "combined_score"))


def officer_portfolio_job(spark, data_dir):
    return reports.officer_portfolio(
        graded(spark, data_dir, KEY, "assigned_to", "assignment_status", "nu_lifetime_giving", "combined_score"))


def stage_summary_job(spark, data_dir):
    return reports.stage_summary(
        graded(spark, data_dir, KEY, "prospect_stage", "total_affinity_score", "total_propensity_score", "has_major_gift"))


def officer_grade_agreement_job(spark, data_dir):
    return reports.officer_grade_agreement(graded(spark, data_dir, "assignment_id", "officer_grade"))


# ---- raw-table reports -----------------------------------------------------

def giving_trend_job(spark, data_dir):
    return activity.giving_trend(_table(spark, data_dir, "gift"))


def approx_donor_counts_job(spark, data_dir):
    return activity.approx_donor_counts(_table(spark, data_dir, "gift"))


def fund_giving_by_year_job(spark, data_dir):
    return activity.fund_giving_by_year(_table(spark, data_dir, "gift"))


def gift_type_by_year_job(spark, data_dir):
    return activity.gift_type_by_year(_table(spark, data_dir, "gift"))


def donor_retention_job(spark, data_dir):
    return activity.donor_retention(_table(spark, data_dir, "gift"))


def ineligible_giving_job(spark, data_dir):
    return activity.ineligible_giving(_table(spark, data_dir, "constituent"), _table(spark, data_dir, "gift"))


def engagement_trend_job(spark, data_dir):
    return activity.engagement_trend(_table(spark, data_dir, "engagement"))


def staff_activity_job(spark, data_dir):
    return activity.staff_activity(_table(spark, data_dir, "engagement"))


def external_category_summary_job(spark, data_dir):
    return activity.external_category_summary(_table(spark, data_dir, "external_giving"))


def approx_outside_reach_job(spark, data_dir):
    return activity.approx_outside_reach(_table(spark, data_dir, "external_giving"))


def top_outside_recipients_job(spark, data_dir):
    return activity.top_outside_recipients(_table(spark, data_dir, "external_giving"))


def multi_assignment_people_job(spark, data_dir):
    return activity.multi_assignment_people(_table(spark, data_dir, "assignment"))


def top_lifetime_donors_job(spark, data_dir):
    constituent = _table(spark, data_dir, "constituent")
    return activity.top_lifetime_donors(constituent, summaries.giving_summary(_table(spark, data_dir, "gift")))


# ---- streams -----------------------------------------------------------------

def _stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Result and progress of one stream over one landing folder; a rerun resumes there."""
    landing = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{name}-{landing}"


def _summary_stream(spark, data_dir, summary):
    from ..streaming.summaries import run_summary_stream
    root = _stream_folder(spark, data_dir, summary)
    return run_summary_stream(spark, data_dir, summary, f"{root}/result", f"{root}/_checkpoint")


def _load_stream(spark, data_dir, table):
    from ..streaming.loads import run_load_stream
    root = _stream_folder(spark, data_dir, f"{table}_load")
    return run_load_stream(spark, data_dir, table, f"{root}/{table}", f"{root}/_checkpoint")


def gift_load_stream_job(spark, data_dir):
    """Append arriving gift files to a stored gift table."""
    return _load_stream(spark, data_dir, "gift")


def engagement_load_stream_job(spark, data_dir):
    """Append arriving interaction files to a stored engagement table."""
    return _load_stream(spark, data_dir, "engagement")


def giving_summary_stream_job(spark, data_dir):
    """Giving summary kept current from arriving gift files."""
    return _summary_stream(spark, data_dir, "giving_summary")


def engagement_summary_stream_job(spark, data_dir):
    """Engagement summary kept current from arriving interaction files."""
    return _summary_stream(spark, data_dir, "engagement_summary")


def external_summary_stream_job(spark, data_dir):
    """Outside-giving summary kept current from arriving screening files."""
    return _summary_stream(spark, data_dir, "external_giving_summary")


def giving_trend_stream_job(spark, data_dir):
    """Fiscal-year giving trend kept current from arriving gift files."""
    return _summary_stream(spark, data_dir, "giving_trend")


def gift_entry_by_day_job(spark, data_dir):
    """Gift rows entered per day, kept current from arriving gift files."""
    return _summary_stream(spark, data_dir, "gift_entry_by_day")


# ---- whole-model jobs ----------------------------------------------------------

def deploy_prospect_model_job(spark, data_dir):
    """Build and store the whole model under the output folder."""
    from .deploy import deploy_prospect_model
    return deploy_prospect_model(spark, data_dir, f"{output_root(spark)}/model_build")


def publish_reports_job(spark, data_dir):
    """Store the five standard reports from one grading."""
    from .deploy import publish_reports
    return publish_reports(spark, data_dir, f"{output_root(spark)}/published")


def register_views_job(spark, data_dir):
    """Publish the six derived views for ad hoc SQL."""
    from .deploy import build_derived, register_views
    return register_views(spark, build_derived(tables(spark, data_dir)))


# ---- exploration -----------------------------------------------------------------

def prospect_segmentation_job(spark, data_dir):
    """k-means segments of eligible people, labelled best-first, per person row."""
    from .segmentation import segment_prospects
    t = tables(spark, data_dir)
    scored = scoring.scored_people(t["constituent"], t["gift"], t["engagement"], t["external_giving"])
    return segment_prospects(scored)


def scoring_what_if_job(spark, data_dir):
    """The standard reports beside those of a model with every recency window a year later."""
    from .whatif import NEXT_YEAR_VARIANT, compare_reports
    return compare_reports(tables(spark, data_dir), NEXT_YEAR_VARIANT)


def lapsed_donors_job(spark, data_dir):
    """Per fiscal year, last year's donors who did not give this year, and what they gave."""
    return activity.lapsed_donors(_table(spark, data_dir, "gift"))


def giving_pyramid_job(spark, data_dir):
    """Donors and giving per gift-size band per fiscal year, with running totals."""
    return activity.giving_pyramid(_table(spark, data_dir, "gift"))


def renewal_lists_job(spark, data_dir):
    """Eligible donors who gave last year (LYBUNT) or earlier (SYBUNT) but not in the renewal year."""
    return activity.renewal_lists(_table(spark, data_dir, "constituent"), _table(spark, data_dir, "gift"),
                                  _table(spark, data_dir, "assignment"))


def officer_pipeline_aging_job(spark, data_dir):
    """Per officer and stage, how long assignments have been open as of the pipeline date."""
    return activity.officer_pipeline_aging(_table(spark, data_dir, "assignment"))


def person_id_map_job(spark, data_dir):
    """The surviving id of every person id."""
    return identity.person_id_map(_table(spark, data_dir, "constituent"))


def officer_results_job(spark, data_dir):
    """Donors, gifts and giving credited to each gift officer."""
    return officers.officer_results(_table(spark, data_dir, "assignment"), _table(spark, data_dir, "gift"))


def household_rollup_job(spark, data_dir):
    """Members, giving and best scores of every household."""
    t = tables(spark, data_dir)
    return households.household_rollup(loaders.load_related(spark, data_dir, "household"), t["constituent"], t["gift"],
                                       t["engagement"], t["external_giving"])


def pledge_balances_job(spark, data_dir):
    """What was promised, paid and written off for every pledge, and what is still owed."""
    return pledges.pledge_balances(_table(spark, data_dir, "gift"), loaders.load_related(spark, data_dir, "pledge_entry"))


def standardize_values_job(spark, data_dir):
    """Clean and store the five tables; report what was corrected and what stays unknown."""
    t = tables(spark, data_dir)
    for name, rows in t.items():
        store_and_read(standardize.standardize(name, rows), f"{output_root(spark)}/standardized/{name}")
    return standardize.correction_report(t)


def donor_likelihood_job(spark, data_dir):
    """How likely each eligible person was to give in the forecast year, learned from the years before it."""
    from .likelihood import donor_likelihood
    t = tables(spark, data_dir)
    return donor_likelihood(t["constituent"], t["gift"], t["engagement"], t["external_giving"])


def data_dictionary_job(spark, data_dir):
    """Build and store the whole model, then document every column of every stored dataset."""
    from .deploy import store_prospect_model
    from .dictionary import data_dictionary
    return data_dictionary(store_prospect_model(spark, data_dir, f"{output_root(spark)}/model_build"))


def score_backtest_job(spark, data_dir):
    """Whether the scores known before the forecast year foretold who gave in it."""
    from .hindsight import score_backtest
    t = tables(spark, data_dir)
    return score_backtest(t["constituent"], t["gift"], t["engagement"], t["external_giving"])


def score_changes_job(spark, data_dir, last_run=dt.datetime(2016, 7, 1)):
    """Eligible people whose scores moved since the last model run."""
    from .hindsight import score_changes
    t = tables(spark, data_dir)
    return score_changes(t["constituent"], t["gift"], t["engagement"], t["external_giving"], last_run)


def assignment_proposal_job(spark, data_dir):
    """An officer for every eligible person whom nobody looks after yet, in equal shares."""
    from .proposals import assignment_proposal
    return assignment_proposal(tables(spark, data_dir))


def door_openers_job(spark, data_dir):
    """Volunteers and board members who could introduce us to wealthy prospects never visited."""
    from .introductions import door_openers
    t = tables(spark, data_dir)
    return door_openers(t["constituent"], t["engagement"], t["external_giving"])


def visit_briefings_job(spark, data_dir):
    """Briefings on every officer's active prospects, stored apart by officer."""
    from .briefings import store_briefings, visit_briefings
    return store_briefings(visit_briefings(tables(spark, data_dir)), f"{output_root(spark)}/visit_briefings")


def merge_people_job(spark, data_dir):
    """Combine people on file under several ids, store all six tables with surviving ids and report what each person has."""
    root = f"{output_root(spark)}/merged"
    t = tables(spark, data_dir) | {"household": loaders.load_related(spark, data_dir, "household")}
    constituent = t.pop("constituent")
    id_map = store_and_read(identity.person_id_map(constituent), f"{root}/id_map")
    people = store_and_read(merging.combined_people(constituent, id_map), f"{root}/constituent")
    moved = {name: store_and_read(merging.with_surviving_ids(rows, id_map), f"{root}/{name}") for name, rows in t.items()}
    return merging.merge_report(people, {"gift_rows": moved["gift"], "engagement_rows": moved["engagement"],
                                         "external_rows": moved["external_giving"], "assignment_rows": moved["assignment"]})


def research_extract_job(spark, data_dir):
    """Store gifts, interactions and outside gifts for outside analysts, without rare or named people, and report on each person.

    Keys stay the same between releases if the setting `prospectlens.release.secret` does; without it each
    release has a new secret that is kept nowhere.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    t = tables(spark, data_dir)
    require_checkpoint_dir(spark)
    people = release.released_people(t["constituent"], secret).checkpoint()
    stored = {table: store_and_read(release.released_rows(table, t[table], people), f"{output_root(spark)}/release/{table}")
              for table in release.RELEASED}
    return release.release_report(people, {"gift_rows": stored["gift"], "engagement_rows": stored["engagement"],
                                           "external_rows": stored["external_giving"]})


def major_gift_alerts_job(spark, data_dir):
    """Alerts for officers whose active prospects make a major gift, from arriving gift files."""
    from ..streaming.alerts import run_alert_stream
    root = _stream_folder(spark, data_dir, "major_gift_alerts")
    return run_alert_stream(spark, data_dir, _table(spark, data_dir, "assignment"), f"{root}/result", f"{root}/_checkpoint")
