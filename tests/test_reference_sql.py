"""Queries against their reference SQL, run in DuckDB over the same Parquet tables."""

import collections
import decimal
import os

import duckdb
import pytest

from prospectlens.operators import reference_sql as ops
from prospectlens.plans import jobs
from prospectlens.plans import reference_sql as plans
from prospectlens.sources import reference_sql as src

CASES = {
    "load_constituents": (jobs.load_constituents_job, src.LOAD_CONSTITUENTS_SQL),
    "load_gifts": (jobs.load_gifts_job, src.LOAD_GIFTS_SQL),
    "load_engagements": (jobs.load_engagements_job, src.LOAD_ENGAGEMENTS_SQL),
    "load_external_giving": (jobs.load_external_giving_job, src.LOAD_EXTERNAL_GIVING_SQL),
    "load_assignments": (jobs.load_assignments_job, src.LOAD_ASSIGNMENTS_SQL),
    "with_full_name": (jobs.with_full_name_job, src.WITH_FULL_NAME_SQL),
    "check_constraints": (jobs.check_constraints_job, src.CHECK_CONSTRAINTS_SQL),
    "with_fiscal_year": (jobs.with_fiscal_year_job, src.WITH_FISCAL_YEAR_SQL),
    "engagement_fiscal_year": (jobs.engagement_fiscal_year_job, src.ENGAGEMENT_FISCAL_YEAR_SQL),
    "replace_table": (jobs.replace_table_job, src.LOAD_GIFTS_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows_job, src.QUARANTINE_COUNTS_SQL),
    "orphan_child_rows": (jobs.orphan_child_rows_job, src.ORPHAN_CHILD_ROWS_SQL),
    "repeated_keys_report": (jobs.repeated_keys_report_job, src.REPEATED_KEYS_SQL),
    "eligible_constituents": (jobs.eligible_constituents_job, ops.ELIGIBLE_CONSTITUENTS_SQL),
    "declined_penalty": (jobs.declined_penalty_job, ops.DECLINED_PENALTY_SQL),
    "affinity_score": (jobs.affinity_score_job, ops.AFFINITY_SCORE_SQL),
    "propensity_score": (jobs.propensity_score_job, ops.PROPENSITY_SCORE_SQL),
    "combined_score": (jobs.combined_score_job, ops.COMBINED_SCORE_SQL),
    "attach_assignments": (jobs.attach_assignments_job, ops.ATTACH_ASSIGNMENTS_SQL),
    "score_histogram": (jobs.score_histogram_job, ops.SCORE_HISTOGRAM_SQL),
    "constituent_type_performance": (jobs.constituent_type_performance_job, plans.CONSTITUENT_TYPE_PERFORMANCE_SQL),
    "state_performance": (jobs.state_performance_job, plans.STATE_PERFORMANCE_SQL),
    "class_year_performance": (jobs.class_year_performance_job, plans.CLASS_YEAR_PERFORMANCE_SQL),
    "rating_band_performance": (jobs.rating_band_performance_job, plans.RATING_BAND_PERFORMANCE_SQL),
    "officer_portfolio": (jobs.officer_portfolio_job, plans.OFFICER_PORTFOLIO_SQL),
    "stage_summary": (jobs.stage_summary_job, plans.STAGE_SUMMARY_SQL),
    "fund_giving_by_year": (jobs.fund_giving_by_year_job, plans.FUND_GIVING_BY_YEAR_SQL),
    "gift_type_by_year": (jobs.gift_type_by_year_job, plans.GIFT_TYPE_BY_YEAR_SQL),
    "donor_retention": (jobs.donor_retention_job, plans.DONOR_RETENTION_SQL),
    "ineligible_giving": (jobs.ineligible_giving_job, plans.INELIGIBLE_GIVING_SQL),
    "engagement_trend": (jobs.engagement_trend_job, plans.ENGAGEMENT_TREND_SQL),
    "staff_activity": (jobs.staff_activity_job, plans.STAFF_ACTIVITY_SQL),
    "external_category_summary": (jobs.external_category_summary_job, plans.EXTERNAL_CATEGORY_SUMMARY_SQL),
    "multi_assignment_people": (jobs.multi_assignment_people_job, plans.MULTI_ASSIGNMENT_PEOPLE_SQL),
    "lapsed_donors": (jobs.lapsed_donors_job, plans.LAPSED_DONORS_SQL),
    "giving_pyramid": (jobs.giving_pyramid_job, plans.GIVING_PYRAMID_SQL),
    "renewal_lists": (jobs.renewal_lists_job, plans.RENEWAL_LISTS_SQL),
    "officer_pipeline_aging": (jobs.officer_pipeline_aging_job, plans.OFFICER_PIPELINE_AGING_SQL),
    "deploy_prospect_model": (jobs.deploy_prospect_model_job, plans.DEPLOY_DATASET_COUNTS_SQL),
    "register_views": (jobs.register_views_job, plans.REGISTERED_VIEW_COUNTS_SQL),
    "gift_entry_by_day": (jobs.gift_entry_by_day_job, plans.GIFT_ENTRY_BY_DAY_SQL),
    "engagement_load_stream": (jobs.engagement_load_stream_job, src.LOAD_ENGAGEMENTS_SQL),
    "gift_load_stream": (jobs.gift_load_stream_job, src.LOAD_GIFTS_SQL),
}
TABLES = ("constituent", "gift", "engagement", "external_giving", "assignment")
# The dirty copy (nulls, repeated rows, repeated keys) gets every case; the
# regular scale a representative subset.
REGULAR = ("affinity_score", "constituent_type_performance",
           "donor_retention", "giving_pyramid", "renewal_lists",
           "officer_pipeline_aging")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _compare(spark, data_dir, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in job(spark, data_dir).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path_factory.mktemp("out")))
    yield
    spark.conf.unset(jobs.OUTPUT_SETTING)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_reference(spark, data_root, output_dir, name):
    _compare(spark, os.path.join(data_root, "odd"), name)


@pytest.mark.parametrize("name", REGULAR)
def test_regular_tables_match_reference(spark, sf_small, output_dir, name):
    _compare(spark, sf_small, name)
