"""Physical-plan properties that matter at scale."""

from prospectlens.operators.identity import person_id_map
from prospectlens.plans import activity, jobs, merging, model, release
from prospectlens.sources import loaders


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_trend_filters_reach_the_scan(spark, sf_small):
    plan = _formatted(activity.giving_trend(loaders.load_table(spark, sf_small, "gift")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "EqualTo(is_hard_credit,true)" in pushed
    assert "GreaterThanOrEqual(fiscal_year,2008)" in pushed and "LessThanOrEqual(fiscal_year,2017)" in pushed
    assert "fund_name" not in read and "created_at" not in read


def test_no_python_udf_in_any_batch_plan(spark, sf_small):
    for job in (jobs.unified_prospect_model_job, jobs.giving_summary_job, jobs.external_giving_summary_job,
                jobs.repeated_keys_report_job, jobs.donor_retention_job):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summaries_read_each_table_in_at_most_two_pruned_passes(spark, sf_small):
    # one pass for per-(person, year) measures and one for distinct record ids;
    # assignments: one to find each person's buckets and one for the rows;
    # no operator multiplies rows before the shuffle
    plan = _plan(model.ungraded_rows(jobs.tables(spark, sf_small)))
    for table, passes in (("gift.parquet", 2), ("engagement.parquet", 2), ("external_giving.parquet", 2),
                          ("assignment.parquet", 2)):
        assert plan.count(table) == passes, table
    assert "Expand" not in plan


def test_grading_moves_no_person_rows_to_one_task(spark, sf_small):
    plan = _plan(jobs.unified_prospect_model_job(spark, sf_small))
    assert "ntile" not in plan.lower()
    # the only single-partition exchange is the bounded bucket table feeding a broadcast
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) <= 1


def test_no_report_multiplies_rows_for_its_distinct_counts(spark, sf_small):
    for job in (jobs.fund_giving_by_year_job, jobs.ineligible_giving_job, jobs.engagement_trend_job,
                jobs.staff_activity_job, jobs.external_category_summary_job, jobs.top_outside_recipients_job,
                jobs.officer_portfolio_job):
        assert "Expand" not in _plan(job(spark, sf_small)), job.__name__


def test_a_single_report_computes_only_its_own_columns(spark, sf_small):
    plan = _formatted(jobs.graded(spark, sf_small, "prospect_stage"))
    assert "nu_lifetime_giving" not in plan and "full_name" not in plan


def test_released_rows_copy_no_person(spark, sf_small):
    tables = jobs.tables(spark, sf_small)
    people = release.released_people(tables["constituent"], "made-up secret for the test").checkpoint()
    for table in release.RELEASED:
        assert "Generate" not in _plan(release.released_rows(table, tables[table], people)), table


def test_surviving_ids_are_looked_up_without_copies(spark, sf_small):
    tables = jobs.tables(spark, sf_small)
    id_map = person_id_map(tables["constituent"]).checkpoint()
    assert "Generate" not in _plan(merging.with_surviving_ids(tables["gift"], id_map))


def test_segments_do_not_score_people_again(spark, sf_small):
    plan = _plan(jobs.prospect_segmentation_job(spark, sf_small))
    assert "gift.parquet" not in plan and "constituent.parquet" not in plan
