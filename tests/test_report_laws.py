"""Reports whose exact rows are open (ties, approximations): checked by their laws."""

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from prospectlens.operators.reference_sql import UNIFIED_ROWS_CTE_SQL
from prospectlens.plans import activity, jobs, model, reports
from prospectlens.plans.deploy import publish_reports, read_report
from prospectlens.sources import loaders


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def tables(spark, data):
    return jobs.tables(spark, data)


@pytest.fixture(scope="module")
def graded(tables):
    return model.graded_rows(tables).cache()


@pytest.fixture(scope="module")
def duck(data):
    con = duckdb.connect()
    for t in ("constituent", "gift", "engagement", "external_giving", "assignment"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    return con


def test_unified_model_rows_and_grade_sizes(graded, duck):
    n = duck.execute(f"WITH {UNIFIED_ROWS_CTE_SQL} SELECT count(*) FROM unified").fetchall()[0][0]
    rows = graded.select("score_sum", "prospect_grade").collect()
    assert len(rows) == n
    q, e = divmod(n, 4)
    sizes = collections.Counter(r.prospect_grade for r in rows)
    assert [sizes[g] for g in "ABCD"] == [q + (1 if i < e else 0) for i in range(4)]
    lo = {g: min(r.score_sum for r in rows if r.prospect_grade == g) for g in "ABCD"}
    hi = {g: max(r.score_sum for r in rows if r.prospect_grade == g) for g in "ABCD"}
    assert lo["A"] >= hi["B"] and lo["B"] >= hi["C"] and lo["C"] >= hi["D"]
    assert len(model.unified_columns(graded).columns) == 40


def test_unified_scores_match_reference(graded, duck):
    want = collections.Counter(duck.execute(
        f"WITH {UNIFIED_ROWS_CTE_SQL} SELECT constituent_id, total_affinity_score, total_propensity_score, "
        f"assigned_to, assignment_status, prospect_stage FROM unified").fetchall())
    got = collections.Counter(tuple(r) for r in graded.select(
        "constituent_id", "total_affinity_score", "total_propensity_score", "assigned_to",
        "assignment_status", "prospect_stage").collect())
    assert got == want


def test_top_unassigned_is_a_valid_top_50(graded):
    top = reports.top_unassigned_prospects(graded).collect()
    pool = graded.where(reports.unassigned()).select("combined_score").collect()
    assert len(top) == min(50, len(pool))
    scores = [r.combined_score for r in top]
    assert scores == sorted(scores, reverse=True)
    cut = sorted((r.combined_score for r in pool), reverse=True)[len(top) - 1]
    assert min(scores) == cut


def test_high_capacity_rows_are_graded_before_filtering(graded):
    rows = reports.high_capacity_unvisited(graded).collect()
    worst_kept = min((r.total_affinity_score + r.total_propensity_score for r in rows), default=None)
    best_cd = graded.where(F.col("prospect_grade").isin("C", "D")).agg(F.max("score_sum")).collect()[0][0]
    assert worst_kept is None or worst_kept >= best_cd
    keys = [(-r.research_rating_amt, ) for r in rows]
    assert keys == sorted(keys)
    assert all(r.research_rating_amt >= 500000 and r.prospect_grade in ("A", "B") for r in rows)


def test_grade_distribution_counts(graded):
    dist = {r.prospect_grade: r.prospect_count for r in reports.grade_distribution(graded).collect()}
    n = graded.count()
    q, e = divmod(n, 4)
    assert [dist[g] for g in "ABCD"] == [q + (1 if i < e else 0) for i in range(4)]


def test_officer_grade_agreement_totals(graded, tables):
    agree = reports.officer_grade_agreement(graded)
    totals = {r[0]: r[1] for r in agree.groupBy("officer_grade").agg(F.sum("rows")).collect()}
    expected = {r[0]: r[1] for r in graded.where(F.col("assignment_id").isNotNull())
                .groupBy("officer_grade").count().collect()}
    assert totals == expected


def test_prospect_grade_columns(spark, data):
    df = jobs.prospect_grade_job(spark, data)
    assert df.columns == ["constituent_id", "assignment_id", "score_sum", "prospect_grade"]


def test_approximate_counts_within_five_percent(spark, data):
    gift = loaders.load_table(spark, data, "gift")
    approx = {r.fiscal_year: r for r in activity.approx_donor_counts(gift).collect()}
    exact = {r.fiscal_year: r for r in activity.giving_trend(gift).collect()}
    assert set(approx) == set(exact)
    for fy, r in exact.items():
        assert abs(approx[fy].approx_unique_donors - r.unique_donors) <= 0.05 * r.unique_donors
        assert abs(approx[fy].approx_total_gifts - r.total_gifts) <= 0.05 * r.total_gifts
        assert approx[fy].total_giving == r.total_giving
    ext = loaders.load_table(spark, data, "external_giving")
    reach = {r.org_category: r for r in activity.approx_outside_reach(ext).collect()}
    cats = {r.org_category: r for r in activity.external_category_summary(ext).collect()}
    rows = {r[0]: r[1] for r in ext.groupBy("org_category").count().collect()}
    for cat, r in cats.items():
        assert abs(reach[cat].approx_people - r.people) <= 0.05 * r.people
        assert abs(reach[cat].approx_organizations - r.organizations) <= 0.05 * max(r.organizations, 1)
        assert reach[cat].gifts_rows == rows[cat]


def test_score_quantiles_rank_error(spark, tables):
    rows = model.ungraded_rows(tables)
    cuts = {r.quantile: r.score_sum for r in reports.score_quantiles(rows).collect()}
    values = sorted(r.score_sum for r in rows.select("score_sum").collect())
    n = len(values)
    for q, v in cuts.items():
        first, last = values.index(v), n - 1 - values[::-1].index(v)
        assert first - 0.01 * n <= q * n <= last + 1 + 0.01 * n


def test_top_lifetime_donors_brute_force(spark, data, duck):
    got = jobs.top_lifetime_donors_job(spark, data).collect()
    ranked = duck.execute("""
        SELECT g.constituent_id, sum(gift_amount) AS life FROM gift g
        WHERE is_hard_credit AND EXISTS (SELECT 1 FROM constituent c WHERE c.constituent_id = g.constituent_id
                                         AND c.is_deceased = FALSE AND c.is_disqualified = FALSE)
        GROUP BY g.constituent_id HAVING sum(gift_amount) IS NOT NULL ORDER BY life DESC""").fetchall()
    assert len(got) == min(50, len(ranked))
    cut = ranked[len(got) - 1][1]
    assert sorted((r.lifetime_giving for r in got), reverse=True) == [r.lifetime_giving for r in got]
    assert all(r.lifetime_giving >= cut for r in got)
    assert {r.constituent_id for r in got} >= {pid for pid, life in ranked if life > cut}


def test_top_outside_recipients_brute_force(spark, data, duck):
    got = jobs.top_outside_recipients_job(spark, data).collect()
    ranked = duck.execute("""
        SELECT organization_name, count(DISTINCT constituent_id) AS people FROM external_giving
        WHERE organization_name IS NOT NULL GROUP BY organization_name ORDER BY people DESC""").fetchall()
    assert len(got) == min(100, len(ranked))
    cut = ranked[len(got) - 1][1]
    assert all(r.people >= cut for r in got)
    assert {r.organization_name for r in got} >= {name for name, people in ranked if people > cut}


def test_publish_reports_counts_and_order(spark, data, tmp_path):
    out = str(tmp_path / "published")
    counts = {r.report: r.rows for r in publish_reports(spark, data, out).collect()}
    again = {r.report: r.rows for r in publish_reports(spark, data, out).collect()}
    assert counts == again
    assert counts["giving_trend"] == jobs.giving_trend_job(spark, data).count()
    assert counts["grade_distribution"] == 4
    trend = [r.fiscal_year for r in read_report(spark, out, "giving_trend").collect()]
    assert trend == sorted(trend)
    top = [r.combined_score for r in read_report(spark, out, "top_unassigned_prospects").collect()]
    assert top == sorted(top, reverse=True) and len(top) == counts["top_unassigned_prospects"]
