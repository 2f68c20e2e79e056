"""Every view and report on the nine-person fixture, against hand-derived values."""

from decimal import Decimal as D

import pytest

from prospectlens.operators import scoring, summaries
from prospectlens.plans import activity, model, reports

from . import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


@pytest.fixture(scope="module")
def graded(t):
    return model.graded_rows(t).cache()


def _by_id(df, key="constituent_id"):
    return {r[key]: r for r in df.collect()}


def test_giving_summary(t):
    got = _by_id(summaries.giving_summary(t["gift"]))
    assert set(got) == {"C01", "C02", "C03", "C06", "C99"}
    expected = {
        "C01": (5, 5, D("105300.00"), D("100000.00"), D("21060.000000"), 2012, 2016, 1, 1, 1, 1, 5, 2),
        "C02": (4, 4, D("2100.00"), D("2000.00"), D("700.000000"), 2009, 2014, 0, 1, 1, 0, 3, 1),
        "C03": (2, 2, D("60.00"), D("25.00"), D("20.000000"), 2007, 2017, 0, 0, 1, 0, 0, 0),
        "C06": (1, 1, D("200.01"), D("200.01"), D("200.010000"), 2016, 2016, 0, 0, 1, 1, 1, 0),
        "C99": (2, 2, D("9040.00"), D("9000.00"), D("4520.000000"), 2008, 2018, 0, 0, 1, 0, 0, 0),
    }
    for pid, row in expected.items():
        assert tuple(got[pid])[1:] == row, pid


def test_engagement_summary(t):
    got = _by_id(summaries.engagement_summary(t["engagement"]))
    assert {k: tuple(v)[1:] for k, v in got.items()} == {
        "C01": (1, 1, 1, 2014, 1), "C02": (1, 0, 0, 2016, 1),
        "C04": (2, 0, 0, 2016, 2), "C09": (2, 1, 0, 2016, 2)}


def test_external_summary(t):
    got = _by_id(summaries.external_giving_summary(t["external_giving"]))
    assert {k: tuple(v)[1:] for k, v in got.items()} == {
        "C01": (10, 5, 2011, D("100000.00"), D("10000.00"), 10, 1, 1, 1, 1),
        "C02": (1, 1, 2010, D("10000.00"), D("10000.00"), 0, 0, 0, 0, 0),
        "C03": (1, 1, 2010, D("1000.00"), D("1000.00"), 0, 0, 0, 0, 0),
        "C09": (10, 4, 2010, D("9999.90"), D("999.99"), 10, 1, 0, 1, 0)}


def test_scores(t):
    aff = _by_id(scoring.affinity_score(t["constituent"], t["gift"], t["engagement"]))
    prop = _by_id(scoring.propensity_score(t["constituent"], t["external_giving"]))
    assert set(aff) == set(prop) == {"C01", "C02", "C03", "C04", "C05", "C09"}
    expected_aff = {"C01": (3, 2, 3, 1, 1, 1, 1, 0, 12), "C02": (2, 1, 2, 0, 0, 0, 0, 0, 5),
                    "C09": (0, 0, 0, 0, 1, 0, 0, 0, 1), "C03": (1, 0, 1, 0, 0, 0, 0, 0, 2),
                    "C05": (0,) * 9, "C04": (0, 0, 0, 0, 0, 0, 0, -2, -2)}
    expected_prop = {"C01": (2, 1, 1, 1, 1, 2, 8), "C02": (2, 0, 0, 0, 0, 2, 4), "C09": (0, 0, 0, 1, 1, 1, 3),
                     "C03": (1, 0, 0, 0, 0, 0, 1), "C05": (0,) * 7, "C04": (0,) * 7}
    for pid in expected_aff:
        assert tuple(aff[pid])[5:] == expected_aff[pid], pid
        assert tuple(prop[pid])[2:] == expected_prop[pid], pid
    assert aff["C03"]["full_name"] is None


def test_unified_rows_and_grades(graded):
    rows = graded.collect()
    assert len(rows) == 7
    got = sorted((r["constituent_id"], r["assignment_id"], r["total_affinity_score"], r["total_propensity_score"],
                  r["combined_score"]) for r in rows)
    assert got == sorted([("C01", "P1", 12, 8, D("10.00")), ("C02", None, 5, 4, D("4.50")),
                          ("C09", "P5", 1, 3, D("2.00")), ("C03", "P2", 2, 1, D("1.50")),
                          ("C03", "P3", 2, 1, D("1.50")), ("C05", "P4", 0, 0, D("0.00")),
                          ("C04", None, -2, 0, D("-1.00"))])
    grades = {(r["constituent_id"], r["assignment_id"]): r["prospect_grade"] for r in rows}
    assert grades[("C01", "P1")] == grades[("C02", None)] == "A"
    assert grades[("C09", "P5")] == "B" and grades[("C05", "P4")] == "C" and grades[("C04", None)] == "D"
    assert sorted([grades[("C03", "P2")], grades[("C03", "P3")]]) == ["B", "C"]
    assert len(model.unified_columns(graded).columns) == 40


def test_top_unassigned(graded):
    rows = reports.top_unassigned_prospects(graded).collect()
    assert [r["constituent_id"] for r in rows] == ["C02", "C09", "C03", "C04"]
    assert len(rows[0]) == 12


def test_high_capacity_unvisited(graded):
    rows = reports.high_capacity_unvisited(graded).collect()
    assert [r["constituent_id"] for r in rows] == ["C02"]


def test_grade_distribution(graded):
    got = [tuple(r) for r in reports.grade_distribution(graded).collect()]
    assert got == [("A", 2, D("8.50"), D("6.00"), D("7.25"), D("53700.00"), 1),
                   ("B", 2, D("1.50"), D("2.00"), D("1.75"), D("30.00"), 0),
                   ("C", 2, D("1.00"), D("0.50"), D("0.75"), D("30.00"), 0),
                   ("D", 1, D("-2.00"), D("0.00"), D("-1.00"), D("0.00"), 0)]


def test_giving_trend(t):
    got = [tuple(r) for r in activity.giving_trend(t["gift"]).collect()]
    z = D("0.00")
    assert got == [
        (2008, 1, 1, D("40.00"), D("40.00"), D("40.00"), z, z),
        (2009, 1, 1, D("50.00"), D("50.00"), D("50.00"), z, z),
        (2010, 1, 1, D("2000.00"), D("2000.00"), D("2000.00"), z, D("2000.00")),
        (2011, 1, 1, D("50.00"), D("50.00"), D("50.00"), z, z),
        (2012, 1, 1, D("100.00"), D("100.00"), D("100.00"), z, z),
        (2013, 1, 1, D("100.00"), D("100.00"), D("100.00"), z, z),
        (2014, 2, 2, D("100.00"), D("100.00"), D("100.00"), z, z),
        (2015, 1, 1, D("5000.00"), D("5000.00"), D("5000.00"), z, D("5000.00")),
        (2016, 2, 2, D("100200.01"), D("50100.01"), D("100000.00"), D("100000.00"), z),
        (2017, 1, 1, D("50.00"), D("25.00"), D("25.00"), z, z)]


def test_constituent_type_performance(graded):
    got = [tuple(r) for r in reports.constituent_type_performance(graded).collect()]
    assert got == [
        ("Alumni UG", 1, 1, D("100.0"), D("105300.00"), D("105300.00"), D("12.00")),
        ("Alumni Grad", 1, 1, D("100.0"), D("2100.00"), D("2100.00"), D("5.00")),
        ("Parent", 1, 1, D("100.0"), D("120.00"), D("60.00"), D("2.00")),
        (None, 1, 0, D("0.0"), D("0.00"), D("0.00"), D("1.00")),
        ("Friend", 1, 0, D("0.0"), D("0.00"), D("0.00"), D("0.00")),
        ("Past Parent", 1, 0, D("0.0"), D("0.00"), D("0.00"), D("-2.00"))]


def test_declined_penalty_counts_once(t):
    got = _by_id(scoring.declined_penalty(t["constituent"], t["engagement"]))
    assert got["C04"]["declined_opp_penalty"] == -2
    assert {k for k, v in got.items() if v["declined_opp_penalty"] != 0} == {"C04"}
