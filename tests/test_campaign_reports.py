"""Gift pyramid, renewal lists and pipeline aging on small hand-built tables.

The rows are made up for these tests; they sit on band edges, carry net
refunds, NULL amounts, NULL ids, repeated rows and gifts after the renewal
year, so each rule of the reports is exercised once.
"""

import datetime
from decimal import Decimal

from prospectlens.config import DEFAULT_CONFIG
from prospectlens.plans import activity

GIFT_SCHEMA = ("gift_id string, constituent_id string, gift_date date, fiscal_year int, "
               "gift_amount decimal(15,2), is_hard_credit boolean")


def _gifts(spark, rows):
    return spark.createDataFrame(rows, GIFT_SCHEMA)


def _d(y, m, day):
    return datetime.date(y, m, day)


def test_pyramid_bands_edges_refunds_and_null_amounts(spark):
    rows = [
        ("g1", "A", _d(2016, 1, 1), 2016, Decimal("60000.00"), True),
        ("g2", "A", _d(2016, 2, 1), 2016, Decimal("40000.00"), True),   # A totals exactly 100000
        ("g3", "B", _d(2016, 1, 1), 2016, Decimal("100.00"), True),     # exactly the 100 floor
        ("g4", "C", _d(2016, 1, 1), 2016, Decimal("99.99"), True),
        ("g5", "D", _d(2016, 1, 1), 2016, Decimal("-5.00"), True),      # net refund
        ("g6", "E", _d(2016, 1, 1), 2016, None, True),                  # no amount recorded
        ("g7", "F", _d(2016, 1, 1), 2016, Decimal("500000.00"), False),  # soft credit: not counted
        ("g8", "G", _d(2016, 1, 1), None, Decimal("500.00"), True),      # no fiscal year
        ("g9", "C", _d(2016, 1, 1), 2016, Decimal("0.01"), True),       # C totals 100.00
        ("g10", "H", _d(2016, 1, 1), 2016, Decimal("0.00"), True),
    ]
    got = {r["band_rank"]: r for r in activity.giving_pyramid(_gifts(spark, rows)).collect()}
    assert {k: (v["gift_band"], v["donors"], v["band_giving"]) for k, v in got.items()} == {
        1: ("100000 and up", 1, Decimal("100000.00")),
        5: ("100 to under 1000", 2, Decimal("200.00")),
        6: ("0 to under 100", 1, Decimal("0.00")),
        7: ("under 0", 1, Decimal("-5.00")),
        8: ("no amount", 1, None),
    }
    assert [got[k]["cumulative_donors"] for k in sorted(got)] == [1, 3, 4, 5, 6]
    assert [got[k]["cumulative_giving"] for k in sorted(got)] == [
        Decimal("100000.00"), Decimal("100200.00"), Decimal("100200.00"), Decimal("100195.00"),
        Decimal("100195.00")]


def test_renewal_lists_groups_and_officers(spark):
    renew = DEFAULT_CONFIG.renewal_fy
    gifts = _gifts(spark, [
        ("a1", "LY", _d(2015, 3, 1), renew - 1, Decimal("50.00"), True),
        ("a2", "LY", _d(2015, 3, 1), renew - 1, Decimal("50.00"), True),    # repeated row, both count
        ("a3", "LY", _d(2012, 3, 1), renew - 4, Decimal("10.00"), True),
        ("b1", "SY", _d(2013, 3, 1), renew - 3, Decimal("20.00"), True),
        ("c1", "CUR", _d(2016, 3, 1), renew, Decimal("5.00"), True),        # gave this year
        ("c2", "CUR", _d(2015, 3, 1), renew - 1, Decimal("5.00"), True),
        ("d1", "LATE", _d(2014, 3, 1), renew - 2, Decimal("7.00"), True),
        ("d2", "LATE", _d(2018, 3, 1), renew + 2, Decimal("9.00"), True),  # after the renewal year
        ("e1", "DEAD", _d(2015, 3, 1), renew - 1, Decimal("1.00"), True),
        ("f1", None, _d(2015, 3, 1), renew - 1, Decimal("1.00"), True),
    ])
    people = spark.createDataFrame(
        [("LY", "Ann", "Lee", False, False), ("LY", "Ann", "Lee", False, False),
         ("SY", "Sam", None, False, False), ("CUR", "Cy", "Ro", False, False),
         ("LATE", "Lu", "Ta", False, False), ("DEAD", "Di", "Ed", True, False)],
        "constituent_id string, first_name string, last_name string, is_deceased boolean, "
        "is_disqualified boolean")
    assignment = spark.createDataFrame(
        [("LY", "Officer B", "Active"), ("LY", "Officer A", "Prospect"), ("LY", "Officer B", "Active"),
         ("LY", "Officer C", "Inactive"), ("LY", "Officer D", None), ("SY", None, "Active")],
        "constituent_id string, assigned_to string, status string")
    got = {r["constituent_id"]: r for r in activity.renewal_lists(people, gifts, assignment).collect()}
    assert sorted(got) == ["LATE", "LY", "SY"]
    assert (got["LY"]["renewal_group"], got["LY"]["last_year_giving"], got["LY"]["lifetime_giving"],
            got["LY"]["officers"], got["LY"]["full_name"]) == (
        "LYBUNT", Decimal("100.00"), Decimal("110.00"), ["Officer A", "Officer B"], "Ann Lee")
    assert (got["SY"]["renewal_group"], got["SY"]["last_year_giving"], got["SY"]["officers"],
            got["SY"]["full_name"]) == ("SYBUNT", None, [], None)
    assert (got["LATE"]["renewal_group"], got["LATE"]["last_gift_fy"], got["LATE"]["lifetime_giving"]) == (
        "SYBUNT", renew - 2, Decimal("7.00"))


def test_pipeline_aging_counts_undated_and_skips_future(spark):
    rows = [("O1", "Cultivation", _d(2016, 6, 30)),    # 0 days
            ("O1", "Cultivation", _d(2015, 6, 30)),    # 366 days
            ("O1", "Cultivation", _d(2013, 6, 30)),    # 1096 days
            ("O1", "Cultivation", None),
            ("O1", "Cultivation", _d(2017, 1, 1)),     # after the as-of date
            (None, None, _d(2016, 6, 29))]
    rows = [(*row, "Active") for row in rows]
    rows += [rows[0], ("O1", "Cultivation", _d(2012, 1, 1), "Closed")]  # an exact repeat and a closed assignment
    df = spark.createDataFrame(rows, "assigned_to string, stage string, assignment_date date, status string")
    got = {(r["assigned_to"], r["stage"]): r for r in activity.officer_pipeline_aging(df).collect()}
    o1 = got[("O1", "Cultivation")]
    assert (o1["assignments"], o1["undated"], o1["oldest_days"], o1["newest_days"]) == (4, 1, 1096, 0)
    assert (o1["under_1_year"], o1["one_to_2_years"], o1["over_2_years"]) == (1, 1, 1)
    assert o1["avg_days"] == Decimal("487.3")
    assert got[(None, None)]["assignments"] == 1
