"""The per-person summaries and the giving trend against plain Python, on tables with nulls, repeated rows and repeated keys."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from prospectlens.plans import jobs
from prospectlens.plans.model import ENGAGEMENT, EXTERNAL, GIVING


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def grouped(spark, folder, table, key):
    """The table's rows by key, nulls of every column kept."""
    groups = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/{table}.parquet").collect():
        groups[row[key]].append(row)
    return groups


def known(rows, column):
    return [x[column] for x in rows if x[column] is not None]


def mean(values, places):
    return (sum(values) / Decimal(len(values))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if values else None


def by_id(frame):
    rows = [x.asDict() for x in frame.collect()]
    found = {x[frame.columns[0]]: x for x in rows}
    assert len(found) == len(rows)
    return found


def giving(rows):
    amounts, years = known(rows, "gift_amount"), set(known(rows, "fiscal_year"))
    campaign = len(years & set(range(2010, 2017)))
    levels = {x["gift_level"] for x in rows}
    return {"total_gift_count": len(set(known(rows, "gift_id"))), "giving_years": len(years), "lifetime_giving": sum(amounts) if amounts else None,
            "largest_gift": max(amounts, default=None), "avg_gift": mean(amounts, 6), "first_giving_fy": min(years, default=None),
            "most_recent_fy": max(years, default=None), "has_major_gift": int("Major" in levels), "has_leadership_gift": int("Leadership" in levels),
            "has_annual_gift": int("Annual" in levels), "recent_giver_flag": int(bool(years & {2015, 2016})), "campaign_giving_years": campaign,
            "consistency_score": 2 if campaign >= 5 else 1 if campaign >= 3 else 0}


def contacts(rows):
    visits = [x for x in rows if x["engagement_type"] == "Personal Visit"]
    years = set(known(rows, "fiscal_year"))
    return {"total_engagements": len(set(known(rows, "engagement_id"))), "total_visits": len(set(known(visits, "engagement_id"))),
            "recent_visit_flag": int(any(x in (2014, 2015, 2016) for x in known(visits, "fiscal_year"))),
            "most_recent_engagement_fy": max(years, default=None), "engagement_years": len(years)}


def outside(rows):
    gifts, places, years, amounts = (known(rows, x) for x in ("ext_gift_id", "organization_name", "gift_year", "high_gift_amount"))
    gifts, places = len(set(gifts)), len(set(places))
    return {"total_ext_gifts": gifts, "total_orgs_supported": places, "most_recent_ext_gift_year": max(years, default=None),
            "total_ext_giving_high": sum(amounts) if amounts else None, "largest_ext_gift": max(amounts, default=None),
            "higher_ed_gift_count": len(set(known([x for x in rows if x["org_category"] == "Higher Ed"], "ext_gift_id"))),
            "has_nonprofit_affiliation": int(any(known(rows, "is_nonprofit"))), "broad_giving_flag": int(places >= 5),
            "high_frequency_flag": int(gifts >= 10), "recent_ext_giver_flag": int(any(x >= 2011 for x in years))}


SUMMARIES = {"gift": (giving, jobs.giving_summary_job, jobs.giving_summary_stream_job),
             "engagement": (contacts, jobs.engagement_summary_job, jobs.engagement_summary_stream_job),
             "external_giving": (outside, jobs.external_giving_summary_job, jobs.external_summary_stream_job)}


def expected(spark, folder, table):
    people = grouped(spark, folder, table, "constituent_id")
    if table == "gift":
        people = {i: [x for x in rows if x["is_hard_credit"]] for i, rows in people.items()}
    return {i: {"constituent_id": i} | SUMMARIES[table][0](rows) for i, rows in people.items() if rows}


@pytest.mark.parametrize("table", SUMMARIES)
def test_summaries_in_batch_and_as_streams(spark, odd_dir, tmp_path, table):
    _, job, stream = SUMMARIES[table]
    wanted = expected(spark, odd_dir, table)
    assert by_id(job(spark, odd_dir)) == wanted
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path))
    try:
        assert by_id(stream(spark, odd_dir)) == wanted
    finally:
        spark.conf.unset(jobs.OUTPUT_SETTING)


def test_giving_consistency(spark, odd_dir):
    columns = ("constituent_id", "campaign_giving_years", "consistency_score")
    assert by_id(jobs.giving_consistency_job(spark, odd_dir)) == {i: {c: x[c] for c in columns} for i, x in expected(spark, odd_dir, "gift").items()}


def test_giving_trend_in_batch_and_as_a_stream(spark, odd_dir, tmp_path):
    wanted = {}
    for year, rows in grouped(spark, odd_dir, "gift", "fiscal_year").items():
        rows = [x for x in rows if x["is_hard_credit"]]
        if rows and year is not None and 2008 <= year <= 2017:
            amounts = known(rows, "gift_amount")
            of_level = lambda level: sum(known([x for x in rows if x["gift_level"] == level], "gift_amount"), Decimal(0))
            wanted[year] = {"fiscal_year": year, "unique_donors": len(set(known(rows, "constituent_id"))), "total_gifts": len(set(known(rows, "gift_id"))),
                            "total_giving": sum(amounts), "avg_gift": mean(amounts, 2), "largest_gift": max(amounts),
                            "major_gift_total": of_level("Major"), "leadership_gift_total": of_level("Leadership")}
    assert by_id(jobs.giving_trend_job(spark, odd_dir)) == wanted
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path))
    try:
        assert by_id(jobs.giving_trend_stream_job(spark, odd_dir)) == wanted
    finally:
        spark.conf.unset(jobs.OUTPUT_SETTING)


def test_unified_rows_carry_the_summaries(spark, odd_dir):
    """Every row of a person has the person's measures, with zeros where there is no summary."""
    measures = {"gift": GIVING, "engagement": ENGAGEMENT, "external_giving": EXTERNAL}
    people = {table: expected(spark, odd_dir, table) for table in measures}
    rows = jobs.unified_prospect_model_job(spark, odd_dir).select("constituent_id", *[name for pairs in measures.values() for name, _ in pairs]).distinct().collect()
    eligible = spark.read.parquet(f"{odd_dir}/constituent.parquet").where(~F.col("is_deceased") & ~F.col("is_disqualified"))
    assert len(rows) == eligible.select("constituent_id").distinct().count()
    for row in rows:
        for table, pairs in measures.items():
            summary = people[table].get(row["constituent_id"], {})
            assert all(row[name] == (summary.get(source) or 0) for name, source in pairs)
