"""Earlier scores, against the standard scores of tables cut by hand."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from prospectlens.operators.scoring import combined_score, eligible_constituents, scored_people
from prospectlens.plans import hindsight
from prospectlens.sources import loaders


@pytest.fixture(scope="module")
def odd(spark, data_root):
    tables = loaders.load_all(spark, f"{data_root}/odd")
    return [tables[x] for x in ("constituent", "gift", "engagement", "external_giving")]


def test_backtest_counts_later_givers_per_score(odd):
    people, gift, engagement, external = odd
    sums = {(x[0], x[1] + x[2]) for x in combined_score(people, gift.where("fiscal_year <= 2016"), engagement.where("fiscal_year <= 2016"),
                                                        external.where("gift_year <= 2015")).collect()}
    given = defaultdict(list)
    for x in gift.where("is_hard_credit and fiscal_year = 2017").collect():
        given[x["constituent_id"]].append(x["gift_amount"] or 0)
    expected = set()
    for score in {x for _, x in sums}:
        members = [i for i, x in sums if x == score]
        donors = [i for i in members if i in given]
        rate = (Decimal(100 * len(donors)) / len(members)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        expected.add((score, len(members), len(donors), rate, sum((sum(given[i]) for i in donors), Decimal(0))))
    assert set(map(tuple, hindsight.score_backtest(*odd).collect())) == expected


def test_changes_compare_each_record_with_itself(odd):
    people, *facts = odd
    last_run = dt.datetime(2016, 7, 1)
    # A number for each person record tells repeated ones apart.
    people = people.coalesce(1).withColumn("class_year", F.monotonically_increasing_id().cast("int")).checkpoint()
    totals = ("class_year", "constituent_id", "total_affinity_score", "total_propensity_score")
    earlier = [x.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit(last_run))) for x in facts]
    old, new = ({x[0]: tuple(x)[1:] for x in scored_people(people, *tables).select(*totals).collect()} for tables in (earlier, facts))
    assert len(old) == eligible_constituents(people).count()
    expected = Counter((old[i][0], old[i][1], new[i][1], old[i][2], new[i][2], Decimal(sum(new[i][1:]) - sum(old[i][1:])) / 2) for i in old if old[i] != new[i])
    assert expected and Counter(map(tuple, hindsight.score_changes(people, *facts, last_run).collect())) == expected
