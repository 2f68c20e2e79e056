"""Person ids, officers, households, pledges and cleaning, against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prospectlens.operators import components, identity
from prospectlens.plans import households, jobs, officers, pledges
from prospectlens.schemas import DECLARED_VALUES
from prospectlens.sources import loaders, standardize


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """Tables with nulls, repeated rows and repeated keys."""
    tables = loaders.load_all(spark, f"{data_root}/odd")
    return tables | {name: loaders.load_related(spark, f"{data_root}/odd", name) for name in ("household", "pledge_entry")}


def rows_of(frame):
    return [tuple(x) for x in frame.collect()]


def same_people(people, shared=("primary_email", "class_year", "city")):
    """The smallest id of each person, by comparing values id by id until nothing changes."""
    norm = lambda x: str(x).strip(" ").lower() or None if x is not None else None
    root = {x["constituent_id"]: x["constituent_id"] for x in people}
    holders = defaultdict(set)
    for x in people:
        if norm(x["first_name"]) and norm(x["last_name"]):
            for column in shared:
                if norm(x[column]):
                    holders[norm(x["first_name"]), norm(x["last_name"]), column, norm(x[column])].add(x["constituent_id"])
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            least = min(root[i] for i in ids)
            for i in ids:
                changed, root[i] = changed or root[i] != least, least
    return root


def test_person_ids_map_to_the_smallest_of_their_person(spark, odd):
    fields = "constituent_id string, first_name string, last_name string, primary_email string, class_year int, city string"
    made = [(f"X{999 - i}", "Ann ", "LEE", f"a{i // 2}@x.org", None if i % 2 else i, f" Town{(i + 1) // 2}") for i in range(200)]  # a chain of 200 ids
    made += [(f"Y{i:03}", "Jo", "Day", None, 1990, "") for i in range(300)]  # one value that all share
    made += [("Z1", "Él", "Day", "q@x.org", None, " "), ("Z2", "El", "Day", "q@x.org", None, " "), ("Z3", None, "Day", "q@x.org", 1990, "A"), ("Z3", None, "Day", "q@x.org", 1990, "A"),
             ("Z4", " ", "Day", "q@x.org", 1990, "A"), ("Z5", "É'L", "Day", None, None, None)]
    for people in (spark.createDataFrame(made, fields), odd["constituent"]):
        found = identity.person_id_map(people)
        mapped = dict(rows_of(found))
        assert mapped == same_people(people.collect()) and len(mapped) == found.count()
        assert all(mapped[x] == x for x in mapped.values())
    assert identity.person_id_map(odd["constituent"].limit(0)).count() == 0


def test_groups_around_a_much_linked_id(spark):
    links = spark.createDataFrame([(0, i) for i in range(1, 3000)] + [(i, i) for i in range(5)] + [(5000, 5001), (5001, 5000)], "a long, b long")
    assert dict(rows_of(components.linked_groups(links))) == {i: 0 for i in range(1, 3000)} | {5001: 5000}


def credited(assignment, gift):
    results = {x["assigned_to"]: [set(), set(), Decimal(0)] for x in assignment if x["assigned_to"] is not None}
    starts = defaultdict(set)
    for x in assignment:
        if x["assigned_to"] is not None and x["assignment_date"] is not None:
            starts[x["constituent_id"]].add((x["assignment_date"], x["assigned_to"]))
    for x in gift:
        before = [s for s in starts[x["constituent_id"]] if x["gift_date"] is not None and s[0] <= x["gift_date"]] if x["is_hard_credit"] else []
        for day, officer in before:
            if day == max(before)[0]:
                results[officer][0].add(x["constituent_id"])
                results[officer][1].add(x["gift_id"])
                results[officer][2] += x["gift_amount"] or 0
    return {(officer, len(donors), len(gifts), total) for officer, (donors, gifts, total) in results.items()}


def test_gifts_are_credited_to_the_latest_officers(spark, odd):
    day = lambda n: dt.date(2015, 1, 1) + dt.timedelta(n)
    starts = spark.createDataFrame([("C1", "A", day(5)), ("C1", "A", day(5)), ("C1", "B", day(5)), ("C1", "C", day(50)), ("C1", None, day(60)), ("C1", "D", None), ("C2", "E", day(0))],
                                   "constituent_id string, assigned_to string, assignment_date date")
    given = [(f"G{n % 400}", "C1", day(n % 100), Decimal(n % 9) if n % 5 else None, n % 7 > 0) for n in range(2000)] + [("G1", "C1", None, Decimal(1), True)]
    given = spark.createDataFrame(given, "gift_id string, constituent_id string, gift_date date, gift_amount decimal(15,2), is_hard_credit boolean")
    for assignment, gift in ((starts, given), (odd["assignment"], odd["gift"])):
        assert set(rows_of(officers.officer_results(assignment, gift))) == credited(assignment.collect(), gift.collect())


def test_households_count_shared_gifts_once(spark, odd, data_root):
    scores = defaultdict(lambda: [(None,) * 3])
    for person, *values in rows_of(jobs.combined_score_job(spark, f"{data_root}/odd")):
        scores[person] = [*scores[person], values]
    gifts = defaultdict(list)
    for x in odd["gift"].where("is_hard_credit").collect():
        gifts[x["constituent_id"]].append(x)
    people = defaultdict(set)
    for x in odd["household"].collect():
        people[x["household_id"]].add(x["constituent_id"])
    best = lambda values: max((x for x in values if x is not None), default=None)
    expected = set()
    for household, members in people.items():
        given = [x for person in members for x in gifts[person]]
        expected.add((household, len(members), sum(person in scores and len(scores[person]) > 1 for person in members), sum((x["gift_amount"] or 0 for x in given), Decimal(0)),
                      len({x["gift_id"] for x in given}), best(x["fiscal_year"] for x in given), *(best(row[i] for person in members for row in scores[person]) for i in range(3))))
    found = households.household_rollup(odd["household"], *(odd[x] for x in ("constituent", "gift", "engagement", "external_giving")))
    assert set(rows_of(found)) == expected and found.count() == len(expected)


def test_pledge_balances_reconcile_entries(odd):
    entries, promised = defaultdict(list), defaultdict(list)
    for x in odd["pledge_entry"].collect():
        entries[x["pledge_id"]].append(((x["entry_type"] or "").strip(" ").lower(), x["amount"] or Decimal(0), x["entry_date"]))
    for x in odd["gift"].where("is_hard_credit and gift_type = 'Pledge'").collect():
        promised[x["gift_id"]].append(x)
    expected = {}
    for pledge, rows in promised.items():
        amount = max((x["gift_amount"] for x in rows if x["gift_amount"] is not None), default=None)
        paid, lost = (sum((a for kind, a, _ in entries[pledge] if kind == name), Decimal(0)) for name in ("payment", "write-off"))
        last = max((day for kind, _, day in entries[pledge] if kind == "payment" and day), default=None)
        expected[pledge] = (sorted({x["constituent_id"] for x in rows}), amount, paid, lost, None if amount is None else amount - paid - lost, last)
    found = rows_of(pledges.pledge_balances(odd["gift"], odd["pledge_entry"]))
    assert {x[0]: x[1:] for x in found} == expected and len(found) == len(expected)


def test_cleaning_is_reported_and_settles(spark, odd):
    report = {x[:2]: x[2:] for x in rows_of(standardize.correction_report({t: odd[t] for t in DECLARED_VALUES}))}
    assert sum(changed for changed, _ in report.values()) > 0
    for table, columns in DECLARED_VALUES.items():
        cleaned = standardize.standardize(table, odd[table])
        assert cleaned.schema == odd[table].schema and cleaned.count() == odd[table].count()
        again = {x[1]: x[2:] for x in rows_of(standardize.correction_report({table: cleaned}))}
        assert all(again[name] == (0, report[table, name][1]) for name in again)
        for name, declared in columns.items():
            known = {x.lower(): x for x in declared}
            values = [x[0] for x in odd[table].select(name).collect()]
            fixed = [known.get((x or "").strip(" ").lower(), x) for x in values]
            assert report[table, name] == (sum(x != y for x, y in zip(values, fixed)), sum(x is not None and x not in declared for x in fixed))


def test_standard_jobs_store_clean_tables(spark, data_root, tmp_path):
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path))
    try:
        jobs.standardize_values_job(spark, f"{data_root}/odd").collect()
    finally:
        spark.conf.unset(jobs.OUTPUT_SETTING)
    stored = spark.read.parquet(str(tmp_path / "standardized/gift"))
    assert stored.where(F.lower("gift_type").isin("pledge") & (F.col("gift_type") != "Pledge")).count() == 0
