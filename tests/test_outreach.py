"""Proposals, introductions, briefings and alerts for gift officers, against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prospectlens.operators.scoring import combined_score
from prospectlens.plans import briefings, introductions, proposals
from prospectlens.sources import loaders
from prospectlens.streaming.alerts import run_alert_stream

SCORED = ("constituent", "gift", "engagement", "external_giving")


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """Tables with nulls, repeated rows and repeated keys."""
    return loaders.load_all(spark, f"{data_root}/odd")


def best_scores(tables):
    best = {}
    for x in combined_score(*[tables[t] for t in SCORED]).collect():
        best[x["constituent_id"]] = max(x["combined_score"], best.get(x["constituent_id"], Decimal(-9)))
    return best


def eligible(tables):
    return [x for x in tables["constituent"].collect() if x["is_deceased"] is False and x["is_disqualified"] is False]


def test_free_prospects_are_dealt_evenly_at_every_score(odd):
    taken = {x["constituent_id"] for x in odd["assignment"].collect() if x["status"] not in (None, "Prospect")}
    officers = {x["assigned_to"] for x in odd["assignment"].collect() if x["status"] == "Active"} - {None}
    rows = proposals.assignment_proposal(odd | {t: odd[t].unionByName(odd[t]) for t in ("assignment", "constituent")}).collect()
    assert {x[0]: x[1] for x in rows} == {i: s for i, s in best_scores(odd).items() if i not in taken}
    assert len({x[0] for x in rows}) == len(rows) and {x[2] for x in rows} <= officers
    for score in {x[1] for x in rows} | {None}:
        dealt = Counter(x[2] for x in rows if score in (None, x[1]))
        sizes = [dealt[o] for o in officers]
        assert max(sizes) - min(sizes) <= 1


def test_without_officers_nobody_is_proposed(odd):
    rows = proposals.assignment_proposal(odd | {"assignment": odd["assignment"].limit(0)}).collect()
    assert len(rows) == len(best_scores(odd)) and {x[2] for x in rows} == {None}
    assert proposals.assignment_proposal(odd | {"constituent": odd["constituent"].limit(0)}).count() == 0


def every_introduction(people, engagement, external):
    """The three closest openers of each prospect, by comparing every prospect with every opener."""
    fit = [x for x in people if x["is_deceased"] is False and x["is_disqualified"] is False]
    did = lambda *kinds: {x["constituent_id"] for x in engagement if x["engagement_type"] in kinds}
    prospects = {x["constituent_id"] for x in fit if (x["research_rating_amt"] or 0) >= 500000} - did("Personal Visit")
    openers = {x["constituent_id"] for x in fit} & did("Board", "Volunteer")
    supports, supporters = defaultdict(set), Counter()
    for person, name in {(x["constituent_id"], (x["organization_name"] or "").strip(" ").lower()) for x in external}:
        if name:
            supports[person].add(name)
            supporters[name] += 1
    found = set()
    for p in prospects:
        links = []
        for o in openers - {p}:
            shared = supports[p] & supports[o]
            if shared:
                count, name = min((supporters[g], g) for g in shared)
                links.append((count, o, name))
        found |= {(p, o, name, count) for count, o, name in sorted(links)[:3]}
    return found


def test_door_openers_are_the_closest(spark, odd, sf_small):
    tables = loaders.load_all(spark, sf_small)
    made = [(f"P{i:03}", name) for i in range(120) for name in ("Big Club ", f"club {i // 7}", None, " ", f"Guild {i % 11}")]  # invented supporters
    external = spark.createDataFrame(made + made[:50], "constituent_id string, organization_name string")
    people = spark.createDataFrame([(f"P{i:03}", False, i == 5, Decimal(600000 if i % 3 else 10), "A", "B") for i in range(120)],
                                   "constituent_id string, is_deceased boolean, is_disqualified boolean, research_rating_amt decimal(15,2), first_name string, last_name string")
    contacts = spark.createDataFrame([(f"P{i:03}", ("Board", "Volunteer", "Personal Visit", "board")[i // 2 % 4]) for i in range(0, 120, 2)] + [("P001", "Board")],
                                     "constituent_id string, engagement_type string")
    for case in ((people, contacts, external), *[tuple(t[x] for x in ("constituent", "engagement", "external_giving")) for t in (odd, tables)]):
        rows = [tuple(x) for x in introductions.door_openers(*case).collect()]
        expected = every_introduction(*[x.collect() for x in case])
        assert expected and set(rows) == expected and len(rows) == len(expected)


def latest(rows, fields, most=5):
    """Different entries sorted descending from left to right, missing values last."""
    entries = {tuple(x[f] for f in fields) for x in rows}
    for place in reversed(range(len(fields))):
        known = sorted((e for e in entries if e[place] is not None), key=lambda e: e[place], reverse=True)
        entries = known + [e for e in entries if e[place] is None]
    return list(entries)[:most]


def test_briefings_tell_the_latest_and_are_stored_by_officer(spark, odd, scratch):
    made = spark.createDataFrame([("A1", "C000000001", "007", "Active"), ("A2", "C000000002", "", "Active")],  # officer names that look like numbers or nothing
                                 "assignment_id string, constituent_id string, assigned_to string, status string")
    tables = odd | {"assignment": odd["assignment"].unionByName(made, allowMissingColumns=True)}
    people, scores = defaultdict(list), best_scores(odd)
    for x in eligible(odd):
        people[x["constituent_id"]].append((x["updated_at"] is not None, x["updated_at"], x["full_name"] is not None, x["full_name"]))
    by_person = {t: defaultdict(list) for t in ("gift", "engagement")}
    for t, rows in by_person.items():
        for x in tables[t].collect():
            if t == "engagement" or x["is_hard_credit"]:
                rows[x["constituent_id"]].append(x)
    expected = {}
    for x in tables["assignment"].collect():
        i = x["constituent_id"]
        if x["status"] == "Active" and x["assigned_to"] is not None and i in people:
            given = by_person["gift"][i]
            expected[x["assigned_to"], i] = (max(people[i])[3], scores[i], sum((g["gift_amount"] or 0 for g in given), Decimal(0)),
                                             latest(given, briefings.GIFT_FIELDS), latest(by_person["engagement"][i], briefings.CONTACT_FIELDS))
    frame = briefings.visit_briefings(tables)
    stored = briefings.store_briefings(frame, f"{scratch}/briefings")
    rows = {(x[0], x[1]): (x[2], x[3], x[4], [tuple(g) for g in x[5]], [tuple(c) for c in x[6]]) for x in stored.collect()}
    assert rows == expected and stored.count() == len(expected)
    for officer in ("007", "", max(o for o, _ in expected)):
        own = briefings.read_briefings(spark, f"{scratch}/briefings", frame, officer)
        assert {x[1] for x in own.collect()} == {i for o, i in expected if o == officer}
        assert re.search(r"PartitionFilters: \[[^\]]*officer_folder", own._jdf.queryExecution().toString())
    nobody = briefings.visit_briefings(odd | {"assignment": odd["assignment"].limit(0)})
    assert briefings.store_briefings(nobody, f"{scratch}/nobody").count() == 0


def test_alerts_are_stored_once_across_files_and_restarts(spark, odd, scratch):
    gifts = odd["gift"].withColumn("gift_level", F.when(F.col("gift_level") == "Annual", "Major").otherwise(F.col("gift_level")))
    officers = defaultdict(set)
    for x in odd["assignment"].collect():
        if x["status"] == "Active" and x["assigned_to"] is not None:
            officers[x["constituent_id"]].add(x["assigned_to"])
    expected = {(o, x["constituent_id"], x["gift_id"], x["gift_amount"]) for x in gifts.collect()
                if x["is_hard_credit"] and x["gift_level"] == "Major" for o in officers[x["constituent_id"]]}
    run = lambda: run_alert_stream(spark, f"{scratch}/landing", odd["assignment"], f"{scratch}/alerts", f"{scratch}/progress", 1)
    gifts.limit(0).write.parquet(f"{scratch}/landing/gift-0.parquet")
    assert run().count() == 0
    half = F.pmod(F.xxhash64("gift_id"), F.lit(2)) == 0
    for number, part in enumerate((gifts.where(half), gifts, gifts.where(~half)), 1):
        part.coalesce(2).write.parquet(f"{scratch}/landing/gift-{number}.parquet")
        rows = [tuple(x) for x in run().collect()]
    assert expected and set(rows) == expected and len(rows) == len(expected)
