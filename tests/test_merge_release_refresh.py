"""Combined people, the release for outside analysts and the refreshed model, against plain Python or a whole build."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prospectlens.operators.identity import person_id_map
from prospectlens.operators.spread import dealt, rows_of
from prospectlens.plans import merging, model, refresh, release
from prospectlens.sources import loaders


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """Tables with nulls, repeated rows and repeated keys."""
    return loaders.load_all(spark, f"{data_root}/odd") | {"household": loaders.load_related(spark, f"{data_root}/odd", "household")}


def sortable(value):
    return (value is not None, value)


def test_people_are_combined_column_by_column(spark, odd):
    constituent = odd["constituent"]
    ids = [x[0] for x in constituent.select("constituent_id").distinct().orderBy("constituent_id").collect()]
    root = {i: ids[n - n % 4] for n, i in enumerate(ids)}  # four ids each are taken for one person
    id_map = spark.createDataFrame(list(root.items()), "constituent_id string, surviving_id string")
    columns = [c for c in constituent.columns if c not in ("constituent_id", "full_name")]
    records = defaultdict(list)
    for x in constituent.collect():
        records[root[x["constituent_id"]]].append(x)
    expected = {}
    for person, rows in records.items():
        newest = {c: max(((sortable(x["updated_at"]), x[c]) for x in rows if x[c] is not None), default=(None, None))[1] for c in columns}
        expected[person] = (sorted({x["constituent_id"] for x in rows}), *newest.values())
    people = merging.combined_people(constituent.unionByName(constituent), id_map)
    assert {x["constituent_id"]: (x["merged_ids"], *[x[c] for c in columns]) for x in people.collect()} == expected
    assert len(columns) == 15 and people.count() == len(expected)

    moved = {}
    for table in ("gift", "engagement", "external_giving", "assignment", "household"):
        moved[table] = merging.with_surviving_ids(odd[table], id_map)
        place = odd[table].columns.index("constituent_id")
        follow = lambda x: tuple(root.get(v, v) if n == place else v for n, v in enumerate(x))
        assert moved[table].columns == odd[table].columns
        assert Counter(map(tuple, moved[table].collect())) == Counter(map(follow, odd[table].collect()))
    report = {x["surviving_id"]: x["gifts"] for x in merging.merge_report(people, {"gifts": moved["gift"]}).collect()}
    gifts = Counter(root.get(x[0], x[0]) for x in odd["gift"].select("constituent_id").collect())
    assert report == {i: gifts[i] for i in expected}


def test_people_without_twins_keep_their_rows(odd):
    empty = odd["constituent"].limit(0)
    assert merging.combined_people(empty, person_id_map(empty)).count() == 0
    assert merging.with_surviving_ids(odd["gift"], person_id_map(empty)).count() == odd["gift"].count()


def releasable(constituent, least):
    """Traits to show for each person id, by the same three steps over people."""
    records = defaultdict(list)
    for x in constituent.collect():
        records[x["constituent_id"]].append(x)
    left = {}
    for i, rows in records.items():
        last = max(sortable(x["updated_at"]) for x in rows)
        left[i] = tuple(max((x[t] for x in rows if sortable(x["updated_at"]) == last), key=sortable) for t in release.TRAITS)
    shown = {}
    for kept in (3, 2, 1):
        sizes = Counter(t[:kept] for t in left.values())
        passed = {i: t[:kept] + (None,) * (3 - kept) for i, t in left.items() if sizes[t[:kept]] >= least}
        shown |= passed
        left = {i: t for i, t in left.items() if i not in passed}
    return shown, left


@pytest.mark.parametrize("least", [2, 10])
def test_rare_people_are_blurred_or_withheld(spark, odd, sf_small, least):
    for constituent in (odd["constituent"], loaders.load_table(spark, sf_small, "constituent")):
        expected, withheld = releasable(constituent, least)
        people = release.released_people(constituent, "made-up secret for the test", least).collect()
        assert {x["constituent_id"]: tuple(x[t] for t in release.TRAITS) for x in people} == expected
        assert len(people) == len(expected) == len({x["person_key"] for x in people})
        assert expected and min(Counter(expected.values()).values()) >= least


def test_released_rows_name_nobody(odd):
    people = release.released_people(odd["constituent"], "made-up secret for the test", 4)
    keys = {x["constituent_id"]: x["person_key"] for x in people.collect()}
    originals = {x[0] for x in odd["constituent"].select("constituent_id").collect()}
    assert len(keys) < len(originals)
    stored = {t: release.released_rows(t, odd[t], people) for t in release.RELEASED}
    for table, rows in stored.items():
        assert not {"constituent_id", "gift_id", "notes", "staff_name", "fund_name"} & set(rows.columns)
        expected = Counter(keys[x[0]] for x in odd[table].select("constituent_id").collect() if x[0] in keys)
        found = rows.collect()
        assert Counter(x["person_key"] for x in found) == expected
        assert not originals & {v for x in found for v in x}
    other = release.released_people(odd["constituent"], "another made-up secret", 4)
    assert not set(keys.values()) & {x["person_key"] for x in other.collect()}
    report = release.release_report(people, {"gifts": stored["gift"]})
    assert report.agg(F.sum("gifts")).first()[0] == stored["gift"].count() and report.count() == len(keys)


def test_only_frequent_people_are_copied_to_many_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, "roll-up").otherwise(F.col("id").cast("string")).alias("constituent_id"), "id")
    touched = rows.where("id % 5 = 0").select("constituent_id").distinct()
    placed, copies = dealt(rows, touched, "constituent_id")
    assert placed.where("constituent_id = 'roll-up'").select("_part").distinct().count() == 32
    assert touched.count() + 31 <= copies.count() < 5 * touched.count()
    found = rows_of(rows, touched, "constituent_id")
    assert found.columns == rows.columns
    assert sorted(x["id"] for x in found.collect()) == [i for i in range(20_000) if i % 2 == 0 or i % 5 == 0]
    assert rows_of(rows.limit(0), touched, "constituent_id").count() == 0


class Stopped(Exception):
    pass


def test_refreshed_model_equals_a_whole_build_also_after_a_stop(spark, odd, scratch, monkeypatch):
    tables = {t: rows for t, rows in odd.items() if t != "household"}
    late = F.pmod(F.xxhash64("constituent_id", "created_at"), F.lit(9)) == 0
    delivery = {t: rows.where(late) for t, rows in tables.items()}
    refresh.apply_delivery(spark, scratch, {t: rows.where(~late) for t, rows in tables.items()}, "first")
    whole = model.unified_prospect_model(tables)
    ungraded = [c for c in whole.columns if c != "prospect_grade"]
    expected = Counter(map(tuple, whole.select(*ungraded).collect()))
    touched = {x[0] for rows in delivery.values() for x in rows.select("constituent_id").collect()}
    store = refresh.store_and_read

    def stop_before(part):
        def storing(rows, path):
            if path.endswith(part):
                raise Stopped
            return store(rows, path)
        return storing

    for part in ("/scored", "/model"):
        monkeypatch.setattr(refresh, "store_and_read", stop_before(part))
        with pytest.raises(Stopped):
            refresh.apply_delivery(spark, scratch, delivery, "second")
    monkeypatch.setattr(refresh, "store_and_read", store)
    for _ in range(2):
        stored = refresh.apply_delivery(spark, scratch, delivery, "second")
        assert Counter(map(tuple, stored.select(*ungraded).collect())) == expected
        assert Counter(x[0] for x in stored.select("prospect_grade").collect()) == Counter(x[0] for x in whole.select("prospect_grade").collect())
        assert all(x["touched"] == (x["constituent_id"] in touched) for x in stored.select("constituent_id", "touched").collect())
    # A corrected delivery without rows takes the place of the first: its people are scored again without them.
    stored = refresh.apply_delivery(spark, scratch, {t: rows.limit(0) for t, rows in delivery.items()}, "second")
    earlier = model.unified_prospect_model({t: rows.where(~late | late.isNull()) for t, rows in tables.items()})
    assert Counter(map(tuple, stored.select(*ungraded).collect())) == Counter(map(tuple, earlier.select(*ungraded).collect()))
