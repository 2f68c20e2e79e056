"""The store by year, the donor forecast and the data dictionary."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from prospectlens.plans import dictionary, likelihood
from prospectlens.sources import loaders, tables, years


def content(frame):
    return Counter(map(tuple, frame.collect()))


def test_years_sent_again_replace_only_themselves(spark, data_root, tmp_path):
    gift, store = loaders.load_table(spark, f"{data_root}/odd", "gift"), str(tmp_path / "gifts")
    old = gift.where("gift_id < 'G000000005'")
    years.replace_years(old, store)
    untouched = {x.name: x.stat().st_mtime_ns for x in (tmp_path / "gifts").iterdir() if "=2010" in x.name}
    sent = gift.where("fiscal_year in (2015, 2016) or fiscal_year is null")
    for _ in range(3):
        years.replace_years(sent, store)
        expected = content(old.where("fiscal_year not in (2015, 2016)")) + content(sent)
        stored = years.read_years(spark, store)
        assert content(stored) == expected and stored.schema == gift.schema
    assert untouched == {x.name: x.stat().st_mtime_ns for x in (tmp_path / "gifts").iterdir() if "=2010" in x.name}
    assert not [x for x in (tmp_path / "gifts").iterdir() if ".replaced" in x.name]


def test_a_stopped_refresh_is_completed_by_the_next(spark, tmp_path):
    rows = spark.range(40).select("id", (F.col("id") % 4 + 2000).cast("int").alias("fiscal_year"))
    store = tmp_path / "store"
    years.replace_years(rows, str(store))
    # As if stopped between the two renames of one year: its new content is ready, the old is put away.
    (store / "stored_year=2001").rename(store / ".stored_year=2001.ready-1")
    assert content(years.read_years(spark, str(store))) == content(rows)
    (store / "stored_year=2002").rename(store / ".stored_year=2002.ready-1")
    years.replace_years(rows.where("fiscal_year > 2001"), str(store))
    assert content(years.read_years(spark, str(store))) == content(rows)


def test_a_report_on_three_years_opens_their_files_only(spark, tmp_path):
    rows = spark.range(100).select("id", (F.col("id") % 10 + 2000).cast("int").alias("fiscal_year"))
    years.replace_years(rows, str(tmp_path / "store"))
    three = years.read_years(spark, str(tmp_path / "store"), 2003, 2005)
    assert sorted(x.fiscal_year for x in three.select("fiscal_year").distinct().collect()) == [2003, 2004, 2005]
    plan = three._jdf.queryExecution().executedPlan().toString()
    assert "stored_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rewrites_leave_at_most_two_copies(spark, tmp_path):
    # content of an earlier run, which is kept
    spark.range(3).write.parquet(str(tmp_path / "t"))
    for n in range(10):
        tables.replace_table(spark.range(n + 1), str(tmp_path / "t"))
    assert len([x for x in os.listdir(tmp_path) if not x.endswith(".crc")]) == 2
    assert tables.read_table(spark, str(tmp_path / "t")).count() == 10


def test_likelihood_ranks_givers_first_and_knows_nothing_later(spark, data_root):
    raw = loaders.load_all(spark, f"{data_root}/sf0.1")
    args = [raw[x] for x in ("constituent", "gift", "engagement", "external_giving")]
    found = {x.constituent_id: x for x in likelihood.donor_likelihood(*args).collect()}
    gave, not_gave = ([x.likelihood for x in found.values() if x.gave_next_year is wanted] for wanted in (True, False))
    assert len(gave) > 100 and all(0 <= x.likelihood <= 1 for x in found.values())
    below, equal = Counter(), Counter(not_gave)
    total = 0
    for value in sorted(set(gave) | set(not_gave)):
        below[value], total = total, total + equal[value]
    assert sum(below[x] + equal[x] / 2 for x in gave) / (len(gave) * len(not_gave)) > 0.8
    earlier = [args[0], args[1].where("fiscal_year < 2017"), args[2].where("fiscal_year < 2017").repartition(7), args[3].where("gift_year < 2016")]
    assert {x.constituent_id: x.likelihood for x in likelihood.donor_likelihood(*earlier).collect()} == {i: x.likelihood for i, x in found.items()}


def test_likelihood_of_few_people(spark, data_root):
    raw = loaders.load_all(spark, f"{data_root}/odd")
    args = [raw[x] for x in ("constituent", "gift", "engagement", "external_giving")]
    assert likelihood.donor_likelihood(args[0].limit(0), *args[1:]).count() == 0
    assert likelihood.donor_likelihood(args[0], *(x.limit(0) for x in args[1:])).where("likelihood is null").count() == 0


def test_dictionary_counts_every_column(spark, data_root):
    datasets = loaders.load_all(spark, f"{data_root}/odd")
    datasets["empty"] = datasets["gift"].limit(0)
    found = {(x.dataset, x.column_name): x[2:] for x in dictionary.data_dictionary(datasets).collect()}
    assert len(found) == sum(len(x.columns) for x in datasets.values())
    for name, frame in datasets.items():
        values = defaultdict(list)
        for row in frame.collect():
            for column, value in row.asDict().items():
                values[column].append(value)
        for position, (column, kind) in enumerate(frame.dtypes, 1):
            known = [x for x in values[column] if x is not None]
            assert found[name, column] == (position, kind, len(values[column]), len(values[column]) - len(known), len(set(known)))
