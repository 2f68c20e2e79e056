import datetime as dt
import os

from pyspark.sql import functions as F

from prospectlens.operators import summaries
from prospectlens.plans import jobs
from prospectlens.sources import loaders, quality, tables, upsert


def test_a_plain_read_sees_one_copy_after_rewrites_and_an_interrupted_write(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    tables.replace_table(df.limit(4), path)
    tables.replace_table(df, path)
    # a write that stopped part way leaves only hidden files
    df.limit(3).write.parquet(str(tmp_path / ".t.writing-1"))
    stored = spark.read.parquet(path)
    assert stored.columns == ["id", "x"] and sorted(r.id for r in stored.collect()) == list(range(10))


def test_the_next_read_finishes_an_interrupted_swap(spark, tmp_path):
    path = tmp_path / "t"
    tables.replace_table(spark.range(10), str(path))
    path.rename(tmp_path / ".t.ready-1")
    assert tables.read_table(spark, str(path)).count() == 10


def test_latest_records_and_upsert(spark, data_root, tmp_path):
    people = loaders.load_table(spark, f"{data_root}/odd", "constituent").drop("full_name")
    latest = quality.latest_constituent_records(people)
    assert latest.count() == people.select("constituent_id").distinct().count()
    expected = {r[0]: r[1] for r in people.groupBy("constituent_id").agg(F.max("updated_at")).collect()}
    early = F.col("updated_at").isNull() | (F.col("updated_at") < F.lit(dt.datetime(2016, 1, 1)))
    store = str(tmp_path / "people")
    upsert.merge_constituents(spark, store, people.where(early))
    upsert.merge_constituents(spark, store, people.where(~early))
    merged = upsert.merge_constituents(spark, store, people.where(~early))
    got = {r[0]: r[1] for r in merged.select("constituent_id", "updated_at").collect()}
    assert got == expected


def test_giving_summary_upsert_rewrites_only_touched(spark, data_root, tmp_path):
    gift = loaders.load_table(spark, f"{data_root}/odd", "gift")
    early = F.col("created_at").isNull() | (F.col("created_at") < F.lit(dt.datetime(2015, 1, 1)))
    store = str(tmp_path / "store")
    first = upsert.merge_gift_batch(spark, store, gift.where(early), "first")
    before = {r[0]: tuple(r) for r in first.collect()}
    upsert.merge_gift_batch(spark, store, gift.where(~early), "second")
    again = upsert.merge_gift_batch(spark, store, gift.where(~early), "second")
    want = {r[0]: tuple(r) for r in summaries.giving_summary(gift).collect()}
    got = {r[0]: tuple(r) for r in again.collect()}
    assert got == want
    touched = {r[0] for r in gift.where(~early).select("constituent_id").distinct().collect()}
    for pid, row in before.items():
        if pid not in touched:
            assert got[pid] == row


def test_a_corrected_batch_refreshes_people_it_no_longer_holds(spark, tmp_path):
    store = str(tmp_path / "store")
    # gifts made up for the test
    gifts = loaders.apply_defaults(
        spark.createDataFrame([("G1", "C1", 2015, 10), ("G2", "C2", 2015, 20), ("G3", "C2", 2016, 30)],
                              "gift_id string, constituent_id string, fiscal_year int, gift_amount int")
        .withColumn("gift_amount", F.col("gift_amount").cast("decimal(15,2)")), "gift")
    upsert.merge_gift_batch(spark, store, gifts.where("gift_id = 'G3'"), "first")
    upsert.merge_gift_batch(spark, store, gifts.where("gift_id <> 'G3'"), "second")
    merged = upsert.merge_gift_batch(spark, store, gifts.where("gift_id = 'G1'"), "second")
    assert {r.constituent_id: int(r.lifetime_giving) for r in merged.collect()} == {"C1": 10, "C2": 30}


def test_quarantine_stores_both_halves(spark, data_root, tmp_path):
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path))
    try:
        counts = {r.table_name: r for r in jobs.quarantine_invalid_rows_job(spark, f"{data_root}/odd").collect()}
    finally:
        spark.conf.unset(jobs.OUTPUT_SETTING)
    for table, row in counts.items():
        raw = loaders.load_table(spark, f"{data_root}/odd", table)
        valid = spark.read.parquet(str(tmp_path / "quality/valid" / table))
        assert valid.columns == raw.columns and valid.count() == row.valid_rows
        assert raw.count() == row.valid_rows + row.invalid_rows


def test_check_constraints_on_damaged_rows(spark):
    # rows made up for the test: a missing id, an over-long state and a repeated person
    people = spark.createDataFrame(
        [("C1", "A", "B", "MA"), (None, "A", "B", "MA"), ("C1", "A", "B", "Mass"), ("C2", "x" * 51, "B", None)],
        "constituent_id string, first_name string, last_name string, state string")
    people = loaders.apply_defaults(people, "constituent")
    empty = {t: loaders.apply_defaults(spark.createDataFrame([], "constituent_id string"), t)
             for t in ("gift", "engagement", "external_giving", "assignment")}
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.check_constraints({"constituent": people, **empty}).collect()}
    assert report[("constituent", "constituent_id", "not_null")] == 1
    assert report[("constituent", "state", "max_length")] == 1
    assert report[("constituent", "first_name", "max_length")] == 1
    assert report[("constituent", "full_name", "max_length")] == 0
    assert report[("constituent", "constituent_id", "unique")] == 2
    assert report[("gift", "gift_id", "not_null")] == 0
    valid, invalid = quality.split_invalid("constituent", people)
    assert valid.count() == 1 and invalid.count() == 3
    assert sorted(r.broken_rule for r in invalid.collect()) == [
        "constituent_id:not_null", "first_name:max_length", "state:max_length"]


def test_apply_defaults_only_fills_omitted_columns(spark):
    df = spark.createDataFrame([("C1", None)], "constituent_id string, is_deceased boolean")
    row = loaders.apply_defaults(df, "constituent", now="2017-07-01 00:00:00").collect()[0]
    assert row.is_deceased is None
    assert row.is_disqualified is False and row.nu_affiliation_flag is False
    assert row.created_at == dt.datetime(2017, 7, 1) == row.updated_at
    gift = loaders.apply_defaults(spark.createDataFrame([("G1", "C1")], "gift_id string, constituent_id string"),
                                  "gift").collect()[0]
    assert gift.is_hard_credit is True


def test_repeated_keys_report_counts_copies(spark):
    # rows made up for the test: one pure repeat, one conflicting record with a NULL
    df = spark.createDataFrame([("A1", "C1", "x"), ("A1", "C1", "x"), ("A2", "C2", None), ("A2", "C2", None),
                                ("A2", "C3", None), ("A3", "C3", "y")],
                               "assignment_id string, constituent_id string, status string")
    df = loaders.apply_defaults(df, "assignment", now="2017-07-01 00:00:00")
    got = {r.id_value: (r.copies, r.distinct_rows)
           for r in quality.repeated_keys_report({"assignment": df}).collect()}
    assert got == {"A1": (2, 1), "A2": (3, 2)}
    assert os.environ["TEST_DATA_DIR"]
