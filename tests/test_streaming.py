"""Streams over files that arrive in batches, with a stop and restart in between."""

import collections
import decimal

import pyarrow.parquet as pq
import pytest

from prospectlens.operators import summaries
from prospectlens.plans import activity, jobs
from prospectlens.sources import loaders
from prospectlens.streaming.loads import run_load_stream
from prospectlens.streaming.summaries import run_summary_stream


def _norm(rows):
    return collections.Counter(tuple(str(v) if isinstance(v, decimal.Decimal) else v for v in r) for r in rows)


def _land(source_dir, table, landing, parts):
    """Copy a table into `landing` as several files, returned in arrival order."""
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    n = data.num_rows
    step = (n + parts - 1) // parts
    files = []
    for i in range(parts):
        path = f"{landing}/{table}-{i:03d}.parquet"
        files.append((path, data.slice(i * step, step)))
    return files


@pytest.mark.parametrize("summary,table,batch", [
    ("giving_summary", "gift", lambda spark, d: summaries.giving_summary(loaders.load_table(spark, d, "gift"))),
    ("engagement_summary", "engagement",
     lambda spark, d: summaries.engagement_summary(loaders.load_table(spark, d, "engagement"))),
    ("external_giving_summary", "external_giving",
     lambda spark, d: summaries.external_giving_summary(loaders.load_table(spark, d, "external_giving"))),
    ("giving_trend", "gift", lambda spark, d: activity.giving_trend(loaders.load_table(spark, d, "gift"))),
])
def test_summary_stream_survives_restart(spark, data_root, tmp_path, summary, table, batch):
    source = f"{data_root}/odd"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(source, table, landing, 4)
    # the repeated rows of the last file arrive again later, as a separate file
    target, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    for path, part in files[:2]:
        pq.write_table(part, path)
    run_summary_stream(spark, str(landing), summary, target, checkpoint)
    for path, part in files[2:]:
        pq.write_table(part, path)
    result = run_summary_stream(spark, str(landing), summary, target, checkpoint)
    assert _norm(result.collect()) == _norm(batch(spark, source).collect())


def test_load_stream_keeps_every_row_once(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(source, "gift", landing, 3)
    target, checkpoint = str(tmp_path / "gift"), str(tmp_path / "checkpoint")
    pq.write_table(files[0][1], files[0][0])
    run_load_stream(spark, str(landing), "gift", target, checkpoint)
    # a restart with nothing new adds nothing
    run_load_stream(spark, str(landing), "gift", target, checkpoint)
    for path, part in files[1:]:
        pq.write_table(part, path)
    stored = run_load_stream(spark, str(landing), "gift", target, checkpoint)
    assert _norm(stored.collect()) == _norm(loaders.load_table(spark, source, "gift").collect())


def test_stream_reads_folders_and_fills_omitted_columns(spark, data_root, tmp_path):
    landing = tmp_path / "landing"
    extract = spark.read.parquet(f"{data_root}/odd/gift.parquet").drop("is_hard_credit")
    extract.repartition(3).write.parquet(str(landing / "gift.parquet"))
    result = run_summary_stream(spark, str(landing), "giving_summary", str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    batch = summaries.giving_summary(loaders.load_table(spark, str(landing), "gift"))
    assert result.count() > 0 and _norm(result.collect()) == _norm(batch.collect())


def test_load_keeps_a_column_that_one_file_of_a_folder_lacks(spark, data_root, tmp_path):
    people = spark.read.parquet(f"{data_root}/odd/constituent.parquet")
    people.limit(50).drop("is_deceased").write.parquet(str(tmp_path / "constituent.parquet"))
    people.where("is_deceased").write.mode("append").parquet(str(tmp_path / "constituent.parquet"))
    loaded = loaders.load_table(spark, str(tmp_path), "constituent")
    assert loaded.where("is_deceased").count() == people.where("is_deceased").count() > 0


def test_a_rerun_stream_job_resumes_where_it_stopped(spark, data_root, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    first, second = _land(f"{data_root}/odd", "gift", landing, 2)
    spark.conf.set(jobs.OUTPUT_SETTING, str(tmp_path / "out"))
    try:
        pq.write_table(first[1], first[0])
        jobs.giving_summary_stream_job(spark, str(landing))
        pq.write_table(second[1], second[0])
        resumed = jobs.giving_summary_stream_job(spark, str(landing)).collect()
        again = jobs.giving_summary_stream_job(spark, str(landing)).collect()
    finally:
        spark.conf.unset(jobs.OUTPUT_SETTING)
    batch = summaries.giving_summary(loaders.load_table(spark, f"{data_root}/odd", "gift")).collect()
    assert _norm(resumed) == _norm(again) == _norm(batch)
    assert len(list((tmp_path / "out" / "streams").iterdir())) == 1
