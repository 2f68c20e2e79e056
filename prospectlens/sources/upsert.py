"""Incremental refresh of stored tables.

Without a transactional table format, a merge is expressed as: compute the
new rows for the keys a batch touches, keep the stored rows of every other
key, and publish the result with `replace_table`.  Only
touched keys are recomputed; merging the same batch again yields the same
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.summaries import KEY, giving_summary
from .quality import latest_per_key
from .tables import list_subtables, read_table, replace_table, store_and_read, table_exists


def upsert_latest(stored: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge re-sent records: new keys are inserted, a stored key is replaced
    only by a batch row with a strictly later `order_col`.

    Stored rows win ties, so re-merging the same batch changes nothing.
    """
    tagged = (stored.withColumn("_prio", F.lit(1))
              .unionByName(batch.select(*stored.columns).withColumn("_prio", F.lit(0))))
    merged = latest_per_key(tagged, key, order_col, priority=F.col("_prio"))
    return merged.drop("_prio")


def merge_constituents(spark: SparkSession, store_path: str, batch: DataFrame,
                       order_col: str = "updated_at") -> DataFrame:
    """Merge a batch of person records into the stored person table."""
    if table_exists(spark, store_path):
        merged = upsert_latest(read_table(spark, store_path), batch, KEY, order_col)
    else:
        merged = latest_per_key(batch, KEY, order_col)
    return store_and_read(merged, store_path)


def merge_gift_batch(spark: SparkSession, store_dir: str, batch: DataFrame, batch_id: str,
                     config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add a batch of gift rows to a summary store and refresh touched people.

    Each batch is stored under its own id; sending an id again replaces that
    batch, so a repeated batch is never counted twice and people who are no
    longer in a corrected one are refreshed too.  Touched people get the
    summary of all their gifts; everyone else keeps the stored row.  The batch
    is stored last: after a stop part way, sending it again completes the merge.
    """
    root = store_dir.rstrip("/")
    summary_path, batch_path = f"{root}/summary", f"{root}/gifts/batch={batch_id}"
    stored = {p.rsplit("/", 1)[1]: read_table(spark, p) for p in list_subtables(spark, f"{root}/gifts")}
    replaced = stored.pop(f"batch={batch_id}", None)
    touched = batch.select(KEY) if replaced is None else batch.select(KEY).union(replaced.select(KEY))
    touched = touched.distinct()
    # People are selected after the aggregation (Spark moves a small selection
    # to the scan itself), so one person's gifts never gather in one task.
    gifts = reduce(DataFrame.unionByName, stored.values(), batch)
    fresh = giving_summary(gifts, config).join(touched, KEY, "left_semi")
    if table_exists(spark, summary_path):
        fresh = read_table(spark, summary_path).join(touched, KEY, "left_anti").unionByName(fresh)
    merged = store_and_read(fresh, summary_path)
    replace_table(batch, batch_path)
    return merged
