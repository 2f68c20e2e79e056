"""Quantile grades over the whole population, without a single-task window.

`ntile(k) OVER (ORDER BY score DESC)` with no partition sends every row to
one task.  Grades here are computed in parallel instead:

1. Each partition is sorted by score (descending) and its rows are numbered
   with `monotonically_increasing_id`, which encodes the partition in the
   high bits and the position in the low bits.  The numbered rows are cut
   from their lineage with a reliable `checkpoint()` (in the session's
   checkpoint folder), so numbering never changes if a task is re-run.
2. Rows are counted per (score, partition).  That table has at most
   (distinct scores x partitions) rows, and scores are bounded integers, so
   it is small; a running total over it gives each bucket its offset in the
   global order.
3. The offsets are joined back, giving each row its exact global rank, and the rank maps to a
   group with the same arithmetic as `ntile`: with q = n div k and
   e = n mod k, the first e groups hold q + 1 rows and the rest q.

Rows with equal scores are interchangeable here: which of them lands on
either side of a group boundary depends on partition order.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RID = "_grade_rid"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, made active for `checkpoint()`.

    On a cluster the folder must be configured (shared storage every
    executor reaches).  In local mode, where driver and executors share one
    machine, a fresh temporary folder is used when none is configured.
    """
    path = checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder is configured. Set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach.")
        path = tempfile.mkdtemp(prefix="prospectlens-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def tile_of(rank: Column, n: Column, k: int) -> Column:
    """1-based group of a 1-based rank among n rows split into k groups like ntile."""
    q = F.floor(n / F.lit(k)).cast("long")
    e = (n % F.lit(k)).cast("long")
    h = e * (q + F.lit(1))
    big = F.floor((rank - F.lit(1)) / (q + F.lit(1))).cast("long") + F.lit(1)
    small = e + F.floor((rank - h - F.lit(1)) / F.nullif(q, F.lit(0))).cast("long") + F.lit(1)
    return F.when(rank <= h, big).otherwise(small).cast("int")


def score_ranks(rows: DataFrame, score: Column) -> DataFrame:
    """Adds every row's place by descending `score` (`_rank`, from 1, without gaps) and the number of rows (`_ranked`).

    `score` must be an integer of few distinct values: they and the partitions bound the bucket table.
    """
    require_checkpoint_dir(rows.sparkSession)
    cols = rows.columns
    numbered = (rows.withColumn("_grade_score", score.cast("int"))
                .sortWithinPartitions(F.col("_grade_score").desc())
                .withColumn(_RID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col(_RID), 33)
    buckets = (numbered.groupBy("_grade_score", part.alias("_grade_part"))
               .agg(F.count(F.lit(1)).alias("_grade_size"), F.min(_RID).alias("_grade_first")))
    order = Window.orderBy(F.col("_grade_score").desc(), F.col("_grade_part"))
    everything = Window.partitionBy()
    buckets = (buckets
               .withColumn("_grade_before",
                           F.sum("_grade_size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_ranked", F.sum("_grade_size").over(everything))
               .select("_grade_score", "_grade_part",
                       F.coalesce(F.col("_grade_before"), F.lit(0)).alias("_grade_before"),
                       "_grade_first", "_ranked"))
    joined = numbered.withColumn("_grade_part", part).join(buckets, ["_grade_score", "_grade_part"])
    rank = F.col("_grade_before") + (F.col(_RID) - F.col("_grade_first")) + F.lit(1)
    return joined.select(*cols, rank.alias("_rank"), "_ranked")


def quantile_groups(rows: DataFrame, score: Column, labels: tuple[str, ...],
                    out_col: str = "prospect_grade") -> DataFrame:
    """Label every row with its quantile group by descending score (an integer of few distinct values).

    Returns the input columns plus `out_col`.
    """
    tile = tile_of(F.col("_rank"), F.col("_ranked"), len(labels))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), tile)
    return score_ranks(rows, score).select(*rows.columns, label.alias(out_col))
