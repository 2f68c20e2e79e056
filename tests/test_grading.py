"""Distributed quantile grades against Spark's single-task ntile."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from prospectlens.operators.grading import quantile_groups

LABELS = ("A", "B", "C", "D")


def _sizes(rows):
    out = {}
    for r in rows:
        out[r["prospect_grade"]] = out.get(r["prospect_grade"], 0) + 1
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 13, 60, 257])
def test_group_sizes_and_order_match_ntile(spark, n):
    rnd = random.Random(n)
    data = [(i, rnd.randint(-2, 20)) for i in range(n)]
    df = spark.createDataFrame(data, "id int, score int").repartition(5)
    graded = quantile_groups(df, F.col("score"), LABELS).collect()
    ntile = (spark.createDataFrame(data, "id int, score int")
             .withColumn("t", F.ntile(4).over(Window.orderBy(F.col("score").desc(), "id"))).collect())
    expected = {}
    for r in ntile:
        expected[LABELS[r["t"] - 1]] = expected.get(LABELS[r["t"] - 1], 0) + 1
    assert _sizes(graded) == expected
    # every row of a better group scores at least as high as every row of a worse one
    by_grade = {g: [r["score"] for r in graded if r["prospect_grade"] == g] for g in LABELS}
    present = [g for g in LABELS if by_grade[g]]
    for better, worse in zip(present, present[1:]):
        assert min(by_grade[better]) >= max(by_grade[worse])
    # a score lying inside a single ntile group gets that group
    for r in ntile:
        same = {x["t"] for x in ntile if x["score"] == r["score"]}
        if len(same) == 1:
            assert next(g["prospect_grade"] for g in graded if g["id"] == r["id"]) == LABELS[r["t"] - 1]


def test_grades_do_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    data = [(i, rnd.randint(0, 5)) for i in range(500)]
    a = quantile_groups(spark.createDataFrame(data, "id int, score int").repartition(1), F.col("score"),
                        LABELS)
    b = quantile_groups(spark.createDataFrame(data, "id int, score int").repartition(11), F.col("score"),
                        LABELS)
    def sizes(df):
        return sorted(df.groupBy("prospect_grade").count().collect())
    assert sizes(a) == sizes(b)
    def per_score(df):
        return sorted(df.groupBy("score", "prospect_grade").count().collect())
    assert per_score(a) == per_score(b)


def test_one_hot_score_is_split_exactly(spark):
    # every row shares one score, so the boundaries fall inside a single value
    df = spark.range(0, 1001).select(F.col("id"), F.lit(3).alias("score")).repartition(7)
    got = dict((r[0], r[1]) for r in quantile_groups(df, F.col("score"), LABELS)
               .groupBy("prospect_grade").count().collect())
    assert got == {"A": 251, "B": 250, "C": 250, "D": 250}


def test_plan_has_no_global_window_over_rows(spark):
    df = spark.range(0, 100).select("id", (F.col("id") % 7).cast("int").alias("score")).repartition(4)
    plan = quantile_groups(df, F.col("score"), LABELS)._jdf.queryExecution().executedPlan().toString()
    assert "ntile" not in plan.lower()
