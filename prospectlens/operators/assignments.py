"""Attach gift-officer assignments to eligible people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import eligible_constituents
from .summaries import KEY

ASSIGNMENT_COLUMNS = ("assignment_id", "assigned_to", "status", "stage")

SALT_BUCKETS = 64


def assignment_side(assignment: DataFrame) -> DataFrame:
    """The assignment columns the model carries.

    The officer's stored grade rides along as `officer_grade` for comparison
    reports only; grading never reads it.
    """
    return assignment.select(KEY, *ASSIGNMENT_COLUMNS, F.col("prospect_grade").alias("officer_grade"))


def attach_assignments(people: DataFrame, assignment: DataFrame, salt_buckets: int = SALT_BUCKETS,
                       repeats_col: str | None = None) -> DataFrame:
    """Pair each person row with every assignment row of the same id.

    A left join: a person without assignments appears once with NULL
    assignment columns, and repeated assignment rows pair again, so a person
    with several assignments fills several rows (and several grade slots).
    With `repeats_col`, equal assignment rows pair once and the column tells how many there are.

    The assignments of a person lie in up to `salt_buckets` buckets by a hash
    of the whole row, and person rows are copied once for each bucket that is
    not empty.  Both meet on (id, bucket), so one person's rows never have to
    fit one task, and there are never more copies than rows in the result.
    Equal rows are counted before they meet and repeated afterwards.
    """
    side = assignment_side(assignment) if "officer_grade" not in assignment.columns else assignment
    side = side.withColumn("_salt", F.pmod(F.xxhash64(*side.columns), F.lit(salt_buckets)).cast("int"))
    buckets = side.groupBy(KEY).agg(F.collect_set("_salt").alias("_salts"))
    placed = people.join(buckets, KEY, "left").withColumn("_salt", F.explode_outer("_salts")).drop("_salts")
    repeats = repeats_col or "_repeats"
    counted = side.groupBy(*side.columns).agg(F.count(F.lit(1)).alias(repeats))
    rows = (placed.join(counted, [KEY, "_salt"], "left").drop("_salt")
            .withColumn(repeats, F.coalesce(repeats, F.lit(1).cast("long"))))
    if repeats_col:
        return rows
    return rows.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col(repeats)))).drop("_repeat", repeats)


def eligible_with_assignments(constituent: DataFrame, assignment: DataFrame) -> DataFrame:
    """Eligible person rows times their assignments, before grading."""
    people = eligible_constituents(constituent).select(KEY)
    return attach_assignments(people, assignment).select(KEY, *ASSIGNMENT_COLUMNS)
