"""Data for outside analysts in which nobody can be recognised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.summaries import KEY

#: What can give a person away when it is rare, in the order in which it is kept longest.
TRAITS = ("constituent_type", "class_year", "state")

#: Columns that are released of each table.  Record ids, notes and the names of people, or of
#: funds named after them, stay behind.
RELEASED = {
    "gift": ("gift_date", "fiscal_year", "gift_amount", "gift_level", "fund_code", "gift_type", "is_hard_credit"),
    "engagement": ("engagement_type", "engagement_date", "fiscal_year"),
    "external_giving": ("organization_name", "org_category", "low_gift_amount", "high_gift_amount", "gift_year", "is_nonprofit"),
}


def person_key(secret: str) -> Column:
    """A key for each id that nobody can compute without the secret.

    The secret also appears in the query plans, so guard the session's event logs like the secret.
    """
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), F.col(KEY)), 256)), 256)


def latest_traits(constituent: DataFrame) -> DataFrame:
    """One row per person id: the greatest value of each trait among the latest updated records."""
    per_time = constituent.groupBy(KEY, "updated_at").agg(*[F.max(t).alias(t) for t in TRAITS])
    return per_time.groupBy(KEY).agg(F.max(F.struct("updated_at", *TRAITS)).alias("latest")).select(KEY, *[f"latest.{t}" for t in TRAITS])


def safe_traits(people: DataFrame, least: int) -> DataFrame:
    """What may be released for each combination of traits: `traits` as they are and `released`.

    First, combinations shared by at least `least` people stay as they are.  Among the rest the last
    trait is left out, then the last two, and again only combinations shared by at least `least` of those
    still left pass.  Combinations that never do are missing.  All steps work on counted combinations, not on people.
    """
    left = people.groupBy(F.struct(*TRAITS).alias("traits")).agg(F.count(F.lit(1)).alias("n"))
    passed = []
    for kept in range(len(TRAITS), 0, -1):
        shown = F.struct(*[(F.col("traits")[t] if i < kept else F.lit(None).cast(people.schema[t].dataType)).alias(t)
                           for i, t in enumerate(TRAITS)])
        marked = left.withColumn("released", shown)
        common = marked.groupBy("released").agg(F.sum("n").alias("together")).where(F.col("together") >= least).select("released")
        passed.append(marked.join(common, "released", "left_semi").select("traits", "released"))
        left = marked.join(common, "released", "left_anti").select("traits", "n")
    return reduce(DataFrame.unionByName, passed)


def released_people(constituent: DataFrame, secret: str, least: int = 10) -> DataFrame:
    """Everyone who can be released, with `person_key` and the traits to show; the original id is still there to find their rows."""
    people = latest_traits(constituent)
    placed = people.select(KEY, F.struct(*TRAITS).alias("traits"))
    return placed.join(safe_traits(people, least), "traits").select(KEY, person_key(secret).alias("person_key"), "released.*")


def released_rows(table: str, rows: DataFrame, people: DataFrame) -> DataFrame:
    """The rows of released people under their `person_key`, without anything that names somebody."""
    return rows.join(people.select(KEY, "person_key"), KEY).select("person_key", *RELEASED[table])


def release_report(people: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Released people with the number of rows that every stored table (column name to rows) holds for them."""
    report = people.select("person_key", "class_year", "constituent_type", "state")
    for name, rows in stored.items():
        counts = rows.groupBy("person_key").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "person_key", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return report
