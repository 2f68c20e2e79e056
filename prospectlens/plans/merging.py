"""Combine the records of people who are on file under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.summaries import KEY

#: Columns of a combined person that reports show.
SHOWN = ("first_name", "last_name", "class_year", "constituent_type", "primary_email", "city", "state", "is_deceased", "is_disqualified")


def combined_people(constituent: DataFrame, id_map: DataFrame) -> DataFrame:
    """One record per person under the surviving id, with the ids merged into it (`merged_ids`, sorted).

    Every other column is filled by itself, from the latest updated record that has a value
    there; the greatest value decides between records of the same time.
    """
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("updated_at").alias("at"), F.col(c).alias("value"))))["value"].alias(c)
    rows = constituent.drop("full_name").join(id_map, KEY)
    merged = rows.groupBy("surviving_id").agg(F.array_sort(F.collect_set(KEY)).alias("merged_ids"),
                                              *[newest(c) for c in constituent.columns if c not in (KEY, "full_name")])
    return merged.withColumnRenamed("surviving_id", KEY)


def with_surviving_ids(rows: DataFrame, id_map: DataFrame) -> DataFrame:
    """The same rows with every id on file replaced by its surviving id; ids not on file stay.

    Only ids that change are looked up.
    """
    changed = id_map.where(F.col(KEY) != F.col("surviving_id")).select(KEY, F.col("surviving_id").alias("_surviving_id"))
    return (rows.join(changed, KEY, "left").withColumn(KEY, F.coalesce("_surviving_id", KEY))
            .select(*rows.columns))


def merge_report(people: DataFrame, moved: dict[str, DataFrame]) -> DataFrame:
    """Each combined person with the number of rows that every table in `moved` (column name to rows) holds for them."""
    report = people.select(F.col(KEY).alias("surviving_id"), "merged_ids", *SHOWN)
    for name, rows in moved.items():
        counts = rows.groupBy(F.col(KEY).alias("surviving_id")).agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "surviving_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return report
