"""A data dictionary: every column of every dataset with its type and how well it is filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profiles(rows: DataFrame) -> DataFrame:
    """column_name, position, data_type, rows, null_rows and exact distinct_values of each column.

    All columns are counted in one pass: each row gives one (column, value) pair
    per column, and equal pairs are merged where they lie, before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(name).cast("string").alias("value"))
                                for i, name in enumerate(rows.columns, 1)]))
    values = rows.select(pairs.alias("pair")).groupBy("pair.position", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                                            F.count("value").alias("distinct_values"))
    columns = rows.sparkSession.createDataFrame([(i, name, kind) for i, (name, kind) in enumerate(rows.dtypes, 1)],
                                                "position int, column_name string, data_type string")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return columns.join(counts, "position", "left").select("column_name", "position", "data_type", zero("rows").alias("rows"),
                                                           zero("nulls").alias("null_rows"), zero("distinct_values").alias("distinct_values"))


def data_dictionary(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset and column; see `column_profiles`."""
    profiles = [column_profiles(rows).select(F.lit(name).alias("dataset"), "*") for name, rows in datasets.items()]
    return reduce(DataFrame.unionByName, profiles)
