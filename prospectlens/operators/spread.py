"""Selections that no frequent key can clog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import SPREAD

#: A key with more than this share of all rows is frequent.
FREQUENT = 0.005


def dealt(rows: DataFrame, keys: DataFrame, key: str, spread: int = SPREAD) -> tuple[DataFrame, DataFrame]:
    """Both with a column `_part`: the rows of a frequent key are dealt over `spread` parts, and only such a key is copied to each.

    Frequent keys are found first, in a pass over the key column.
    """
    frequent = F.col(key).isin(rows.stat.freqItems([key], FREQUENT).first()[0])
    placed = rows.withColumn("_part", F.when(frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(spread))).otherwise(0).cast("int"))
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    return placed, keys.select(key, F.explode(parts).alias("_part"))


def rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` is among `keys`, also where one key holds a large share of all rows."""
    placed, copies = dealt(rows, keys, key)
    return placed.join(copies, [key, "_part"], "left_semi").drop("_part")
