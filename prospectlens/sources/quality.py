"""Data-quality checks on the raw tables.

The declared rules (NOT NULL ids, string lengths, one row per person) are
not enforced by Parquet, so they are counted and, where wanted, rows that
break them are set aside.  All checks are single aggregations per table; no
check collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import full_name
from ..schemas import MAX_LENGTH, NOT_NULL, RECORD_ID

CHILD_TABLES = ("gift", "engagement", "external_giving", "assignment")


def _with_full_name(table: str, df: DataFrame) -> DataFrame:
    if table == "constituent" and "full_name" not in df.columns:
        return df.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))
    return df


def _rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, violation condition) for every row-level rule of a table."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL[table]]
    for col, limit in MAX_LENGTH[table].items():
        if col in df.columns:
            rules.append((col, "max_length", F.char_length(F.col(col)) > limit))
    return rules


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of each declared rule, zero counts included.

    Columns: table_name, column_name, rule, violations.  One aggregate pass
    per table counts every rule at once; `unique` on the person id counts
    rows minus distinct non-NULL ids.
    """
    parts = []
    for table, df in tables.items():
        df = _with_full_name(table, df)
        rules = _rules(table, df)
        counts = [F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)]
        if table == "constituent":
            counts.append((F.count(F.lit(1)) - F.count_distinct("constituent_id")).alias("r_unique"))
        agg = df.agg(*counts)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                            F.col(f"r{i}").cast("bigint").alias("violations"))
                   for i, (c, r, _) in enumerate(rules)]
        if table == "constituent":
            entries.append(F.struct(F.lit("constituent_id").alias("column_name"), F.lit("unique").alias("rule"),
                                    F.col("r_unique").cast("bigint").alias("violations")))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("e"))
                     .select("table_name", "e.column_name", "e.rule", "e.violations"))
    return reduce(DataFrame.unionByName, parts)


def first_broken_rule(table: str, df: DataFrame) -> Column:
    """Name of the first rule a row breaks ("column:rule"), NULL for a valid row."""
    expr = None
    for col, rule, cond in _rules(table, df):
        label = F.lit(f"{col}:{rule}")
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr if expr is not None else F.lit(None).cast(T.StringType())


def split_invalid(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with `table_name` and `broken_rule`)."""
    df = _with_full_name(table, df)
    flagged = df.withColumn("_broken", first_broken_rule(table, df))
    valid = flagged.where(F.col("_broken").isNull()).drop("_broken")
    invalid = (flagged.where(F.col("_broken").isNotNull())
               .select(F.lit(table).alias("table_name"), F.col("_broken").alias("broken_rule"),
                       F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row")))
    return valid, invalid


def stored_row_counts(valid: dict[str, DataFrame], invalid: DataFrame) -> DataFrame:
    """valid_rows and invalid_rows per table, from the two halves of `split_invalid`."""
    zero = F.lit(0).cast("bigint")
    parts = [df.agg(F.count(F.lit(1)).alias("valid_rows"))
             .select(F.lit(table).alias("table_name"), "valid_rows", zero.alias("invalid_rows"))
             for table, df in valid.items()]
    parts.append(invalid.groupBy("table_name").agg(F.count(F.lit(1)).alias("invalid_rows"))
                 .select("table_name", zero.alias("valid_rows"), "invalid_rows"))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(F.sum("valid_rows").alias("valid_rows"), F.sum("invalid_rows").alias("invalid_rows")))


def orphan_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose person id matches no person row, per child table.

    Child rows are counted per id before the join, so an id with very many
    rows reaches it as one row.  Zero counts are kept.
    """
    people = tables["constituent"].select("constituent_id").distinct()
    parts = []
    for table in CHILD_TABLES:
        per_id = tables[table].groupBy("constituent_id").agg(F.count(F.lit(1)).alias("_rows"))
        orphans = per_id.join(people, "constituent_id", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"),
                                 F.count("constituent_id").alias("orphan_ids"))
                     .select(F.lit(table).alias("table_name"), "orphan_rows", "orphan_ids"))
    return reduce(DataFrame.unionByName, parts)


def repeated_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Record ids found on two or more rows, with copies and distinct full rows.

    Rows are first counted per (id, SHA-256 of the whole row, NULLs kept apart
    from text) and then per id, so only ids and digests are shuffled, and a hot
    id is spread over many tasks in the first step.
    """
    parts = []
    for table, df in tables.items():
        key = RECORD_ID[table]
        values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
        per_row = (df.groupBy(F.col(key).alias("id_value"), F.unhex(F.sha2(values, 256)).alias("_row"))
                   .agg(F.count(F.lit(1)).alias("_n")))
        per_id = (per_row.groupBy("id_value")
                  .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
                  .where(F.col("copies") >= 2))
        parts.append(per_id.select(F.lit(table).alias("table_name"), "id_value",
                                   F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def _latest_key(order_col: str, priority: Column | None = None) -> list[Column]:
    key = [F.col(order_col).isNotNull().alias("_has"), F.col(order_col).alias("_ts")]
    if priority is not None:
        key.append(priority.alias("_prio"))
    return key


def latest_per_key(df: DataFrame, key: str, order_col: str, priority: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order_col` (NULL oldest).

    A plain max over a struct whose leading fields are the ordering, so it
    aggregates map-side and a key with very many rows never gathers in one
    task.  Among rows tied on the ordering the larger `priority`, then the
    larger row, wins.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*_latest_key(order_col, priority), F.struct(*cols).alias("_row"))
    return (df.groupBy(key).agg(F.max(packed).alias("_best"))
            .select(*[F.col("_best._row").getField(c).alias(c) for c in cols]))


def latest_constituent_records(constituent: DataFrame) -> DataFrame:
    """The most recently updated row of each person id."""
    return latest_per_key(constituent, "constituent_id", "updated_at")
