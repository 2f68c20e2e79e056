"""Rule-driven cleaning of person ids and coded values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DECLARED_VALUES

PERSON_ID = "constituent_id"


def standard_value(column: Column, declared: tuple[str, ...]) -> Column:
    """The declared value that equals the column's but for case and surrounding spaces, else the value as it is."""
    known = F.create_map(*[F.lit(x) for value in declared for x in (value.lower(), value)])
    return F.coalesce(F.element_at(known, F.lower(F.trim(column))), column)


def cleaned_columns(table: str) -> dict[str, Column]:
    """The cleaned value of each column of a table that has a rule."""
    coded = {name: standard_value(F.col(name), values) for name, values in DECLARED_VALUES[table].items()}
    return {PERSON_ID: F.trim(PERSON_ID), **coded}


def standardize(table: str, rows: DataFrame) -> DataFrame:
    """The rows with person ids and coded values cleaned; all else, repeated rows too, is unchanged."""
    return rows.withColumns(cleaned_columns(table))


def correction_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and cleaned column: rows that cleaning changes, and rows whose value is not a declared one even then.

    Each table is read once, with only the columns that have a rule.
    """
    parts = []
    for table, rows in tables.items():
        counts = []
        for name, cleaned in cleaned_columns(table).items():
            declared = DECLARED_VALUES[table].get(name)
            unknown = F.lit(False) if declared is None else cleaned.isNotNull() & ~cleaned.isin(*declared)
            counts.append(F.struct(F.lit(name).alias("column_name"), F.count_if(~cleaned.eqNullSafe(F.col(name))).alias("corrected_rows"),
                                   F.count_if(unknown).alias("unknown_rows")))
        report = rows.agg(F.array(*counts).alias("columns")).select(F.lit(table).alias("table_name"), F.explode("columns").alias("c"))
        parts.append(report.select("table_name", "c.*"))
    return reduce(DataFrame.unionByName, parts)
