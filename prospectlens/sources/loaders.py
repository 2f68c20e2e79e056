"""Read raw extracts and conform them to the declared schemas.

A load never drops, repeats or fixes a row: repeated rows, orphans, values
outside the documented lists and over-long strings all pass through.  Values
are cast to the declared types and nothing else; a column the extract omits
takes its declared default, while an explicit NULL stays NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import fill_fiscal_year, full_name
from ..schemas import DEFAULTS, RAW_SCHEMAS, RELATED_SCHEMAS

TABLES = tuple(RAW_SCHEMAS)


def extract_path(data_dir: str, table: str) -> str:
    """Location of one raw extract inside a landing folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def delivered_columns(spark: SparkSession, path: str) -> frozenset[str]:
    """Names of the columns that any file of an extract carries (from the footers)."""
    return frozenset(spark.read.option("mergeSchema", "true").parquet(path).schema.fieldNames())


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw extract with the declared schema of the columns it carries.

    The file footers tell which declared columns the extract delivers; those
    are read with their declared types (an incompatible file fails loudly),
    and columns it omits are left for `apply_defaults` to add.
    """
    path = extract_path(data_dir, table)
    present = delivered_columns(spark, path)
    declared = T.StructType([f for f in RAW_SCHEMAS[table].fields if f.name in present])
    return spark.read.schema(declared).parquet(path)


def _now_literal(now) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now)
    return F.lit(now).cast(T.TimestampNTZType())


def apply_defaults(df: DataFrame, table: str, now=None) -> DataFrame:
    """Add each declared column the input omits, with its declared default.

    Flags default as declared and audit timestamps default to `now` (the
    load time when not given); other omitted columns are NULL.  Columns the
    input carries are never changed, so an explicit NULL stays NULL.  The
    result has the declared columns in declared order and types.
    """
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    defaults = DEFAULTS[table]
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            lit = _now_literal(now) if value == "now" else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_full_name(people: DataFrame) -> DataFrame:
    """Add the generated full_name right after last_name."""
    cols = []
    for name in people.columns:
        if name == "full_name":
            continue
        cols.append(F.col(name))
        if name == "last_name":
            cols.append(full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))
    return people.select(*cols)


def with_fiscal_year(df: DataFrame, date_col: str, year_col: str = "fiscal_year",
                     start_month: int = 7) -> DataFrame:
    """Fill a missing fiscal year from a date; a stored year is never replaced."""
    return df.withColumn(year_col, fill_fiscal_year(F.col(year_col), F.col(date_col), start_month))


def load_constituents(raw: DataFrame, now=None) -> DataFrame:
    """Person records with the declared 17 columns (full_name derived)."""
    return with_full_name(apply_defaults(raw, "constituent", now))


def load_gifts(raw: DataFrame, now=None) -> DataFrame:
    """Gift credits with the declared 11 columns."""
    return apply_defaults(raw, "gift", now)


def load_engagements(raw: DataFrame, now=None) -> DataFrame:
    """Interactions with the declared 8 columns."""
    return apply_defaults(raw, "engagement", now)


def load_external_giving(raw: DataFrame, now=None) -> DataFrame:
    """Outside gifts with the declared 9 columns."""
    return apply_defaults(raw, "external_giving", now)


def load_assignments(raw: DataFrame, now=None) -> DataFrame:
    """Gift-officer assignments with the declared 8 columns."""
    return apply_defaults(raw, "assignment", now)


LOADERS = {
    "constituent": load_constituents,
    "gift": load_gifts,
    "engagement": load_engagements,
    "external_giving": load_external_giving,
    "assignment": load_assignments,
}


def load_table(spark: SparkSession, data_dir: str, table: str, now=None) -> DataFrame:
    """Read one extract from a landing folder and conform it."""
    return LOADERS[table](read_extract(spark, data_dir, table), now)


def load_all(spark: SparkSession, data_dir: str, now=None) -> dict[str, DataFrame]:
    """All five conformed tables, keyed by table name (lazy)."""
    return {t: load_table(spark, data_dir, t, now) for t in TABLES}


def load_related(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the household or pledge entry extract; a declared column it omits is NULL."""
    return spark.read.schema(RELATED_SCHEMAS[table]).parquet(extract_path(data_dir, table))
