"""Streaming reads of extract files arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import RAW_SCHEMAS
from ..sources.loaders import apply_defaults, delivered_columns


def landing_pattern(landing_dir: str, table: str) -> str:
    """Files or folders of one table in a landing folder: `<table>.parquet` or `<table>-<anything>.parquet`."""
    return f"{landing_dir.rstrip('/')}/{table}{{,-*}}.parquet"


def arriving_extract(spark: SparkSession, landing_dir: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of every file of `table` that lands in `landing_dir`.

    Declared columns that the files present at the start carry are read with
    their declared types; the others take their defaults, as in a batch load.
    At least one file must have landed.  Each file is processed once, tracked
    in the query's checkpoint, however late it arrives.
    """
    path = landing_pattern(landing_dir, table)
    present = delivered_columns(spark, path)
    declared = T.StructType([field for field in RAW_SCHEMAS[table].fields if field.name in present])
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return apply_defaults(reader.parquet(path), table)
