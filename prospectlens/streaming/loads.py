"""Continuous loads: append arriving extract files to a stored base table.

The Parquet file sink records every committed micro-batch in the table's
`_spark_metadata` log and the source records every processed file in the
checkpoint, so a stop and restart at any point neither loses nor repeats a
row; readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .sources import arriving_extract


def start_load_stream(spark: SparkSession, landing_dir: str, table: str, target_dir: str,
                      checkpoint_location: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending arriving `table` files to the table at `target_dir`."""
    rows = arriving_extract(spark, landing_dir, table, max_files_per_trigger)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target_dir)


def run_load_stream(spark: SparkSession, landing_dir: str, table: str, target_dir: str,
                    checkpoint_location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, then return the stored table."""
    query = start_load_stream(spark, landing_dir, table, target_dir, checkpoint_location,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(target_dir)
