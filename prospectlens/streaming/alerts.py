"""Alerts for gift officers as gifts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.summaries import KEY, hard_credit
from .sources import arriving_extract


def major_gift_alerts(gift: DataFrame, assignment: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per major gift and officer who actively looks after the donor.

    `gift` may be a stream.  An alert is told apart by officer, donor, gift id and amount, so a
    gift that comes again raises none.  On a stream the alerts raised so far are remembered
    for good, however late a gift returns: that state grows with the major gifts of assigned people only.
    """
    officers = assignment.where("status = 'Active' AND assigned_to IS NOT NULL").select("assigned_to", KEY).distinct()
    major = hard_credit(gift).where(gift["gift_level"] == config.major_level)
    return major.join(officers, KEY).select("assigned_to", KEY, "gift_id", "gift_amount").dropDuplicates()


def run_alert_stream(spark: SparkSession, landing_dir: str, assignment: DataFrame, target_dir: str, checkpoint_location: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the alerts of every gift file available now, and return all alerts stored so far.

    The file sink's log and the query's checkpoint keep every alert exactly once, also after a stop and restart.
    """
    alerts = major_gift_alerts(arriving_extract(spark, landing_dir, "gift", max_files_per_trigger), assignment)
    query = (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start(target_dir))
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(target_dir)
