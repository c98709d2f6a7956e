"""Exactly-once ingestion of the event stream into landing tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from playtally.functions.dates import interval, utc_date, utc_month_id
from playtally.functions.measures import sum_positive
from playtally.sources.scratch import persisted
from playtally.sources.tables import Table
from playtally.streaming.job import StreamJob

VALID_STATUS = "ok"
CLOCK_TOLERANCE = timedelta(minutes=5)
LATENESS_THRESHOLD = timedelta(minutes=10)


def event_status() -> Column:
    """Return an event's first validation failure, or `ok` if it is valid."""
    return (
        when(isnull("event_ts"), "no_time")
        .when(
            col("event_ts") > col("received_ts") + interval(CLOCK_TOLERANCE),
            "clock_ahead",
        )
        .when(isnull("playback_id"), "no_playback")
        .otherwise(VALID_STATUS)
    )


class EventLanding(StreamJob):
    """Stores each event exactly once, partitioning valid events by received date and quarantining invalid ones.

    A redelivered event keeps its original `received_ts`, so deduplication only needs to check the ids
    stored for that date, no matter how late the redelivery arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{folder}/events", "received_dt")
        self.quarantine = Table(spark, f"{folder}/quarantine", "received_month_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.filter(event_status() == VALID_STATUS).withColumn(
            "received_dt", utc_date("received_ts")
        )
        quarantine_columns = {
            "status": event_status(),
            "received_month_id": utc_month_id("received_ts"),
        }
        invalid_df = batch.withColumns(quarantine_columns).filter(
            col("status") != VALID_STATUS
        )
        with persisted(batch):
            self.events.append_new(valid_df.distinct(), ["event_id"])
            self.quarantine.append_new(invalid_df.distinct(), ["event_id"])

    def read(self) -> DataFrame:
        """Return the event count, late event count and seconds watched per received date and status."""
        valid_df = self.events.read().withColumn("status", lit(VALID_STATUS))
        is_late = col("received_ts") > col("event_ts") + interval(LATENESS_THRESHOLD)
        return (
            valid_df.unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy(utc_date("received_ts").alias("received_dt"), "status")
            .agg(
                count("*").alias("event_cnt"),
                count_if(is_late).alias("late_cnt"),
                sum_positive("watched_sec").alias("watched_sec"),
            )
        )
