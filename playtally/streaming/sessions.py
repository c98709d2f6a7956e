"""Sessionize each visitor's events using a 30-minute inactivity gap.

Time is split into fixed slots the length of the gap, so a visitor's events in one slot always share a session.
Sessions are derived from each slot's min and max timestamp, which avoids sorting all of a visitor's events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import time_bucket_index, interval
from playtally.functions.measures import sum_positive
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import merge_ranges
from playtally.sources.frames import create_empty_df
from playtally.sources.scratch import persisted
from playtally.streaming.job import StreamJob
from playtally.streaming.periods import PERIOD_HOURS, EventLog, PeriodTable
from playtally.streaming.versions import VersionedTable

IDLE_GAP = timedelta(minutes=30)
SESSION_SCHEMA = """
    visitor_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, event_cnt bigint, playbacks bigint,
    videos bigint, watched_sec bigint
"""

_VISITOR_SLOT_KEY = ["visitor_id", "slot"]


class ViewingSessions(StreamJob):
    """Recompute sessions that new events start, extend or merge. Inactivity of `gap` or more ends a session."""

    columns = (
        "event_id",
        "event_ts",
        "visitor_id",
        "playback_id",
        "video_guid",
        "watched_sec",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_hours: int = PERIOD_HOURS,
        gap: timedelta = IDLE_GAP,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.log = EventLog(spark, f"{folder}/events", period_hours)
        # Partition by end time so that sessions that ended before a micro-batch begins can be pruned.
        self.sessions = PeriodTable(spark, f"{folder}/sessions", "end_ts", period_hours)
        self.versions = VersionedTable(self.sessions, ["visitor_id", "end_ts"])

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("visitor_id", "event_ts"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with (
            persisted(batch),
            persisted(self._stored_sessions(batch, batch_id)) as stored,
            persisted(self._changed_sessions(batch, stored)) as changed,
        ):
            self.log.add(batch)
            periods = self.log.periods_between(changed, "start_ts", "end_ts")
            slot_range = sequence(
                time_bucket_index("start_ts", self.gap),
                time_bucket_index("end_ts", self.gap),
            )
            slots = changed.select(
                "visitor_id", "start_ts", explode(slot_range).alias("slot")
            )

            events = self.log.read(periods).withColumn(
                "slot", time_bucket_index("event_ts", self.gap)
            )
            recomputed = _aggregate_session_metrics(
                lookup_join(events, slots, _VISITOR_SLOT_KEY).distinct()
            )
            stored_with_slot = stored.withColumn(
                "slot", time_bucket_index("end_ts", self.gap)
            )
            superseded = stored_with_slot.join(
                slots, _VISITOR_SLOT_KEY, "left_semi"
            ).drop("slot")
            self.versions.put(
                self.sessions.with_period(recomputed),
                batch_id,
                self.sessions.with_period(superseded),
            )

    def compact(self, batch_id: int) -> None:
        self.log.drop_repeats(self.merge_every)
        self.versions.compact(batch_id, self.merge_every)

    def read(self) -> DataFrame:
        return self.versions.read()

    def _stored_sessions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the pre-batch sessions of this batch's visitors that end late enough to merge with its events."""
        lookback_periods = self.sessions.periods_of(
            batch, col("event_ts") - interval(self.gap)
        )
        if not lookback_periods or not self.sessions.exists():
            return create_empty_df(self.spark, SESSION_SCHEMA)
        recent = self.sessions.read(
            period
            for period in self.sessions.periods()
            if period >= lookback_periods[0]
        )
        visitors = batch.select("visitor_id").distinct()
        return self.versions.resolve(
            lookup_join(recent, visitors, ["visitor_id"], "left_semi"), batch_id
        )

    def _changed_sessions(self, batch: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the `start_ts` and `end_ts` of each session with a new event, after merging with stored sessions."""
        end_padding = interval(self.gap - timedelta.resolution)
        new_ranges = batch.groupBy(
            "visitor_id", time_bucket_index("event_ts", self.gap)
        ).agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"))

        def pad_ranges(df: DataFrame, is_new: bool) -> DataFrame:
            padded = df.select(
                "visitor_id", "start_ts", col("end_ts") + end_padding, lit(is_new)
            )
            return padded.toDF("visitor_id", "start", "end", "is_new")

        has_new = bool_or("is_new").alias("has_new")
        merged = merge_ranges(
            pad_ranges(stored, False).union(pad_ranges(new_ranges, True)),
            ["visitor_id"],
            has_new,
        ).filter("has_new")
        return merged.select(
            "visitor_id",
            col("start").alias("start_ts"),
            (col("end") - end_padding).alias("end_ts"),
        )


def _aggregate_session_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy("visitor_id", "start_ts").agg(
        F.max("event_ts").alias("end_ts"),
        count("*").alias("event_cnt"),
        count_distinct("playback_id").alias("playbacks"),
        count_distinct("video_guid").alias("videos"),
        sum_positive("watched_sec").alias("watched_sec"),
    )
