"""Streaming jobs for playback progress: video resume points and the time each playback became a qualified view."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.columns import all_not_null
from playtally.functions.dates import time_bucket_start
from playtally.functions.viewing import is_live, is_valid_heartbeat, qualified_view
from playtally.operators.catalog import get_videos, with_video_metadata
from playtally.operators.duplicates import latest_per_key
from playtally.operators.filters import is_in_range_of
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_running_total
from playtally.sources.scratch import persisted, materialize
from playtally.sources.tables import MERGE_EVERY, BucketedTable
from playtally.streaming.job import StreamJob
from playtally.streaming.periods import PERIOD_HOURS, EventLog
from playtally.streaming.versions import VersionedTable

_VISITOR_VIDEO_KEY = ["visitor_id", "video_guid"]
_PLAYBACK_VIDEO_KEY = ["playback_id", "video_guid"]
_EVENT_ORDER = ["event_ts", "event_id"]


def _get_latest_resume_points(points: DataFrame) -> DataFrame:
    return latest_per_key(points, _VISITOR_VIDEO_KEY, _EVENT_ORDER)


class ResumePoints(StreamJob):
    """Track each visitor's latest playhead position in every unfinished video.

    A finished video keeps a tombstone row, so a late-arriving older event cannot mark it unfinished again.

    Each micro-batch only appends its own latest points. `read` deduplicates to the latest per visitor and video.
    """

    columns = (*_VISITOR_VIDEO_KEY, *_EVENT_ORDER, "playhead_sec", "event_type")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = 16,
        merge_every: int = MERGE_EVERY,
    ):
        super().__init__(spark, folder)
        self.points = BucketedTable(
            spark, f"{folder}/points", _VISITOR_VIDEO_KEY, buckets
        )
        self.merge_every = merge_every

    def select(self, stream: DataFrame) -> DataFrame:
        valid_events = stream.filter(
            all_not_null(*_VISITOR_VIDEO_KEY, "event_ts") & (col("playhead_sec") >= 0)
        )
        return valid_events.withColumn(
            "is_finished", col("event_type").eqNullSafe("complete")
        ).drop("event_type")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.points.append(self.points.with_bucket(_get_latest_resume_points(batch)))

    def compact(self, batch_id: int) -> None:
        self.points.compact(slack=self.merge_every, combine=_get_latest_resume_points)

    def read(self) -> DataFrame:
        unfinished = _get_latest_resume_points(self.points.read()).filter(
            ~col("is_finished")
        )
        return unfinished.select(
            *_VISITOR_VIDEO_KEY, "playhead_sec", col("event_ts").alias("updated_ts")
        )


def find_first_qualifying_events(heartbeats: DataFrame) -> DataFrame:
    """Return the first event per playback and video whose cumulative watch time counts as a qualified view.

    The input events must already be deduplicated.
    """
    minute_bucket = time_bucket_start("event_ts", timedelta(minutes=1))
    running_sec = col("running")

    def is_qualified(seconds: Column) -> Column:
        return qualified_view("is_live", seconds, "length_in_seconds")

    return (
        with_running_total(
            heartbeats, _PLAYBACK_VIDEO_KEY, _EVENT_ORDER, minute_bucket, "watched_sec"
        )
        .filter(
            is_qualified(running_sec) & ~is_qualified(running_sec - col("watched_sec"))
        )
        .select(
            *_PLAYBACK_VIDEO_KEY,
            "is_live",
            col("event_ts").alias("qualified_ts"),
            running_sec.alias("qualified_sec"),
        )
    )


class QualifiedPlaybacks(StreamJob):
    """Track when each playback became a qualified view.

    Every playback in a micro-batch is recomputed, since a late event may move its qualification time earlier.
    A playback may have events in any period of the log, so an index bucketed by playback maps it to its periods.
    """

    columns = (*_PLAYBACK_VIDEO_KEY, *_EVENT_ORDER, "watched_sec")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        content: DataFrame,
        period_hours: int = PERIOD_HOURS,
        buckets: int = 16,
    ):
        super().__init__(spark, folder)
        self.content = content
        self.log = EventLog(spark, f"{folder}/events", period_hours)
        self.index = BucketedTable(spark, f"{folder}/periods", ["playback_id"], buckets)
        self.qualified = BucketedTable(
            spark, f"{folder}/qualified", ["playback_id"], buckets
        )
        self.versions = VersionedTable(self.qualified, _PLAYBACK_VIDEO_KEY)

    @cached_property
    def eligible(self) -> DataFrame:
        """Videos eligible for qualified views, materialized to avoid recomputing the catalog for every micro-batch."""
        videos = get_videos(self.content).select(
            "video_guid", is_live("category").alias("is_live"), "length_in_seconds"
        )
        return materialize(
            videos.filter(col("is_live") | (col("length_in_seconds") > 0))
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            all_not_null(*_PLAYBACK_VIDEO_KEY, "event_ts")
            & is_valid_heartbeat("watched_sec")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(
            with_video_metadata(batch, self.eligible, "is_live", "length_in_seconds")
        ) as heartbeats:
            self.log.add(heartbeats)
            index_entries = (
                self.log.with_period(heartbeats)
                .select("playback_id", self.log.partition_by)
                .distinct()
            )
            self.index.append(self.index.with_bucket(index_entries))
            playback_ids = heartbeats.select("playback_id").distinct()
            in_range = is_in_range_of(heartbeats, "playback_id")

            def filter_to_batch_playbacks(df: DataFrame) -> DataFrame:
                return lookup_join(
                    df.filter(in_range), playback_ids, ["playback_id"], "left_semi"
                )

            periods = filter_to_batch_playbacks(
                self.index.read(
                    self.index.partitions_of(self.index.with_bucket(heartbeats))
                )
            )
            history = filter_to_batch_playbacks(
                self.log.read(self.log.partitions_of(periods))
            ).distinct()
            self.versions.put(
                self.qualified.with_bucket(find_first_qualifying_events(history)),
                batch_id,
            )

    def compact(self, batch_id: int) -> None:
        self.log.drop_repeats(self.merge_every)
        self.index.compact(slack=self.merge_every, combine=lambda df: df.distinct())
        self.versions.compact(batch_id, self.merge_every)

    def read(self) -> DataFrame:
        return self.versions.read()
