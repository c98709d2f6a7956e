"""Streaming audience metrics for live video over sliding windows."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from playtally.functions.columns import all_not_null
from playtally.functions.measures import sum_positive
from playtally.functions.viewing import is_live
from playtally.operators.catalog import get_videos, with_video_metadata
from playtally.sources.scratch import materialize
from playtally.streaming.job import LookaheadJob
from playtally.streaming.periods import PERIOD_HOURS

WINDOW_MINUTES = 15
SLIDE_MINUTES = 5


def compute_window_audiences(events: DataFrame) -> DataFrame:
    """Compute exact visitor and playback counts and seconds watched per video and non-empty sliding window."""
    window = F.window(
        "event_ts", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return (
        events.withColumn("window_start", window["start"])
        .groupBy("video_guid", "window_start")
        .agg(
            count_distinct("visitor_id").alias("visitors"),
            count_distinct("playback_id").alias("playbacks"),
            sum_positive("watched_sec").alias("watched_sec"),
        )
    )


class LiveAudience(LookaheadJob):
    """Recomputes the audience windows affected by each micro-batch, since exact distinct counts are not additive."""

    columns = (
        "event_id",
        "event_ts",
        "video_guid",
        "visitor_id",
        "playback_id",
        "watched_sec",
    )
    group = ("video_guid",)
    result_keys = ("video_guid", "window_start")
    time_column = "window_start"
    lookahead = timedelta(minutes=WINDOW_MINUTES)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        content: DataFrame,
        period_hours: int = PERIOD_HOURS,
    ):
        super().__init__(spark, folder, period_hours)
        self.content = content

    @cached_property
    def live_videos(self) -> DataFrame:
        """Live video GUIDs, materialized to avoid reprocessing the catalog for every micro-batch."""
        return materialize(
            get_videos(self.content).filter(is_live("category")).select("video_guid")
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("event_ts", "video_guid"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(with_video_metadata(batch, self.live_videos), batch_id)

    def compute(self, events: DataFrame) -> DataFrame:
        return compute_window_audiences(events)
