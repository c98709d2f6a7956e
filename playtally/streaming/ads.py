"""Match ad start and end events to classify ads as completed or abandoned."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    last,
    struct,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import elapsed_millis, interval, time_bucket_start
from playtally.streaming.job import LookaheadJob

MAX_AD_DURATION = timedelta(seconds=120)

_AD_KEY = ("playback_id", "ad_slot")
_BLOCK_DURATION = timedelta(minutes=10)


def assign_time_blocks(ad_events: DataFrame) -> DataFrame:
    """Assign each start to its ten-minute `block`, and each end to every block that could contain a matching start."""
    event_ts = col("event_ts")
    earliest = when(
        col("event_type") == "ad_end", event_ts - interval(MAX_AD_DURATION)
    ).otherwise(event_ts)
    blocks = array_distinct(
        array(
            time_bucket_start(earliest, _BLOCK_DURATION),
            time_bucket_start(event_ts, _BLOCK_DURATION),
        )
    )
    return ad_events.withColumn("block", explode(blocks))


def match_ads(bucketed_events: DataFrame) -> DataFrame:
    """Match each start to the earliest end, if any, with the same playback and slot within `MAX_AD_DURATION`.

    A window in descending time order carries the last seen end through each block, avoiding a start-to-end join.
    """
    is_end = col("event_type") == "ad_end"
    block_window = Window.partitionBy(*_AD_KEY, "block")
    descending_window = block_window.orderBy(
        desc("event_ts"), is_end.desc(), desc("event_id")
    )
    running_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    next_end = last(
        when(is_end, struct("event_id", "event_ts")), ignorenulls=True
    ).over(running_window)
    match = when(
        col("next_end.event_ts") <= col("event_ts") + interval(MAX_AD_DURATION),
        col("next_end"),
    )
    return (
        bucketed_events.withColumn("next_end", next_end)
        .filter(~is_end)
        .select(
            col("event_id").alias("start_event_id"),
            "playback_id",
            "ad_slot",
            col("event_ts").alias("start_ts"),
            match["event_id"].alias("end_event_id"),
            elapsed_millis("event_ts", match["event_ts"]).alias("played_ms"),
            match.isNotNull().alias("completed"),
        )
    )


class AdMatching(LookaheadJob):
    """Tracks ad completion. An ad counts as abandoned until its end event arrives, however late or out of order."""

    columns = ("event_id", "event_ts", "event_type", *_AD_KEY)
    group = _AD_KEY
    result_keys = ("start_event_id",)
    time_column = "start_ts"
    lookahead = MAX_AD_DURATION

    def select(self, stream: DataFrame) -> DataFrame:
        is_ad = col("event_type").isin("ad_start", "ad_end")
        return stream.filter(is_ad & all_not_null("playback_id", "ad_slot", "event_ts"))

    def compute(self, events: DataFrame) -> DataFrame:
        return match_ads(assign_time_blocks(events))
