"""Audience and watch coverage metrics. Each event covers the `watched_sec` ending at its timestamp and playhead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    getbit,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    struct,
)

from playtally.functions.columns import floor_to_multiple, all_not_null, integer_divide
from playtally.functions.dates import epoch_micros, from_epoch_micros, utc_date
from playtally.functions.viewing import (
    MAX_HEARTBEAT_SECONDS,
    is_live,
    is_valid_heartbeat,
)
from playtally.operators.catalog import get_videos, with_video_metadata
from playtally.operators.duplicates import deduplicate_events
from playtally.operators.ordered import (
    split_ranges,
    merge_ranges,
    merge_ranges_by_block,
)

CURVE_STEPS = 20

_MICROS_PER_SECOND = 1_000_000
_POSITION_BLOCK_SECONDS = 16_384


def _filter_valid_heartbeats(events: DataFrame, *required_cols: str) -> DataFrame:
    return events.filter(
        all_not_null(*required_cols) & is_valid_heartbeat("watched_sec")
    )


def _watch_interval() -> list[Column]:
    """Return the `start` and `end` of an event's watch interval, in epoch microseconds."""
    end = epoch_micros("event_ts")
    return [
        (end - col("watched_sec") * _MICROS_PER_SECOND).alias("start"),
        end.alias("end"),
    ]


def compute_hourly_live_audience(events: DataFrame, content: DataFrame) -> DataFrame:
    """Compute the average minute audience per live video and UTC hour, a metric comparable to TV ratings.

    Watch intervals that cross an hour boundary are split between the two hours.
    """
    micros_per_hour = 3600 * _MICROS_PER_SECOND
    live_events = with_video_metadata(
        _filter_valid_heartbeats(events, "event_ts"),
        get_videos(content).filter(is_live("category")),
    )
    watched_micros = F.sum(col("end") - col("start"))
    return (
        split_ranges(
            deduplicate_events(
                live_events, "video_guid", "visitor_id", *_watch_interval()
            ),
            micros_per_hour,
        )
        .groupBy("video_guid", from_epoch_micros("block").alias("hour_ts"))
        .agg(
            count_distinct("visitor_id").alias("visitors"),
            (watched_micros / (60 * _MICROS_PER_SECOND)).alias("watched_min"),
            (watched_micros / micros_per_hour).alias("average_audience"),
        )
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent playbacks per video and UTC day, and when the peak was first reached.

    Each playback's intervals are merged within ten-minute blocks and converted to +1/-1 deltas. A sweep line
    runs within each second, and only that second's net change and local peak feed the daily window. This spreads
    the work over many tasks even under heavy skew, such as a popular live event.
    """
    intervals = _filter_valid_heartbeats(
        events, "playback_id", "video_guid", "event_ts"
    ).select("video_guid", "playback_id", *_watch_interval())
    split_intervals = split_ranges(
        intervals, MAX_HEARTBEAT_SECONDS * _MICROS_PER_SECOND
    ).distinct()
    merged_intervals = merge_ranges(
        split_intervals, ["video_guid", "block", "playback_id"]
    )
    delta_expr = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("instant", "step")
    deltas = merged_intervals.select(
        "video_guid", utc_date(from_epoch_micros("block")).alias("day_dt"), delta_expr
    )
    keys = ["video_guid", "day_dt"]
    sum_within_second = F.sum("step").over(
        Window.partitionBy(*keys, "second").orderBy("instant")
    )
    sum_before_second = F.sum("step").over(
        Window.partitionBy(*keys).orderBy("second")
    ) - col("step")
    highest_then_earliest = struct("audience", "earliness")
    return (
        deltas.groupBy(*keys, "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("second", floor_to_multiple("instant", _MICROS_PER_SECOND))
        .withColumns({"audience": sum_within_second, "earliness": -col("instant")})
        .groupBy(*keys, "second")
        .agg(F.sum("step").alias("step"), F.max(highest_then_earliest).alias("top"))
        .select(
            *keys,
            (sum_before_second + col("top.audience")).alias("audience"),
            "top.earliness",
        )
        .groupBy(*keys)
        .agg(F.max(highest_then_earliest).alias("top"))
        .select(
            "video_guid",
            "day_dt",
            col("top.audience").alias("peak"),
            from_epoch_micros(-col("top.earliness")).alias("peak_ts"),
        )
    )


def compute_retention_curves(events: DataFrame, content: DataFrame) -> DataFrame:
    """Compute the share of each video's playbacks that covered each of twenty evenly spaced positions.

    Each playback is reduced to a bitmask of positions, so rewatches and duplicate events are not double-counted.
    """
    length = col("length_in_seconds")

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(20, 0)")

    def prefix_mask(position: Column) -> Column:
        """Return a bitmask with one bit set for each curve step before the position."""
        clamped = least(greatest(position, lit(0)), length)
        num_steps = integer_divide(
            to_decimal(clamped) * CURVE_STEPS + to_decimal(length) - 1,
            to_decimal(length),
        )
        return call_function("shiftleft", lit(1), num_steps.cast("int")) - 1

    end = greatest("playhead_sec", lit(0))
    coverage_mask = prefix_mask(end) - prefix_mask(end - col("watched_sec"))
    videos = get_videos(content).filter(length > 0)
    heartbeats = with_video_metadata(
        _filter_valid_heartbeats(events, "playback_id", "playhead_sec"),
        videos,
        "length_in_seconds",
    )
    playbacks = heartbeats.groupBy("video_guid", length, "playback_id").agg(
        bit_or(coverage_mask).alias("seen")
    )
    counts_per_step = array(
        *[F.sum(getbit("seen", lit(step))) for step in range(CURVE_STEPS)]
    )
    return (
        playbacks.groupBy("video_guid", length)
        .agg(count("*").alias("playbacks"), counts_per_step.alias("per_step"))
        .select("*", posexplode("per_step").alias("step_nbr", "present"))
        .select(
            "video_guid",
            "step_nbr",
            integer_divide(to_decimal(length) * col("step_nbr"), CURVE_STEPS).alias(
                "position_sec"
            ),
            "playbacks",
            "present",
            (col("present") / col("playbacks")).alias("retention"),
        )
    )


def compute_unique_seconds(events: DataFrame) -> DataFrame:
    """Compute total and unique seconds watched, and contiguous range statistics, per visitor and video."""
    keys = ["visitor_id", "video_guid"]
    heartbeats = _filter_valid_heartbeats(events, *keys).filter(
        col("playhead_sec") >= col("watched_sec")
    )
    totals = (
        deduplicate_events(heartbeats, *keys, "watched_sec")
        .groupBy(*keys)
        .agg(F.sum("watched_sec").alias("played_sec"))
    )
    end = col("playhead_sec")
    ranges = heartbeats.select(
        *keys, (end - col("watched_sec")).alias("start"), end.alias("end")
    )
    length = col("end") - col("start")
    coverage = (
        merge_ranges_by_block(ranges, keys, _POSITION_BLOCK_SECONDS)
        .groupBy(*keys)
        .agg(
            F.sum(length).alias("unique_sec"),
            count("*").alias("stretches"),
            F.max(length).alias("longest_sec"),
        )
    )
    return totals.join(coverage, keys)
