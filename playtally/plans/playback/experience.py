"""Quality of experience (QoE) metrics for playback startup and delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from playtally.functions.columns import all_not_null, integer_divide
from playtally.functions.dates import elapsed_millis, utc_month_id
from playtally.functions.measures import safe_divide, sum_or_zero, sum_where
from playtally.functions.text import (
    json_integer,
    json_member,
    parse_json_object,
    json_string,
)
from playtally.operators.duplicates import deduplicate_events
from playtally.operators.joins import lookup_join, null_safe_join
from playtally.operators.ordered import rank_distinct_values
from playtally.sources.scratch import materialize

_MAX_METRIC_VALUE = 1_000_000_000


def compute_startup_funnel(events: DataFrame) -> DataFrame:
    """Count playbacks that were initialised, started, completed or failed to start, per month and device type.

    Only the earliest and latest timestamps are used, so redelivered events need no deduplication.
    """
    valid_events = events.filter(all_not_null("playback_id", "event_ts"))
    event_type = col("event_type")
    initialized = materialize(
        valid_events.filter(event_type.isin("init", "complete", "error"))
        .groupBy("playback_id")
        .agg(
            F.min(
                when(
                    event_type == "init",
                    struct("event_ts", "event_id", "device_type_nm"),
                )
            ).alias("entry"),
            F.max(when(event_type == "complete", col("event_ts"))).alias("complete_ts"),
            bool_or(event_type == "error").alias("had_error"),
        )
        .filter(all_not_null("entry"))
    )
    init_times = initialized.select(
        "playback_id", col("entry.event_ts").alias("entry_ts")
    )
    started = (
        lookup_join(
            valid_events.filter(event_type == "start"), init_times, ["playback_id"]
        )
        .filter(col("event_ts") >= col("entry_ts"))
        .groupBy("playback_id")
        .agg(F.min("event_ts").alias("start_ts"))
    )
    keys = ["month_id", "device_type_nm"]
    playbacks = materialize(
        initialized.join(started, "playback_id", "left").select(
            utc_month_id("entry.event_ts").alias("month_id"),
            "entry.device_type_nm",
            elapsed_millis("entry.event_ts", "start_ts").alias("startup_ms"),
            (col("complete_ts") >= col("start_ts")).alias("is_completed"),
            (isnull("start_ts") & col("had_error")).alias("is_failed"),
        )
    )
    counts = playbacks.groupBy(*keys).agg(
        count("*").alias("entered"),
        count("startup_ms").alias("started"),
        count_if("is_completed").alias("completed"),
        count_if("is_failed").alias("failed"),
    )
    num_below = col("below")
    total = col("overall")
    is_middle = (num_below <= integer_divide(total, 2)) & (
        num_below + col("ties") > integer_divide(total - 1, 2)
    )
    middle_rows = rank_distinct_values(
        playbacks.filter(all_not_null("startup_ms")), keys, "startup_ms"
    ).filter(is_middle)
    medians = middle_rows.groupBy(*keys).agg(
        avg("startup_ms").alias("median_startup_ms")
    )
    return null_safe_join(counts, medians, keys, "left")


def payload_fields(payload_col: str) -> list[Column]:
    """Extract fields from a parsed payload. A field of the wrong JSON type is null and does not affect the others."""
    parsed = col(payload_col)
    return [
        parsed.isNull().alias("is_unreadable"),
        json_string(parsed["cdn"]).alias("cdn"),
        json_string(json_member(parsed["error"], "code")).alias("error_code"),
        json_integer(parsed["buffer_ms"], 0, _MAX_METRIC_VALUE).alias("buffer_ms"),
        json_integer(parsed["bitrate_kbps"], 0, _MAX_METRIC_VALUE).alias(
            "bitrate_kbps"
        ),
    ]


def compute_delivery_quality(events: DataFrame) -> DataFrame:
    """Compute stalls, errors and time-weighted bitrate per month and CDN from the JSON payloads."""
    payload = parse_json_object("props", ["cdn", "error", "buffer_ms", "bitrate_kbps"])
    parsed = events.filter(all_not_null("event_ts", "props")).withColumn(
        "payload", payload
    )
    month = utc_month_id("event_ts").alias("month_id")
    # Parse before deduplicating to avoid shuffling long error traces.
    event_metrics = deduplicate_events(
        parsed, month, "watched_sec", *payload_fields("payload")
    )
    weight = when(
        all_not_null("bitrate_kbps") & (col("watched_sec") > 0),
        col("watched_sec").cast("double"),
    )
    totals_by_error_code = event_metrics.groupBy("month_id", "cdn", "error_code").agg(
        count("*").alias("event_cnt"),
        count_if("is_unreadable").alias("unreadable"),
        count("buffer_ms").alias("stalls"),
        F.sum("buffer_ms").alias("stall_ms"),
        F.sum(weight * col("bitrate_kbps")).alias("kilobits"),
        F.sum(weight).alias("rated_sec"),
    )
    is_error = all_not_null("error_code")
    most_frequent_first = when(
        is_error, struct((-col("event_cnt")).alias("rarity"), "error_code")
    )
    return totals_by_error_code.groupBy("month_id", "cdn").agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("event_cnt", "unreadable", "stalls", "stall_ms")
        ],
        sum_where(is_error, "event_cnt").alias("errors"),
        F.min(most_frequent_first)["error_code"].alias("top_error"),
        safe_divide(F.sum("kilobits"), F.sum("rated_sec")).alias("mean_kbps"),
    )
