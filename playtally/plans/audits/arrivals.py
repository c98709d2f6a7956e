"""Audits for feed freshness, late-arriving data and volume anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import explode_date_range, local_date, month_id, utc_date
from playtally.functions.measures import zero_if_null, sum_or_zero
from playtally.operators.filters import filter_days
from playtally.operators.loads import compute_freshness
from playtally.sources.feeds import Feeds

BASELINE_WEEKS = 4
LOW_VOLUME_THRESHOLD = 5


def compute_feed_freshness(feeds: Feeds, run_date: date) -> DataFrame:
    """Return the latest date, lag and next load start date for each dated feed."""

    def select_local_date(df: DataFrame, timestamp_col: str) -> tuple[DataFrame, str]:
        return df.select(local_date(timestamp_col).alias("day_dt")), "day_dt"

    tables = {
        "video_detail": (feeds.detail, "day_dt"),
        "player_events": select_local_date(feeds.events, "event_ts"),
        "content_changes": select_local_date(
            feeds.read("content_changes"), "change_ts"
        ),
        "suite_report": (feeds.read("suite_report"), "report_dt"),
        "networks_archive": (feeds.archive, "effective_date"),
    }
    return compute_freshness(tables, run_date)


def profile_late_arrivals(detail_df: DataFrame) -> DataFrame:
    """Compute the volume and cumulative share of rows per report suite and arrival lag in days."""
    lag_days = datediff(utc_date("load_ts"), "day_dt").alias("lag_days")
    lag_totals_df = (
        filter_days(detail_df)
        .groupBy("v9_rsid", lag_days)
        .agg(
            count("*").alias("row_cnt"),
            count_distinct("day_dt").alias("days_hit"),
            sum_or_zero("media_start_cnt").alias("strms"),
        )
    )
    suite_window = Window.partitionBy("v9_rsid")
    cumulative_count = F.sum("row_cnt").over(suite_window.orderBy("lag_days"))
    return lag_totals_df.withColumn(
        "arrived_share", cumulative_count / F.sum("row_cnt").over(suite_window)
    )


def build_suite_calendar(
    detail_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a date spine with a zero-filled `row_cnt` for every suite, including those seen only outside the range."""
    day_in_range = when(
        col("day_dt").between(start_date, end_date), col("day_dt")
    ).alias("day_dt")
    daily_df = (
        detail_df.filter(all_not_null("v9_rsid"))
        .groupBy("v9_rsid", day_in_range)
        .count()
    )
    counts_by_day = map_from_entries(
        collect_list(when(all_not_null("day_dt"), struct("day_dt", "count")))
    )
    return (
        daily_df.groupBy("v9_rsid")
        .agg(counts_by_day.alias("counts"))
        .withColumn("day_dt", explode_date_range(lit(start_date), lit(end_date)))
        .select(
            "v9_rsid",
            "day_dt",
            zero_if_null(try_element_at("counts", "day_dt")).alias("row_cnt"),
        )
    )


def find_missing_windows(
    detail_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find each suite's missing date ranges, split at month boundaries so they can be backfilled one at a time."""
    missing_df = build_suite_calendar(detail_df, start_date, end_date).filter(
        col("row_cnt") == 0
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("v9_rsid").orderBy("day_dt"))
    ranges_df = (
        missing_df.withColumn("gap", date_sub("day_dt", row_number))
        .groupBy("v9_rsid", "gap", month_id("day_dt").alias("month_id"))
        .agg(
            F.min("day_dt").alias("start_dt"),
            F.max("day_dt").alias("end_dt"),
            count("*").cast("int").alias("days"),
        )
    )
    gap_days = (
        F.sum("days")
        .over(Window.partitionBy("v9_rsid", "gap"))
        .cast("int")
        .alias("gap_days")
    )
    return ranges_df.select(
        "v9_rsid", "start_dt", "end_dt", "month_id", "days", gap_days
    )


def detect_volume_anomalies(
    detail_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each suite's daily row count with the median for the same weekday over the previous four weeks."""
    suite_window = Window.partitionBy("v9_rsid").orderBy("day_dt")
    prior_counts = [
        lag("row_cnt", 7 * week).over(suite_window)
        for week in range(1, BASELINE_WEEKS + 1)
    ]
    middle_two_sum = sum(prior_counts) - least(*prior_counts) - greatest(*prior_counts)
    row_count = col("row_cnt")
    baseline = col("baseline")
    status = (
        when(baseline < LOW_VOLUME_THRESHOLD, "low_volume")
        .when(row_count < 0.5 * baseline, "drop")
        .when(row_count > 1.5 * baseline, "spike")
        .otherwise("normal")
    )
    calendar_df = build_suite_calendar(
        detail_df, start_date - timedelta(weeks=BASELINE_WEEKS), end_date
    )
    return filter_days(
        calendar_df.withColumn("baseline", middle_two_sum / 2), start_date
    ).withColumn("verdict", status)
