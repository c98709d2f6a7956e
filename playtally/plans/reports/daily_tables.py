"""Incrementally loaded daily tables: event KPIs, full-episode consumption and month-to-date titles.

Each builder takes a date range as its last arguments, so `load_days` can call it for a table's missing days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import month_id, try_parse_date
from playtally.functions.measures import total_minutes, sum_positive, sum_or_zero
from playtally.functions.viewing import FULL_EPISODES, is_repeat, viewing_totals
from playtally.operators.catalog import (
    rename_video_guid,
    latest_catalog_entries,
    get_full_episodes,
    get_videos,
)
from playtally.operators.duplicates import deduplicate_events
from playtally.operators.filters import arrived_between, filter_days, filter_event_days
from playtally.operators.joins import materialize_filtered_lookup, hash_lookup_join
from playtally.operators.loads import ONE_DAY, RangeBuilder, load_days, get_loaded_days
from playtally.operators.periods import month_to_date
from playtally.operators.rules import apply_rules, load_sheet
from playtally.plans.ingest.suite_report import get_latest_metrics
from playtally.plans.reports.playback_index import PlaybackIndex
from playtally.sources.scratch import materialize
from playtally.sources.tables import Table

EVENT_SHEET = "default"
SUITE_SHEET = "om"

_EVENT_KEYS = ("t_platform", "ep_type", "t_series")
_TITLE_MEASURES = ("strms", "seconds")


def _is_start() -> Column:
    return col("event_type") == "start"


def classify_events(
    events: DataFrame,
    content: DataFrame,
    rule_catalog: DataFrame,
    sheet_name: str = EVENT_SHEET,
) -> DataFrame:
    """Return `day_dt`, `event_type` and the sheet's four rule columns for each event (`ev`) and its catalog entry (`vc`)."""
    rule_names = ("new_sec_calc", *_EVENT_KEYS)
    sheet = load_sheet(rule_catalog, sheet_name, rule_names)
    catalog_entries = latest_catalog_entries(content).alias("vc")
    joined = hash_lookup_join(
        events.alias("ev"), catalog_entries, {"video_guid": "src_video_guid"}, "left"
    )
    sheet.require(joined, rule_names)
    return deduplicate_events(
        joined, "day_dt", "event_type", *sheet.columns(rule_names)
    ).drop("event_id")


def event_kpi(
    events: DataFrame,
    content: DataFrame,
    rule_catalog: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate event feed starts and minutes by local day, platform, episode type and series."""
    classified = classify_events(
        filter_event_days(events, first, last), content, rule_catalog
    )
    return classified.groupBy("day_dt", *_EVENT_KEYS).agg(
        count_if(_is_start()).alias("strms"),
        total_minutes("new_sec_calc").alias("duration_min_qty"),
    )


def clickstream_episodes(
    detail: DataFrame,
    content: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate streams, seconds and visitors by full episode and day, flagging days after the first run as repeats."""
    grouped = rename_video_guid(filter_days(detail, first, last)).groupBy(
        "day_dt", "video_guid"
    )
    daily_metrics = grouped.agg(
        *viewing_totals(), count_distinct("visitor_id").alias("visitors")
    )
    repeat_flag = is_repeat("day_dt", "air_dt").alias("is_repeat")
    catalog_entries = get_full_episodes(content).select(
        "video_guid", "category", "series", "air_dt"
    )
    episodes = daily_metrics.join(
        materialize_filtered_lookup(catalog_entries, col("category") == FULL_EPISODES),
        "video_guid",
    )
    return episodes.select(
        "day_dt", "video_guid", "series", repeat_flag, "strms", "seconds", "visitors"
    )


def event_episodes(
    events: DataFrame,
    content: DataFrame,
    index: PlaybackIndex,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate playbacks by full episode and day, attributing each entirely to the local day of its first start."""
    if first is not None:
        # A playback's events can fall on any day, but only playbacks with a start event in the range are candidates.
        playback_ids = materialize(
            filter_event_days(events, first, last)
            .filter(_is_start())
            .select("playback_id")
            .distinct()
        )
        events = index.events_of(events, playback_ids, open_day=first - ONE_DAY)
    is_completion = col("event_type") == "complete"
    events = events.filter(
        all_not_null("playback_id")
        & (_is_start() | is_completion | (col("watched_sec") > 0))
    )
    deduplicated = deduplicate_events(
        events,
        "playback_id",
        "event_type",
        "event_ts",
        "video_guid",
        "visitor_id",
        "watched_sec",
    )
    start_event = when(
        _is_start() & all_not_null("event_ts"),
        struct("event_ts", "event_id", "video_guid", "visitor_id"),
    )
    playbacks = deduplicated.groupBy("playback_id").agg(
        F.min(start_event).alias("opening"),
        bool_or(is_completion).alias("is_complete"),
        sum_positive("watched_sec").alias("seconds"),
    )
    return (
        filter_event_days(
            playbacks.select("opening.*", "is_complete", "seconds"), first, last
        )
        .groupBy("day_dt", "video_guid")
        .agg(
            count("*").alias("strms"),
            count_if("is_complete").alias("completed"),
            F.sum("seconds").alias("seconds"),
            count_distinct("visitor_id").alias("visitors"),
        )
        .join(get_full_episodes(content).select("video_guid"), "video_guid")
        .select("day_dt", "video_guid", "strms", "completed", "seconds", "visitors")
    )


def clickstream_titles(
    detail: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Aggregate streams and seconds by day and raw title, as reported by the player."""
    with_titles = filter_days(detail, first, last).withColumnRenamed(
        "v25_video_title_nm", "title"
    )
    return with_titles.groupBy("title", "day_dt").agg(*viewing_totals())


def event_titles(
    events: DataFrame,
    content: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate starts and seconds by local day and catalog title. Uncatalogued videos are grouped under a null title."""
    deduplicated = deduplicate_events(
        filter_event_days(events, first, last),
        "day_dt",
        "video_guid",
        "event_type",
        "watched_sec",
    )
    per_video = deduplicated.groupBy("video_guid", "day_dt").agg(
        count_if(_is_start()).alias("strms"),
        sum_positive("watched_sec").alias("seconds"),
    )
    with_titles = per_video.join(get_videos(content), "video_guid", "left")
    return with_titles.groupBy("title", "day_dt").agg(
        *[F.sum(name).alias(name) for name in _TITLE_MEASURES]
    )


def load_title_table(
    target: Table, daily_titles: RangeBuilder, through: date | None = None
) -> bool:
    """Load new days into a month-to-date table. Earlier days of the month are read from the table, not the feed."""

    def build(first: date | None, last: date | None) -> DataFrame:
        daily = daily_titles(first, last)
        if first is not None:
            loaded_month_days = [
                day for day in get_loaded_days(target) if day >= first.replace(day=1)
            ]
            daily = daily.unionByName(
                target.read(loaded_month_days).select(*daily.columns)
            )
        return filter_days(month_to_date(daily, ["title"], _TITLE_MEASURES), first)

    return load_days(target, build, through=through)


def compute_suite_title_mtd(report: DataFrame, rule_catalog: DataFrame) -> DataFrame:
    """Aggregate the vendor's latest metrics across suites by cleaned title and day, with month-to-date totals.

    Each row also includes `month_id` and `delivered_ts`, the timestamp of the latest contributing delivery.
    """
    sheet = load_sheet(rule_catalog, SUITE_SHEET, ["t_title"])
    passthrough_columns = ["day_dt", "video_views", "seconds_viewed", "delivered_ts"]
    with_titles = apply_rules(
        get_latest_metrics(report), sheet, ["t_title"], passthrough_columns
    )
    daily = with_titles.groupBy(col("t_title").alias("title"), "day_dt").agg(
        sum_or_zero("video_views").alias("strms"),
        sum_or_zero("seconds_viewed").alias("seconds"),
        F.max("delivered_ts").alias("delivered_ts"),
    )
    return month_to_date(daily, ["title"], _TITLE_MEASURES).withColumn(
        "month_id", month_id("day_dt")
    )


def refresh_suite_titles(
    report: DataFrame, rule_catalog: DataFrame, target: Table
) -> None:
    """Incrementally refresh the vendor's title table, which is partitioned by `month_id`.

    The vendor restates past days, so no day is final. The table's latest `delivered_ts` is the high-water mark:
    every month covered by a delivery at or after that time is recomputed.
    """
    target.recover()
    if not target.partitions():
        target.load(compute_suite_title_mtd(report, rule_catalog))
        return
    (high_water_mark,) = target.read().agg(F.max("delivered_ts")).first()
    report_month = month_id(try_parse_date("report_dt"))
    delivered_months = (
        arrived_between(report, high_water_mark, None, "delivered_ts")
        .select(report_month.alias("month_id"))
        .dropna()
    )
    affected_month_ids = [
        int(value) for value in target.partitions_of(delivered_months)
    ]
    target.replace(
        compute_suite_title_mtd(
            report.filter(report_month.isin(affected_month_ids)), rule_catalog
        )
    )
