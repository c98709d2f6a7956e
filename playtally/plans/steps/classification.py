"""Individual steps of the daily KPI job: filters, the catalog join, rule stages and measures."""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from playtally.defaults import HISTORY_START
from playtally.functions.measures import (
    available_minutes,
    total_minutes,
    total_streams,
    sum_or_zero,
)
from playtally.operators import filters
from playtally.operators.filters import Exclusions
from playtally.operators.joins import small_tasks
from playtally.operators.rules import apply_rules, load_sheet
from playtally.plans.kpi.classify import (
    KPI_RULES,
    ACTIVE_SHEET,
    STAGES,
    apply_stages,
    enrich,
    source_columns,
)
from playtally.plans.kpi.daily import DailyKpi, KpiSettings
from playtally.plans.kpi.queries import PREVIOUS_SHEET
from playtally.plans.programming.videos import get_started_views
from playtally.plans.reports.daily_tables import (
    EVENT_SHEET,
    SUITE_SHEET,
    classify_events,
)
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path, materialize
from playtally.sources.worksheets import read_worksheets, write_worksheets


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream rows on or after the reporting start date."""
    return filters.filter_days(Feeds(spark, data_dir).detail, HISTORY_START)


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter excluded partners out of the clickstream, keeping rows with a null partner."""
    return filters.exclude_values(
        Feeds(spark, data_dir).detail, "v32_video_partner_cd", Exclusions().partners
    )


def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the excluded report suite out of the clickstream, keeping rows with a null suite."""
    return filters.exclude_values(
        Feeds(spark, data_dir).detail, "v9_rsid", Exclusions().suites
    )


def exclude_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter news and sports brands out of the clickstream, keeping rows with a null brand."""
    patterns = list(Exclusions().brand_patterns.values())
    return filters.exclude_like(Feeds(spark, data_dir).detail, "v1_brand_nm", patterns)


def enrich_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the clickstream to the video catalog on GUID, keeping every matching catalog row."""
    feeds = Feeds(spark, data_dir)
    attributes = (
        "content_id",
        "video_title",
        "video_series_nm",
        "primary_category_nm",
        "length_in_seconds",
    )
    return enrich(feeds.detail, feeds.content).select("ms.*", *attributes)


def project_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 23 enriched clickstream columns available to rules after the first stage."""
    feeds = Feeds(spark, data_dir)
    return enrich(feeds.detail, feeds.content).select(*source_columns())


def _run_through_stage(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    kpi = DailyKpi.of(feeds)
    return apply_stages(kpi.enriched(feeds.detail), kpi.sheet, STAGES[:number])


def rules_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope rows after stage 1, which cleans seconds and adds region, provider, platform and episode type."""
    return _run_through_stage(spark, data_dir, 1)


def rules_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope rows after stage 2, which classifies the view, the viewer and the video."""
    return _run_through_stage(spark, data_dir, 2)


def rules_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope rows after stage 3, which overrides the start count (daypart still uses the raw count)."""
    return _run_through_stage(spark, data_dir, 3)


def rules_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope rows after stage 4, which adds the last two grouping keys."""
    return _run_through_stage(spark, data_dir, 4)


def _group_by_day_and_series(spark: SparkSession, data_dir: str) -> GroupedData:
    return rules_group_keys(spark, data_dir).groupBy("day_dt", "t_series")


def sum_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum KPI streams per day and series."""
    return _group_by_day_and_series(spark, data_dir).agg(
        total_streams("media_start_cnt").alias("strms")
    )


def sum_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum KPI minutes per day and series, excluding and including ads."""
    return _group_by_day_and_series(spark, data_dir).agg(
        total_minutes("new_sec_calc").alias("duration_min_qty"),
        total_minutes("cont_ad_sec").alias("cont_ad_min_qty"),
    )


def sum_available_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum available minutes (the full video length for each start) per day and series."""
    available_minutes_col = available_minutes("media_start_cnt", "length_in_seconds")
    return _group_by_day_and_series(spark, data_dir).agg(
        available_minutes_col.alias("avail_length")
    )


def qualified_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started views, flagging those that meet the qualifying duration threshold."""
    feeds = Feeds(spark, data_dir)
    return get_started_views(feeds.detail, feeds.content).select(
        "day_dt",
        "visitor_id",
        "video_guid",
        "is_live",
        "duration_sec_qty",
        "length_in_seconds",
        "qualified",
    )


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the `region` rule in the vendor sheet and return the vendor's row and view counts per region and suite."""
    feeds = Feeds(spark, data_dir)
    sheet = load_sheet(feeds.rules, SUITE_SHEET, ["region"])
    df = apply_rules(
        feeds.read("suite_report"), sheet, ["region"], keep=["rsid", "video_views"]
    )
    return df.groupBy("region", "rsid").agg(
        count("*").alias("row_cnt"), sum_or_zero("video_views").alias("strms")
    )


def rule_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four working rule sheets from CSV and return each rule's input row count and null count."""
    feeds = Feeds(spark, data_dir)
    path = scratch_path(spark, "worksheets")
    write_worksheets(feeds.rules, path)
    rules_df = read_worksheets(spark, path)
    suite_rules = ["t_title", "region"]
    suite_sheet = load_sheet(rules_df, SUITE_SHEET, suite_rules)

    def compute_coverage(sheet: str, df: DataFrame) -> DataFrame:
        null_counts = [count_if(isnull(rule)).alias(rule) for rule in df.columns]
        counts_df = df.agg(
            lit(sheet).alias("sheet_nm"), count("*").alias("row_cnt"), *null_counts
        )
        return counts_df.unpivot(
            ["sheet_nm", "row_cnt"], df.columns, "filter_name", "null_cnt"
        )

    # Only the event feed needs small tasks: its rows are held in memory to deduplicate redelivered events.
    with small_tasks(feeds.events):
        events_df = classify_events(
            filters.filter_event_days(feeds.events), feeds.content, rules_df
        )
        coverage_dfs = [
            materialize(
                compute_coverage(EVENT_SHEET, events_df.drop("day_dt", "event_type"))
            )
        ]
    coverage_dfs.append(
        compute_coverage(
            SUITE_SHEET,
            apply_rules(feeds.read("suite_report"), suite_sheet, suite_rules),
        )
    )
    for sheet in (ACTIVE_SHEET, PREVIOUS_SHEET):
        kpi = DailyKpi(feeds.content, rules_df, KpiSettings(sheet=sheet))
        coverage_dfs.append(
            compute_coverage(sheet, kpi.classified(feeds.detail).select(*KPI_RULES))
        )
    return reduce(DataFrame.unionByName, coverage_dfs).select(
        "sheet_nm", "filter_name", "row_cnt", "null_cnt"
    )
