"""Queries that run each report job on a feed directory, write to scratch storage and return the output."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import RUN_DAY, scheduled_run_time
from playtally.operators.joins import enable_bloom_filters
from playtally.operators.loads import load_days
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.reports import daily_tables, monthly
from playtally.plans.reports.nightly import (
    Deliveries,
    JobFailure,
    run_jobs,
    run_nightly_jobs,
)
from playtally.plans.reports.playback_index import PlaybackIndex
from playtally.plans.reports.warehouse import REPORT_SCHEMA, WarehouseLoads
from playtally.sources.csv_folders import export_csv, read_csv
from playtally.sources.feeds import Feeds
from playtally.sources.frames import create_small_df
from playtally.sources.scratch import create_scratch_namespace, scratch_path
from playtally.sources.tables import Table

_END_OF_MAY = date(2024, 5, 31)
_MID_JUNE = date(2024, 6, 14)
_EARLIER_MONTHLY_RUNS = (date(2024, 1, 1), date(2024, 1, 15), date(2024, 2, 1))


def _new_table(spark: SparkSession, name: str, partition_by: str = "day_dt") -> Table:
    return Table(spark, scratch_path(spark, name), partition_by)


def _create_nightly_jobs(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(Feeds(spark, data_dir), scratch_path(spark, "reports"), RUN_DAY)


def event_feed_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feed's daily KPI table after an initial load, a catch-up load and a no-op rerun."""
    feeds = Feeds(spark, data_dir)
    target = _new_table(spark, "event_kpi")
    build = partial(daily_tables.event_kpi, feeds.events, feeds.content, feeds.rules)
    for end_date in (_END_OF_MAY, None, None):
        load_days(target, build, through=end_date)
    return target.read()


def episode_consumption_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream's daily full-episode table after an initial load, a catch-up load and a rerun."""
    feeds = Feeds(spark, data_dir)
    target = _new_table(spark, "clickstream_episodes")
    build = partial(daily_tables.clickstream_episodes, feeds.detail, feeds.content)
    with enable_bloom_filters(spark):
        for end_date in (_END_OF_MAY, None, None):
            load_days(target, build, through=end_date)
    return target.read()


def episode_consumption_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feed's daily full-episode table, built from entire playbacks in two incremental loads."""
    feeds = Feeds(spark, data_dir)
    target = _new_table(spark, "event_episodes")
    index = PlaybackIndex(spark, scratch_path(spark, "playback_index"))
    build = partial(daily_tables.event_episodes, feeds.events, feeds.content, index)
    for end_date in (_END_OF_MAY, None):
        load_days(target, build, through=end_date)
    return target.read()


def mtd_title_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date clickstream metrics per title, loaded in two runs split at mid-month."""
    target = _new_table(spark, "clickstream_titles")
    build = partial(daily_tables.clickstream_titles, Feeds(spark, data_dir).detail)
    for end_date in (_MID_JUNE, None):
        daily_tables.load_title_table(target, build, end_date)
    return target.read()


def mtd_title_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date event metrics per title, loaded in two runs split at mid-month."""
    feeds = Feeds(spark, data_dir)
    target = _new_table(spark, "event_titles")
    build = partial(daily_tables.event_titles, feeds.events, feeds.content)
    for end_date in (_MID_JUNE, None):
        daily_tables.load_title_table(target, build, end_date)
    return target.read()


def mtd_title_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date metrics per title across all suites in the vendor report."""
    return _create_nightly_jobs(spark, data_dir).mtd_title_suite_report()


def episode_yoy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the dashboard CSV of year-over-year monthly full-episode consumption."""
    feeds = Feeds(spark, data_dir)
    path = scratch_path(spark, "episode_yoy")
    consumption_df = daily_tables.clickstream_episodes(feeds.detail, feeds.content)
    with enable_bloom_filters(spark):
        export_csv(monthly.compute_episodes_year_over_year(consumption_df), path)
    return read_csv(spark, path, monthly.EPISODE_YOY_SCHEMA)


def monthly_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly brand table after initial, mid-month, on-schedule and late runs, plus a rerun."""
    detail = Feeds(spark, data_dir).detail
    target = _new_table(spark, "brand_months", "month_id")
    for day in (*_EARLIER_MONTHLY_RUNS, RUN_DAY, RUN_DAY):
        monthly.load_monthly_brand_totals(detail, target, scheduled_run_time(day))
    return target.read()


def named_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on six runs of the daily and monthly loads into two catalog tables, including gaps and reruns."""
    feeds = Feeds(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    loads = WarehouseLoads(
        feeds,
        DailyKpi.of(feeds),
        f"{namespace}.daily_video_kpi",
        f"{namespace}.brand_months",
    )
    days = (
        date(2024, 5, 1),
        date(2024, 5, 2),
        date(2024, 5, 2),
        date(2024, 6, 5),
        RUN_DAY,
        RUN_DAY,
    )
    reports = [
        (run_id, *report)
        for run_id, day in enumerate(days, 1)
        for report in loads.run(scheduled_run_time(day))
    ]
    return create_small_df(spark, reports, f"run_nbr int, {REPORT_SCHEMA}")


def monthly_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV extract of streams per brand and device class for closed months."""
    return _create_nightly_jobs(spark, data_dir).monthly_extract_csv()


def partner_prior_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's partner report after running its delivery job twice."""
    nightly_jobs = _create_nightly_jobs(spark, data_dir)
    nightly_jobs.partner_prior_month()
    return nightly_jobs.partner_prior_month()


def late_night_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV export of monthly viewing per video for late-night shows."""
    return _create_nightly_jobs(spark, data_dir).late_night_csv()


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the sixth job of a first-of-month nightly run, resume it and return the job log."""
    nightly_jobs = _create_nightly_jobs(spark, data_dir)
    for day in _EARLIER_MONTHLY_RUNS:
        replace(nightly_jobs, run_day=day).monthly_table_load()

    def simulate_failure() -> DataFrame:
        raise InterruptedError("The recovery drill stopped this job")

    with suppress(JobFailure):
        run_jobs(
            {**nightly_jobs.jobs(), "mtd_title_clickstream": simulate_failure},
            nightly_jobs.job_log(),
            RUN_DAY,
        )
    run_nightly_jobs(nightly_jobs)
    return (
        nightly_jobs.job_log()
        .read()
        .filter("finished")
        .select("step_nbr", "job_nm", "attempt", "row_cnt")
    )
