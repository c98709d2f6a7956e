"""Nightly orchestration: twelve jobs in a fixed order, with a persisted job log for resuming failed runs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from playtally.defaults import scheduled_run_time
from playtally.operators.joins import enable_bloom_filters
from playtally.operators.loads import ONE_DAY, RangeBuilder, is_month_start, load_days
from playtally.plans.kpi.daily import DailyKpi, KpiSettings
from playtally.plans.kpi.loading import (
    load_new_days,
    get_latest_loaded_day,
    write_notice,
)
from playtally.plans.reports import daily_tables, monthly
from playtally.plans.reports.playback_index import PlaybackIndex
from playtally.sources.csv_folders import export_csv, read_csv
from playtally.sources.feeds import Feeds
from playtally.sources.frames import create_small_df
from playtally.sources.tables import Table

JOB_LOG_SCHEMA = "run_dt date, attempt int, step_nbr int, job_nm string, finished boolean, row_cnt bigint, error string"

# A job refreshes one output and returns its stored contents.
Job = Callable[[], DataFrame]

# Job names in execution order. Each is a method of `Deliveries`.
DAILY_JOBS = (
    "event_feed_daily_kpi",
    "daily_video_kpi",
    "episode_consumption_events",
    "episode_consumption_clickstream",
    "episode_yoy_csv",
    "mtd_title_clickstream",
    "mtd_title_events",
    "mtd_title_suite_report",
)
MONTHLY_JOBS = (
    "monthly_table_load",
    "monthly_extract_csv",
    "partner_prior_month",
    "late_night_csv",
)

logger = logging.getLogger(__name__)


class JobFailure(RuntimeError):
    """Raised when a nightly job fails. Subsequent jobs are not started."""


@dataclass(frozen=True)
class Deliveries:
    """The jobs for one run day. Each writes to a subfolder of `folder` named after the job.

    All jobs are safe to rerun. With `closed_days_only`, daily tables load only days before `run_day`.
    """

    feeds: Feeds
    folder: str
    run_day: date
    closed_days_only: bool = False
    kpi_settings: KpiSettings | None = None

    def jobs(self) -> dict[str, Job]:
        """Return the scheduled jobs in order: eight daily jobs, plus four monthly jobs on the first of the month."""
        job_names = (
            DAILY_JOBS + MONTHLY_JOBS if is_month_start(self.run_day) else DAILY_JOBS
        )
        return {name: getattr(self, name) for name in job_names}

    def table(self, name: str, partition_by: str = "day_dt") -> Table:
        return Table(self.feeds.spark, f"{self.folder}/{name}", partition_by)

    def job_log(self) -> Table:
        return self.table("job_log", "run_dt")

    def event_feed_daily_kpi(self) -> DataFrame:
        build = partial(
            daily_tables.event_kpi,
            self.feeds.events,
            self.feeds.content,
            self.feeds.rules,
        )
        return self._add_days("event_feed_daily_kpi", build)

    def daily_video_kpi(self) -> DataFrame:
        """Load new days into the KPI table and write the load notice, which warns of missed days."""
        target = self.table("daily_video_kpi")
        previous_latest_day = get_latest_loaded_day(target)
        load_new_days(
            DailyKpi.of(self.feeds, self.kpi_settings),
            self.feeds.detail,
            target,
            self._through,
        )
        write_notice(target, scheduled_run_time(self.run_day), previous_latest_day)
        return target.read()

    def episode_consumption_events(self) -> DataFrame:
        index = PlaybackIndex(self.feeds.spark, f"{self.folder}/playback_index")
        build = partial(
            daily_tables.event_episodes, self.feeds.events, self.feeds.content, index
        )
        return self._add_days("episode_consumption_events", build)

    def episode_consumption_clickstream(self) -> DataFrame:
        build = partial(
            daily_tables.clickstream_episodes, self.feeds.detail, self.feeds.content
        )
        with enable_bloom_filters(self.feeds.spark):
            return self._add_days("episode_consumption_clickstream", build)

    def episode_yoy_csv(self) -> DataFrame:
        """Export the year-over-year CSV from the consumption table written by the previous job, not from the feed."""
        path = f"{self.folder}/episode_yoy_csv"
        export_csv(
            monthly.compute_episodes_year_over_year(
                self.table("episode_consumption_clickstream").read()
            ),
            path,
        )
        return read_csv(self.feeds.spark, path, monthly.EPISODE_YOY_SCHEMA)

    def mtd_title_clickstream(self) -> DataFrame:
        build = partial(daily_tables.clickstream_titles, self.feeds.detail)
        return self._add_days(
            "mtd_title_clickstream", build, daily_tables.load_title_table
        )

    def mtd_title_events(self) -> DataFrame:
        build = partial(
            daily_tables.event_titles, self.feeds.events, self.feeds.content
        )
        return self._add_days("mtd_title_events", build, daily_tables.load_title_table)

    def mtd_title_suite_report(self) -> DataFrame:
        target = self.table("mtd_title_suite_report", "month_id")
        daily_tables.refresh_suite_titles(
            self.feeds.read("suite_report"), self.feeds.rules, target
        )
        return target.read().drop("month_id", "delivered_ts")

    def monthly_table_load(self) -> DataFrame:
        target = self.table("monthly_table_load", "month_id")
        monthly.load_monthly_brand_totals(
            self.feeds.detail, target, scheduled_run_time(self.run_day)
        )
        return target.read()

    def monthly_extract_csv(self) -> DataFrame:
        path = f"{self.folder}/monthly_extract_csv"
        monthly.deliver_brand_extract(self.feeds.detail, path, self.run_day)
        return read_csv(self.feeds.spark, path, monthly.BRAND_EXTRACT_SCHEMA)

    def partner_prior_month(self) -> DataFrame:
        target = self.table("partner_prior_month", "month_id")
        monthly.deliver_partner_report(self.feeds.detail, target, self.run_day)
        return target.read()

    def late_night_csv(self) -> DataFrame:
        path = f"{self.folder}/late_night_csv"
        monthly.deliver_late_night(
            self.feeds.detail, self.feeds.content, path, self.run_day
        )
        return read_csv(self.feeds.spark, path, monthly.LATE_NIGHT_SCHEMA)

    @property
    def _through(self) -> date | None:
        return self.run_day - ONE_DAY if self.closed_days_only else None

    def _add_days(
        self, name: str, build: RangeBuilder, load: Callable[..., bool] = load_days
    ) -> DataFrame:
        target = self.table(name)
        load(target, build, through=self._through)
        return target.read()


def run_jobs(jobs: Mapping[str, Job], job_log: Table, run_day: date) -> None:
    """Run jobs in order, skipping those already logged as finished for `run_day` and stopping at the first failure."""
    log_entries = job_log.read([run_day]).collect() if job_log.exists() else []
    attempt = max((entry.attempt for entry in log_entries), default=0) + 1
    finished_jobs = {entry.job_nm for entry in log_entries if entry.finished}

    def log_outcome(*outcome: object) -> None:
        job_log.append(
            create_small_df(
                job_log.spark, [(run_day, attempt, *outcome)], JOB_LOG_SCHEMA
            )
        )

    for step, (name, job) in enumerate(jobs.items(), start=1):
        if name in finished_jobs:
            continue
        try:
            row_count = job().count()
        except Exception as error:
            log_outcome(step, name, False, None, str(error))
            raise JobFailure(
                f"Job {step}, {name}, failed in attempt {attempt} for {run_day}"
            ) from error
        log_outcome(step, name, True, row_count, None)
        logger.info("Job %d, %s, holds %d rows", step, name, row_count)


def run_nightly_jobs(nightly_jobs: Deliveries) -> None:
    """Run all scheduled jobs. After a failure, call again to resume from the failed job."""
    run_jobs(nightly_jobs.jobs(), nightly_jobs.job_log(), nightly_jobs.run_day)
