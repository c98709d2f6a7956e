"""KPI jobs over a directory of feeds. Jobs that produce a table write it to scratch storage and read it back."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.defaults import RUN_DAY, scheduled_run_time
from playtally.operators.filters import arrived_between
from playtally.operators.joins import small_tasks
from playtally.plans.kpi import checks, insights, loading, rule_review
from playtally.plans.kpi.classify import ACTIVE_SHEET, load_kpi_rules
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.kpi.from_worksheet import build_from_worksheet
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path, materialize
from playtally.sources.tables import Table
from playtally.sources.worksheets import save_worksheet

PREVIOUS_SHEET = "clickstream"
DRAFT_SHEET = "draft"

_FIRST_RUN_OF_JUNE = scheduled_run_time(date(2024, 6, 1))


def _load_kpi_inputs(spark: SparkSession, data_dir: str) -> tuple[DailyKpi, DataFrame]:
    feeds = Feeds(spark, data_dir)
    return DailyKpi.of(feeds), feeds.detail


def _new_target(spark: SparkSession) -> Table:
    return loading.kpi_table(spark, scratch_path(spark, "daily_video_kpi"))


def daily_video_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new KPI table of streams and minutes by day and sixteen audience and content keys."""
    target = _new_target(spark)
    loading.build_table(*_load_kpi_inputs(spark, data_dir), target)
    return target.read()


def saved_worksheet_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPI totals per value of each key rule, using rules read from a spreadsheet export."""
    feeds = Feeds(spark, data_dir)
    path = save_worksheet(feeds.rules, ACTIVE_SHEET, scratch_path(spark, "worksheet"))
    return build_from_worksheet(feeds, path, _new_target(spark))


def classified_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every in-scope playback row with its twenty rule outputs, for KPI drill-down."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    return kpi.drill_down(detail)


def daily_kpi_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI table after an initial load, a regular load, a rerun and two catch-up loads."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    target = _new_target(spark)
    for day in (
        date(2024, 6, 1),
        date(2024, 6, 2),
        date(2024, 6, 2),
        date(2024, 6, 5),
        RUN_DAY,
    ):
        loading.run_daily_load(kpi, detail, target, scheduled_run_time(day))
    return target.read()


class _FailingWriteTable(Table):
    """A target that fails mid-write, leaving earlier partitions complete and later ones partially written."""

    def _write(self, rows: DataFrame, mode: str) -> None:
        super()._write(
            rows.filter((col("day_dt") < "2024-05-01") | (col("t_platform") == "web")),
            mode,
        )
        raise InterruptedError("The recovery drill stopped this load")


def daily_kpi_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: interrupt a KPI load mid-write, retry it and return the control totals."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    target = _new_target(spark)
    loading.load_new_days(kpi, detail, target, through=date(2024, 3, 31))
    with suppress(InterruptedError):
        loading.load_new_days(
            kpi, detail, _FailingWriteTable(spark, target.path, target.partition_by)
        )
    for _ in range(2):
        loading.load_new_days(kpi, detail, target)
    return checks.compute_control_totals(target.read())


def daily_kpi_late_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals before and after restating days affected by rows arriving from June 2024 onward."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    target = _new_target(spark)
    loading.build_table(kpi, arrived_between(detail, None, _FIRST_RUN_OF_JUNE), target)
    before = materialize(checks.compute_control_totals(target.read())).alias("before")
    restated_days = loading.restate_late_days(
        kpi, detail, target, since=_FIRST_RUN_OF_JUNE
    )
    after = checks.compute_control_totals(target.read()).alias("after")
    return after.join(before, "day_dt", "left").select(
        "day_dt",
        col("day_dt").isin(restated_days).alias("touched"),
        "after.kpi_rows",
        col("before.strms").alias("strms_before"),
        col("after.strms").alias("strms_after"),
        col("before.duration_min_qty").alias("minutes_before"),
        col("after.duration_min_qty").alias("minutes_after"),
    )


def kpi_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day of a KPI table built at the start of June 2024 against the current feed."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    target = _new_target(spark)
    loading.build_table(kpi, arrived_between(detail, None, _FIRST_RUN_OF_JUNE), target)
    return checks.reconcile_with_feed(kpi, detail, target)


def ad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad minutes per hour of content by month, platform, episode type and subscription."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    return insights.ad_load(kpi.classified(detail))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPI subtotals for every combination of month, region, platform and episode type."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    return insights.compute_subtotals(kpi.summary(detail, insights.ROLLUP_RULES))


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top slices driving each large week-over-week change in daily streams."""
    kpi, detail = _load_kpi_inputs(spark, data_dir)
    with small_tasks(detail):
        return insights.explain_changes(kpi.summary(detail))


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each KPI rule in the active, previous and draft sheets."""
    return rule_review.validate_sheets(
        Feeds(spark, data_dir).rules, [ACTIVE_SHEET, PREVIOUS_SHEET, DRAFT_SHEET]
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic reclassified by switching from the previous sheet to the active one."""
    feeds = Feeds(spark, data_dir)
    kpi = DailyKpi.of(feeds)
    previous_sheet = load_kpi_rules(feeds.rules, PREVIOUS_SHEET)
    return rule_review.compare_sheet_classifications(
        kpi.enriched(feeds.detail), previous_sheet, kpi.sheet
    )
