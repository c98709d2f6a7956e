"""KPI table loads: full builds, daily incremental loads and restatement of days with late-arriving data."""

from contextlib import ExitStack
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playtally.operators.filters import arrived_between, filter_days
from playtally.operators.joins import small_tasks
from playtally.operators.loads import (
    ONE_DAY,
    parse_partition_dates,
    load_days,
    get_loaded_days,
)
from playtally.plans.kpi.daily import DailyKpi
from playtally.sources.catalog_tables import CatalogTable, Target
from playtally.sources.frames import create_small_df
from playtally.sources.tables import Table

NOTICE_SCHEMA = """
    run_ts timestamp_ntz, found_dt date, reached_dt date, missed_days int, warning boolean, message string
"""


def kpi_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by="day_dt")


def notices_table(target: Target) -> Target:
    """Return the notices table stored alongside the target, with one row per load run for email or alerting."""
    if isinstance(target, CatalogTable):
        return CatalogTable(target.spark, f"{target.name}_notices")
    return Table(target.spark, f"{target.path}/_monitoring/notices")


def build_table(kpi: DailyKpi, detail: DataFrame, target: Table) -> None:
    """Compute and write every day from the start date onward, overwriting existing partitions in that range."""
    with kpi.split_by_popularity(detail) as job:
        if stale_days := [
            day
            for day in parse_partition_dates(target.partitions())
            if day >= kpi.settings.start
        ]:
            target.replace(
                job.summary(filter_days(detail, last=max(stale_days))), stale_days
            )
        target.load(
            job.summary(
                filter_days(detail, max(stale_days) + ONE_DAY if stale_days else None)
            )
        )


def load_new_days(
    kpi: DailyKpi,
    detail: DataFrame,
    target: Target,
    through: date | None = None,
    lookback_days: int = 0,
    run_day: date | None = None,
) -> bool:
    """Load the days after the table's latest and return whether there was any work. `run_day` populates `run_dt`."""
    with ExitStack() as stack:

        def build_batch(first: date | None, last: date | None) -> DataFrame:
            batch = filter_days(detail, first, last)
            stack.enter_context(small_tasks(batch))
            join_strategy = (
                kpi.split_by_popularity
                if first == kpi.settings.start
                else kpi.narrowed_to
            )
            job = stack.enter_context(join_strategy(batch))
            return _with_run_date(job.summary(batch), run_day)

        return load_days(
            target,
            build_batch,
            initial_start=kpi.settings.start,
            through=through,
            lookback_days=lookback_days,
        )


def run_daily_load(
    kpi: DailyKpi,
    detail: DataFrame,
    target: Target,
    run_time: datetime,
    *,
    closed_days_only: bool = False,
    lookback_days: int = 0,
) -> bool:
    """Run the scheduled incremental load and write a notice.

    Reads rows that arrived before `run_time` (UTC) and adds `run_dt` to the output. Loaded days are treated as final,
    so set `closed_days_only` if the feed contains a partial current day or misdated rows. For late-arriving data,
    set `lookback_days` or restate the affected days. The run is skipped if the latest loaded day is yesterday and
    there is no lookback. Returns whether a notice was written.
    """
    yesterday = run_time.date() - ONE_DAY
    watermark = get_latest_loaded_day(target)
    if watermark == yesterday and not lookback_days:
        return False
    available = arrived_between(detail, None, run_time)
    through = yesterday if closed_days_only else None
    load_new_days(kpi, available, target, through, lookback_days, run_time.date())
    write_notice(target, run_time, watermark)
    return True


def get_latest_loaded_day(target: Target) -> date | None:
    """Return the latest loaded day, the watermark after which the next load resumes."""
    target.recover()
    return max(get_loaded_days(target), default=None)


def write_notice(
    target: Target, run_time: datetime, previous_watermark: date | None
) -> None:
    """Record the watermark before and after a run. Warn if days were missed or the watermark is in the future."""
    watermark = get_latest_loaded_day(target)
    run_day = run_time.date()
    missed_days = (
        max((run_day - previous_watermark).days - 2, 0) if previous_watermark else 0
    )
    is_future = watermark is not None and watermark > run_day
    message = (
        f"{target} now reaches {watermark}."
        if watermark
        else f"{target} is still empty."
    )
    if missed_days:
        message += (
            f" Earlier runs missed {missed_days} day(s); check them and the feed."
        )
    if is_future:
        message += " That is in the future, so loads will skip the days until then; rebuild it from a corrected feed."
    notice = (
        run_time,
        previous_watermark,
        watermark,
        missed_days,
        missed_days > 0 or is_future,
        message,
    )
    notices_table(target).append(create_small_df(target.spark, [notice], NOTICE_SCHEMA))


def restate_late_days(
    kpi: DailyKpi,
    detail: DataFrame,
    target: Table,
    since: datetime,
    run_day: date | None = None,
) -> list[str]:
    """Fully recompute each day with in-scope rows that arrived at or after `since`.

    No other day is read in full or rewritten. Pass `run_day` for a table maintained by `run_daily_load`, which has
    a `run_dt` column. Returns the restated days.
    """
    affected_days = target.partitions_of(
        kpi.counted(arrived_between(detail, since, None))
    )
    if affected_days:
        batch = detail.filter(col("day_dt").isin(parse_partition_dates(affected_days)))
        with small_tasks(batch), kpi.narrowed_to(batch) as job:
            target.replace(_with_run_date(job.summary(batch), run_day))
    return affected_days


def _with_run_date(df: DataFrame, run_day: date | None) -> DataFrame:
    return df.withColumn("run_dt", lit(run_day)) if run_day else df
