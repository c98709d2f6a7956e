"""Daily and monthly incremental loads into catalog tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.functions import col, count

from playtally.functions.dates import timestamp_literal
from playtally.functions.measures import sum_or_zero
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.kpi.loading import run_daily_load, notices_table
from playtally.plans.reports.monthly import load_monthly_brand_totals
from playtally.sources.catalog_tables import CatalogTable
from playtally.sources.feeds import Feeds

REPORT_SCHEMA = """
    job_nm string, latest_before string, latest_after string, table_rows bigint, table_strms bigint, notice string
"""


@dataclass(frozen=True)
class WarehouseLoads:
    """Loads the daily KPI table and the monthly brand table. Each load resumes from its own latest partition."""

    feeds: Feeds
    kpi: DailyKpi
    daily_table: str
    monthly_table: str
    closed_days_only: bool = False

    def run(self, run_time: datetime) -> list[tuple]:
        """Run the loads due at `run_time` (UTC) and return one `REPORT_SCHEMA` row per table, loaded or not.

        `notice` is `warning` if the daily load detected missed days, `done` after any other daily load, and
        null if no notice was written.
        """
        daily = CatalogTable(self.feeds.spark, self.daily_table, "day_dt")
        monthly = CatalogTable(self.feeds.spark, self.monthly_table, "month_id")
        prev_latest_day = _get_latest_partition(daily)
        prev_latest_month = _get_latest_partition(monthly)
        notice = None
        if run_daily_load(
            self.kpi,
            self.feeds.detail,
            daily,
            run_time,
            closed_days_only=self.closed_days_only,
        ):
            notices = (
                notices_table(daily)
                .read()
                .filter(col("run_ts") == timestamp_literal(run_time))
            )
            missed = (
                notices.filter(
                    col("found_dt").cast("string").eqNullSafe(prev_latest_day)
                )
                .first()
                .missed_days
            )
            notice = "warning" if missed else "done"
        load_monthly_brand_totals(self.feeds.detail, monthly, run_time)
        return [
            ("daily", prev_latest_day, *_get_table_state(daily), notice),
            ("monthly", prev_latest_month, *_get_table_state(monthly), None),
        ]


def _get_latest_partition(table: CatalogTable) -> str | None:
    return max(table.loaded_partitions(), default=None)


def _get_table_state(table: CatalogTable) -> tuple[str | None, int, int]:
    totals = (
        table.read().agg(count("*"), sum_or_zero("strms")).first()
        if table.exists()
        else (0, 0)
    )
    return _get_latest_partition(table), *totals
