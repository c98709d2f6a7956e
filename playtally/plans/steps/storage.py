"""Examples of reads, appends, inserts, incremental loads and exports using the clickstream or its aggregates."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import HISTORY_END, HISTORY_START, RUN_DAY
from playtally.functions.viewing import viewing_totals
from playtally.operators.filters import filter_days
from playtally.operators.loads import ONE_DAY, load_days, load_months
from playtally.operators.periods import monthly_totals
from playtally.plans.reports.daily_tables import clickstream_titles
from playtally.sources.csv_folders import export_csv, read_csv
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path
from playtally.sources.sql import materialize, read_query, store_query_result
from playtally.sources.tables import Table

SUITE_DAYS_SQL = """
    SELECT day_dt, v9_rsid, count(*) AS row_cnt, sum(media_start_cnt) AS strms, max(load_ts) AS last_load_ts
    FROM IDENTIFIER(:source)
    WHERE day_dt BETWEEN :first_day AND :last_day
    GROUP BY day_dt, v9_rsid
"""

_NEW_YEAR = date(2024, 1, 1)
_BEFORE_AND_AFTER_NEW_YEAR = ((None, _NEW_YEAR - ONE_DAY), (_NEW_YEAR, None))


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    name = f"feed_{uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def _compute_daily_partner_totals(
    detail: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    return (
        filter_days(detail, first, last)
        .groupBy("day_dt", "v32_video_partner_cd")
        .agg(*viewing_totals())
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clickstream with its declared schema."""
    return Feeds(spark, data_dir).detail


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and streams per day and report suite using SQL parameterized by table and date range."""
    with _temp_view(Feeds(spark, data_dir).detail) as view:
        return read_query(
            spark,
            SUITE_DAYS_SQL,
            {"source": view, "first_day": HISTORY_START, "last_day": HISTORY_END},
        )


def sql_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of daily suite totals for 2023, then insert 2024 using the same SQL."""
    target = Table(spark, scratch_path(spark, "suite_days"))
    with _temp_view(Feeds(spark, data_dir).detail) as view:
        for call_number, year in enumerate((2023, 2024), start=1):
            parameters = {
                "source": view,
                "first_day": date(year, 1, 1),
                "last_day": date(year, 12, 31),
            }
            store_query_result(SUITE_DAYS_SQL, parameters, target, call_number)
    return target.read()


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily partner totals in two batches, the first of which creates the table."""
    target = Table(spark, scratch_path(spark, "partner_days"), "day_dt")
    for date_range in _BEFORE_AND_AFTER_NEW_YEAR:
        target.append(
            _compute_daily_partner_totals(Feeds(spark, data_dir).detail, *date_range)
        )
    return target.read()


def create_or_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily partner totals in two batches: the first must create the table, the second requires it to exist."""
    target = Table(spark, scratch_path(spark, "partner_days"))
    for batch, date_range in enumerate(_BEFORE_AND_AFTER_NEW_YEAR):
        materialize(
            _compute_daily_partner_totals(Feeds(spark, data_dir).detail, *date_range),
            target,
            first=batch == 0,
        )
    return target.read()


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily partner totals after two incremental loads of closed days only, with a three-day lookback."""
    detail = Feeds(spark, data_dir).detail
    target = Table(spark, scratch_path(spark, "partner_days"), "day_dt")
    for run_day in (date(2024, 6, 1), RUN_DAY):
        load_days(
            target,
            lambda first, last: _compute_daily_partner_totals(detail, first, last),
            initial_start=HISTORY_START,
            through=run_day - ONE_DAY,
            lookback_days=3,
        )
    return target.read()


def incremental_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly partner totals after a mid-month load and a catch-up load of the months closed since."""
    detail = Feeds(spark, data_dir).detail
    target = Table(spark, scratch_path(spark, "partner_months"), "month_id")

    def build(first: date | None, last: date | None) -> DataFrame:
        return monthly_totals(
            _compute_daily_partner_totals(detail, first, last),
            ["v32_video_partner_cd"],
            ["strms", "seconds"],
        )

    for run_day in (date(2024, 2, 15), RUN_DAY):
        load_months(target, build, run_day)
    return target.read()


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip monthly totals per raw title through a CSV export, preserving line breaks in titles."""
    report_df = monthly_totals(
        clickstream_titles(Feeds(spark, data_dir).detail),
        ["title"],
        ["strms", "seconds"],
    )
    path = scratch_path(spark, "title_months")
    export_csv(report_df, path)
    return read_csv(spark, path, report_df.schema)
