"""Incremental table loads. The high-water mark comes from the table's partitions; there is no other state."""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, datediff, isnull, lit, when

from playtally.functions.dates import month_id, try_parse_date
from playtally.sources.catalog_tables import Target
from playtally.sources.tables import NULL_PARTITION

# Builds a table's rows for an inclusive date range; None leaves that end unbounded.
RangeBuilder = Callable[[date | None, date | None], DataFrame]

ONE_DAY = timedelta(days=1)

logger = logging.getLogger(__name__)


def is_month_start(day: date) -> bool:
    return day.day == 1


def end_of_prior_month(day: date) -> date:
    return day.replace(day=1) - ONE_DAY


def start_of_next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def parse_partition_dates(partitions: Iterable[str]) -> list[date]:
    return [date.fromisoformat(day) for day in partitions if day != NULL_PARTITION]


def get_loaded_days(table: Target) -> list[date]:
    """Return the fully loaded dates of a table partitioned by day."""
    return parse_partition_dates(table.loaded_partitions())


def get_loaded_months(table: Target) -> list[date]:
    """Return the first day of each fully loaded month of a table partitioned by month id."""
    return sorted(
        date(*divmod(int(month), 100), 1)
        for month in table.loaded_partitions()
        if month != NULL_PARTITION
    )


def load_days(
    table: Target,
    build: RangeBuilder,
    *,
    initial_start: date | None = None,
    through: date | None = None,
    lookback_days: int = 0,
) -> bool:
    """Load all days after the table's latest partition in one query, and return whether a load ran.

    A missing or empty table starts at `initial_start`. A positive `lookback_days` also reloads that many of
    the latest loaded days to pick up late-arriving rows.
    """
    table.recover()
    loaded_days = get_loaded_days(table)
    if loaded_days and max(loaded_days) > (through or date.max):
        logger.warning(
            "%s already reaches %s, so no load will add the days before that",
            table,
            max(loaded_days),
        )
    if loaded_days and not lookback_days and max(loaded_days) >= (through or date.max):
        return False
    start_date = (
        max(loaded_days) + timedelta(days=1 - lookback_days)
        if loaded_days
        else initial_start
    )
    if start_date is not None and through is not None and start_date > through:
        return False
    if reload_days := [
        day for day in loaded_days if start_date <= day <= (through or date.max)
    ]:
        logger.info("Redoing the last %d day(s) of %s", len(reload_days), table)
        table.replace(
            build(max(start_date, initial_start or start_date), max(reload_days)),
            reload_days,
        )
        load_days(table, build, through=through)
    else:
        logger.info(
            "Loading %s from %s through %s",
            table,
            start_date or "the first day",
            through or "the last day",
        )
        table.load(build(start_date, through))
    return True


def load_months(table: Target, build: RangeBuilder, run_date: date) -> bool:
    """Load all closed months after the table's latest partition, and return whether a load ran."""
    table.recover()
    loaded_months = get_loaded_months(table)
    start_date = start_of_next_month(max(loaded_months)) if loaded_months else None
    end_date = end_of_prior_month(run_date)
    if start_date is not None and start_date > end_date:
        return False
    logger.info(
        "Loading %s from %s through %s",
        table,
        start_date or "the first month",
        end_date,
    )
    table.load(build(start_date, end_date))
    return True


def _parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Select a date or string column as `day`. Strings are parsed first, as unpadded dates sort incorrectly."""
    is_string = dict(df.dtypes)[column] == "string"
    return df.select(
        (try_parse_date(column) if is_string else col(column).cast("date")).alias("day")
    )


def get_latest_date(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's maximum date and the number of rows without a valid date."""
    return _parse_date_column(df, column).agg(
        F.max("day").alias("latest_dt"), count_if(isnull("day")).alias("undated_rows")
    )


def latest_month(df: DataFrame, column: str = "month_id") -> DataFrame:
    """Return one row with the column's maximum month id."""
    return df.agg(F.max(column).alias("latest_month_id"))


def compute_freshness(
    tables: Mapping[str, tuple[DataFrame, str]], run_date: date
) -> DataFrame:
    """Report how far each table lags the day before `run_date`. `tables` maps names to (DataFrame, date column)."""
    latest_dfs = [
        get_latest_date(*table).withColumn("table_nm", lit(name))
        for name, table in tables.items()
    ]
    days_behind = datediff(lit(run_date - ONE_DAY), "latest_dt")
    status = (
        when(days_behind == 0, "current")
        .when(days_behind == 1, "due")
        .when(days_behind > 1, "behind")
        .when(days_behind < 0, "ahead")
        .otherwise("empty")
    )
    return reduce(DataFrame.unionByName, latest_dfs).select(
        "table_nm",
        "latest_dt",
        month_id("latest_dt").alias("latest_month_id"),
        days_behind.alias("days_behind"),
        date_add("latest_dt", 1).alias("next_start_dt"),
        status.alias("status"),
        "undated_rows",
    )
