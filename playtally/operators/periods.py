"""Calendar reports over measures pre-aggregated by day or month.

Window partitions here hold at most one row per day, so their size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, greatest, last_day, least, lit, trunc

from playtally.functions.dates import month_id, month_id_month, month_id_year
from playtally.functions.measures import sum_or_zero
from playtally.operators.filters import filter_days
from playtally.operators.loads import end_of_prior_month


def month_windows(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per calendar month from `start` through `end`, clipping the first and last to that range."""
    num_months = (
        (end.year - start.year) * 12 + end.month - start.month + 1
        if start <= end
        else 0
    )
    month_start = add_months(lit(start.replace(day=1)), col("id").cast("int"))
    return spark.range(num_months, numPartitions=1).select(
        month_id(month_start).alias("month_id"),
        greatest(month_start, lit(start)).alias("window_start"),
        least(last_day(month_start), lit(end)).alias("window_end"),
    )


def monthly_totals(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum daily measures by `month_id` and `keys`."""
    grouped = daily_df.groupBy(month_id("day_dt").alias("month_id"), *keys)
    return grouped.agg(*[sum_or_zero(measure).alias(measure) for measure in measures])


def month_to_date(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add `mtd_<measure>`, the key's total from the first of the month through the row's day."""
    mtd_window = Window.partitionBy(*keys, trunc("day_dt", "month")).orderBy("day_dt")
    return daily_df.withColumns(
        {f"mtd_{measure}": F.sum(measure).over(mtd_window) for measure in measures}
    )


def year_over_year(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return monthly totals with `prior_<measure>` for the same month a year earlier, null if it had no rows."""
    month_window = Window.partitionBy(*keys, month_id_month("month_id")).orderBy(
        month_id_year("month_id")
    )
    prior_year_window = month_window.rangeBetween(-1, -1)
    prior_year_cols = {
        f"prior_{measure}": F.sum(measure).over(prior_year_window)
        for measure in measures
    }
    return monthly_totals(daily_df, keys, measures).withColumns(prior_year_cols)


def filter_prior_month(df: DataFrame, run_date: date) -> DataFrame:
    """Filter to the calendar month before the month of `run_date`."""
    month_end = end_of_prior_month(run_date)
    return filter_days(df, month_end.replace(day=1), month_end)


def filter_closed_months(df: DataFrame, run_date: date) -> DataFrame:
    """Filter to all months before the month of `run_date`."""
    return filter_days(df, last=end_of_prior_month(run_date))
