"""Aggregations and ratios used in reports.

KPI measures follow SQL null semantics to distinguish missing data from zero.
Report totals treat nulls as zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from playtally.functions.columns import ColumnLike, as_column


def total_streams(start_count: ColumnLike) -> Column:
    """Sum the stream starts; return null if every row's count is null."""
    return F.sum(start_count)


def total_minutes(seconds: ColumnLike) -> Column:
    """Sum seconds and convert to minutes. Dividing after the sum keeps the result independent of row order."""
    return F.sum(as_column(seconds).cast("double")) / 60


def available_minutes(start_count: ColumnLike, length_seconds: ColumnLike) -> Column:
    """Sum video length in minutes, counting each row with at least one start exactly once."""
    return total_minutes(
        when(as_column(start_count) > 0, as_column(length_seconds)).otherwise(0)
    )


def zero_if_null(value: ColumnLike) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnLike) -> Column:
    """Sum all values, including negatives, treating nulls as zero."""
    return zero_if_null(F.sum(value))


def sum_where(condition: Column, value: ColumnLike) -> Column:
    return sum_or_zero(when(condition, as_column(value)))


def sum_positive(value: ColumnLike) -> Column:
    return sum_where(as_column(value) > 0, value)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator`, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def growth_rate(current: ColumnLike, prior: ColumnLike) -> Column:
    return safe_divide(as_column(current) - as_column(prior), prior)
