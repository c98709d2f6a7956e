"""Shared helpers for building column expressions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_to_multiple(value: ColumnLike, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return as_column(value) - pmod(value, lit(step))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null, in a form that supports Parquet predicate pushdown."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so Spark does not inline it into each downstream filter using it."""
    return explode(array(expr))
