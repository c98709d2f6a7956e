"""Date, arrival-time and exclusion-list filters, written to allow predicate pushdown to the Parquet scan."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit

from playtally.functions.dates import local_date, local_midnight, timestamp_literal

# Exclusion filters treat null as this string, so nulls are kept unless a listed value or pattern matches it.
NULL_TEXT = "null"


def filter_days(
    df: DataFrame,
    first: date | None = None,
    last: date | None = None,
    column: str = "day_dt",
) -> DataFrame:
    """Keep rows with a non-null date from `first` to `last` inclusive. Both bounds are optional."""
    day = col(column)
    df = df.filter(day.isNotNull())
    if first is not None:
        df = df.filter(day >= first)
    return df if last is None else df.filter(day <= last)


def filter_event_days(
    events: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep events in the inclusive local date range and add `day_dt`. Bounds apply to the stored UTC timestamp."""
    event_ts = col("event_ts")
    events = events.filter(event_ts.isNotNull())
    if first is not None:
        events = events.filter(event_ts >= local_midnight(lit(first)))
    if last is not None:
        events = events.filter(event_ts < local_midnight(date_add(lit(last), 1)))
    return events.withColumn("day_dt", local_date(event_ts))


def arrived_between(
    df: DataFrame,
    since: datetime | None,
    before: datetime | None,
    column: str = "load_ts",
) -> DataFrame:
    """Keep rows that arrived between `since` (inclusive) and `before` (exclusive). Either bound may be None."""
    if since is not None:
        df = df.filter(col(column) >= timestamp_literal(since))
    return df if before is None else df.filter(col(column) < timestamp_literal(before))


def is_in_range_of(reference_df: DataFrame, column: str) -> Column:
    """Check whether `column` lies between the minimum and maximum of the same column in `reference_df`.

    Applying this before a join on an ID does not change the result. If IDs increase over time, it lets the scan
    skip old files.
    """
    return col(column).between(*reference_df.agg(F.min(column), F.max(column)).first())


def is_not_in(column: str, values: Sequence[str]) -> Column:
    """Return a NOT IN predicate that never evaluates to null."""
    not_in_values = ~col(column).isin(list(values))
    return (
        col(column).isNotNull() & not_in_values
        if NULL_TEXT in values
        else col(column).isNull() | not_in_values
    )


def is_not_like(column: str, pattern: str) -> Column:
    """Return a NOT LIKE predicate that never evaluates to null."""
    value = coalesce(column, lit(NULL_TEXT))
    # Most values lack the pattern's longest literal substring, so checking for it first avoids a regex match.
    longest_literal = max(re.split(r"[%_\\]", pattern), key=len)
    return ~(value.contains(longest_literal) & value.like(pattern))


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.filter(is_not_in(column, values))


def exclude_like(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Drop rows that match any LIKE pattern, where `%` matches any sequence of characters and `_` exactly one."""
    for pattern in patterns:
        df = df.filter(is_not_like(column, pattern))
    return df


@dataclass(frozen=True)
class Exclusions:
    """Rules for excluding clickstream traffic from the KPIs. Brand patterns are named so the audit can report them."""

    partners: Sequence[str] = ("blocked_partner", "-")
    suites: Sequence[str] = ("suite_blocked",)
    brand_patterns: dict[str, str] = field(
        default_factory=lambda: {
            "news_brand": "news_site_%",
            "sports_brand": "%sports_site_%",
        }
    )

    def tests(self) -> dict[str, Column]:
        """Map each exclusion reason, in order of precedence, to a predicate that is true for rows it keeps."""
        return {
            "partner": is_not_in("v32_video_partner_cd", self.partners),
            "suite": is_not_in("v9_rsid", self.suites),
            **{
                name: is_not_like("v1_brand_nm", pattern)
                for name, pattern in self.brand_patterns.items()
            },
        }

    def apply(self, detail: DataFrame) -> DataFrame:
        for keep_condition in self.tests().values():
            detail = detail.filter(keep_condition)
        return detail
