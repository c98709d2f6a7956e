"""Reconciliation of the stored KPI table against the current feed and rules."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from playtally.functions.columns import is_true
from playtally.functions.measures import sum_positive, sum_or_zero
from playtally.operators.filters import filter_days
from playtally.operators.loads import parse_partition_dates
from playtally.plans.kpi.daily import (
    KPI_KEYS,
    KPI_MEASURES,
    RULE_KEYS,
    DailyKpi,
    summed_measures,
)
from playtally.sources.scratch import materialize
from playtally.sources.tables import Table

# Floating-point minute totals vary slightly with summation order.
_RELATIVE_TOLERANCE = 1e-12


def compute_control_totals(kpi_df: DataFrame) -> DataFrame:
    """Return the row count and summed measures per day, for comparing two snapshots of the table."""
    return kpi_df.groupBy("day_dt").agg(
        count("*").alias("kpi_rows"), *summed_measures()
    )


def reconcile_with_feed(
    kpi: DailyKpi, detail: DataFrame, target: Table, start: date | None = None
) -> DataFrame:
    """Count missing, surplus and changed rows per day, from `start` through the table's latest day.

    Late-arriving playback data shows up as missing and changed rows, a duplicate append as surplus rows, and an
    edited rule or catalog entry as all three.
    """
    days = [
        day
        for day in parse_partition_dates(target.partitions())
        if start is None or day >= start
    ]
    playback = filter_days(detail, start, max(days)) if days else detail.limit(0)
    with kpi.split_by_popularity(playback) as job:
        return materialize(_count_differences(target.read(days), job.summary(playback)))


def _count_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    combined = _prefix_measures(stored, "stored").unionByName(
        _prefix_measures(expected, "feed"), allowMissingColumns=True
    )
    sums = [
        F.sum(name).alias(name) for name in combined.columns if name not in KPI_KEYS
    ]
    groups = combined.groupBy("day_dt", *_packed_keys(combined)).agg(*sums)

    in_both = isnotnull("stored_rows") & isnotnull("feed_rows")
    daily = groups.groupBy("day_dt").agg(
        sum_or_zero("stored_rows").alias("kpi_rows"),
        count_if(isnull("stored_rows")).alias("missing_rows"),
        sum_positive(col("stored_rows") - in_both.cast("int")).alias("surplus_rows"),
        count_if(in_both & ~reduce(and_, map(_measure_matches, KPI_MEASURES))).alias(
            "changed_rows"
        ),
        *[sum_or_zero(name).alias(name) for name in ("stored_strms", "feed_strms")],
    )
    return daily.withColumn(
        "is_current", greatest("missing_rows", "surplus_rows", "changed_rows") == 0
    )


def _packed_keys(kpi_df: DataFrame) -> list[Column | str]:
    """Return the rule keys with strings length-prefixed and concatenated, for the same groups in a smaller shuffle."""
    string_keys = [
        key for key, dtype in kpi_df.select(*RULE_KEYS).dtypes if dtype == "string"
    ]
    parts = [
        part
        for key in string_keys
        for part in (ifnull(octet_length(key), lit(-1)).cast("string"), key)
    ]
    return [
        concat_ws(":", *parts),
        *(key for key in RULE_KEYS if key not in string_keys),
    ]


def _prefix_measures(kpi_df: DataFrame, prefix: str) -> DataFrame:
    measures = [col(measure).alias(f"{prefix}_{measure}") for measure in KPI_MEASURES]
    return kpi_df.select(*KPI_KEYS, lit(1).alias(f"{prefix}_rows"), *measures)


def _measure_matches(measure: str) -> Column:
    stored = col(f"stored_{measure}")
    expected = col(f"feed_{measure}")
    return stored.eqNullSafe(expected) | is_true(
        F.abs(stored - expected) <= _RELATIVE_TOLERANCE * F.abs(expected)
    )
