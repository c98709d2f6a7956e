"""As-of joins between viewing data and network snapshots.

Viewing data is pre-aggregated by network and day or month, so the join input stays small even for hot networks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    max_by,
    struct,
    trunc,
    when,
)

from playtally.functions.columns import is_true, all_not_null
from playtally.functions.dates import month_id
from playtally.functions.measures import zero_if_null, sum_or_zero, sum_where
from playtally.functions.viewing import viewing_totals
from playtally.operators.filters import filter_days
from playtally.operators.graphs import find_ancestors
from playtally.operators.joins import lookup_join
from playtally.operators.periods import month_windows
from playtally.operators.snapshots import Snapshots
from playtally.sources.scratch import materialize
from playtally.sources.tables import Table

_LABELS = ("network_nm", "business_unit_nm")
_ATTRIBUTES = ("network_nm", "parent_network_id", "business_unit_nm")


def compute_daily_traffic(detail: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Count rows and streams per day and network, with the labels in effect on that day."""
    daily = detail.groupBy("day_dt", "network_id").agg(
        count("*").alias("row_cnt"), sum_or_zero("media_start_cnt").alias("strms")
    )
    labeled = snapshots.join_as_of(daily, "day_dt", _LABELS)
    return labeled.select(
        "day_dt", "network_id", "effective_date", *_LABELS, "row_cnt", "strms"
    )


def compute_monthly_traffic(
    detail: DataFrame, snapshots: Snapshots, first: date, last: date
) -> DataFrame:
    """Sum streams and seconds per month window and network, with the labels in effect at the window's start."""
    by_month = filter_days(detail, first, last).groupBy(
        month_id("day_dt").alias("month_id"), "network_id"
    )
    monthly = by_month.agg(*viewing_totals()).join(
        month_windows(detail.sparkSession, first, last), "month_id"
    )
    return snapshots.join_as_of(monthly, "window_start", _LABELS).select(
        "month_id",
        "network_id",
        "window_start",
        "window_end",
        "effective_date",
        *_LABELS,
        "strms",
        "seconds"
    )


def backfill(
    detail: DataFrame,
    snapshots: Snapshots,
    target: Table,
    first: date,
    last: date,
    months_per_write: int = 12,
) -> None:
    """Backfill the monthly network table for a date range, writing in batches of `months_per_write` months.

    Months whose stored window already covers the requested one are skipped, so an interrupted backfill resumes
    where it stopped. Partial months from an earlier run are recomputed over the extended window.
    """
    stored_windows = {}
    if target.exists():
        target.recover()
        window_rows = (
            target.read()
            .select("month_id", "window_start", "window_end")
            .distinct()
            .collect()
        )
        stored_windows = {month: (start, end) for month, start, end in window_rows}
    pending_windows = []
    for month, start, end in sorted(
        month_windows(detail.sparkSession, first, last).collect()
    ):
        stored_start, stored_end = stored_windows.get(month, (date.max, date.min))
        if start < stored_start or end > stored_end:
            pending_windows.append(
                (month, min(start, stored_start), max(end, stored_end))
            )
    for _, start, end in (
        window for window in pending_windows if window[0] in stored_windows
    ):
        target.replace(compute_monthly_traffic(detail, snapshots, start, end))
    new_windows = [
        window for window in pending_windows if window[0] not in stored_windows
    ]
    for offset in range(0, len(new_windows), months_per_write):
        months, starts, ends = zip(*new_windows[offset : offset + months_per_write])
        batch = compute_monthly_traffic(detail, snapshots, starts[0], ends[-1])
        target.load(batch.filter(col("month_id").isin(*months)))


def versions(detail: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Build each network's SCD Type 2 history, with total streams for each version's validity period.

    A version spans consecutive snapshots in which the network is present and unchanged. `valid_to` is exclusive.
    """
    by_network = Window.partitionBy("network_id").orderBy("effective_date")
    attributes = struct(*_ATTRIBUTES)
    is_consecutive = lag("next_date").over(by_network) == col("effective_date")
    is_same_version = is_true(is_consecutive) & lag(attributes).over(
        by_network
    ).eqNullSafe(attributes)
    versioned = (
        snapshots.rows.join(snapshots.periods(), "effective_date")
        .withColumn("began", when(~is_same_version, col("effective_date")))
        .withColumn("valid_from", F.max("began").over(by_network))
    )
    daily = detail.groupBy("day_dt", "network_id").agg(
        F.sum("media_start_cnt").alias("strms")
    )
    traffic = snapshots.with_effective_date(daily, "day_dt")
    return (
        versioned.join(traffic, ["network_id", "effective_date"], "left")
        .groupBy("network_id", "valid_from", *_ATTRIBUTES)
        .agg(
            max_by("next_date", "effective_date").alias("valid_to"),
            sum_or_zero("strms").alias("strms"),
        )
        .select("network_id", "valid_from", "valid_to", *_ATTRIBUTES, "strms")
    )


def compute_subtree_totals(detail: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Compute monthly streams and distinct visitors for each network's subtree, using the month-start hierarchy."""
    visitor_streams = materialize(
        detail.filter(all_not_null("day_dt"))
        .groupBy(
            trunc("day_dt", "month").alias("month"),
            col("network_id").alias("member_id"),
            "visitor_id",
        )
        .agg(F.sum("media_start_cnt").alias("strms"))
    )
    subtree_members = materialize(
        snapshots.with_effective_date(
            visitor_streams.select("month").distinct(), "month"
        )
        .join(_build_hierarchy_closure(snapshots), "effective_date")
        .select("month", "network_id", "member_id")
    )
    subtree_totals = (
        lookup_join(visitor_streams, subtree_members, ["month", "member_id"])
        .groupBy("month", "network_id")
        .agg(
            sum_where(col("member_id") == col("network_id"), "strms").alias(
                "own_strms"
            ),
            sum_or_zero("strms").alias("branch_strms"),
            count_distinct("visitor_id").alias("branch_visitors"),
        )
    )
    subtree_sizes = subtree_members.groupBy("month", "network_id").agg(
        count("*").alias("branch_networks")
    )
    measures = [
        zero_if_null(name).alias(name)
        for name in ("own_strms", "branch_strms", "branch_visitors")
    ]
    subtrees = subtree_sizes.join(subtree_totals, ["month", "network_id"], "left")
    return subtrees.select(
        month_id("month").alias("month_id"), "network_id", "branch_networks", *measures
    )


def _build_hierarchy_closure(snapshots: Snapshots) -> DataFrame:
    """Build a closure table per snapshot, pairing each `network_id` with itself and its descendants (`member_id`)."""

    def node_key(column: str) -> Column:
        return struct("effective_date", col(column).alias("id"))

    tree = snapshots.rows.select(
        node_key("network_id").alias("node"),
        node_key("parent_network_id").alias("parent"),
    )
    return find_ancestors(tree).select(
        "node.effective_date",
        col("ancestor.id").alias("network_id"),
        col("node.id").alias("member_id"),
    )
