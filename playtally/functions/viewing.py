"""Shared business definitions that must be consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, when

from playtally.functions.columns import ColumnLike, as_column, is_true
from playtally.functions.measures import sum_or_zero

FULL_EPISODES = "Full Episodes"
CLIPS = "Clips"
LIVE = "Live"

# Players send a heartbeat at least every ten minutes; a longer interval indicates a stuck timer.
MAX_HEARTBEAT_SECONDS = 600
FIRST_RUN_DAYS = 35


def is_live(category: ColumnLike) -> Column:
    return as_column(category).eqNullSafe(LIVE)


def is_repeat(view_date: ColumnLike, air_date: ColumnLike) -> Column:
    """Return whether a view falls after the episode's first-run window, or null if the air date is null."""
    return datediff(view_date, air_date) > FIRST_RUN_DAYS


def is_valid_heartbeat(watched_seconds: ColumnLike) -> Column:
    """Return whether an event's watch time is within the range a working player can report."""
    return as_column(watched_seconds).between(1, MAX_HEARTBEAT_SECONDS)


def normalize_account_id(registration_id: ColumnLike) -> Column:
    """Return the account id, or null for the empty string and "0" that players send when not signed in."""
    registration_id = as_column(registration_id)
    return when(~registration_id.isin("", "0"), registration_id)


def qualified_view(
    live: ColumnLike,
    seconds: ColumnLike,
    length: ColumnLike,
    percent: int = 10,
    live_seconds: int = 600,
) -> Column:
    """Return whether watch time exceeds `percent` of an on-demand video's length, or `live_seconds` for live video."""
    seconds = as_column(seconds)
    length = as_column(length)
    exceeds_threshold = (
        seconds.cast("decimal(20, 0)") * 100 > length.cast("decimal(20, 0)") * percent
    )
    return is_true(
        when(as_column(live), seconds > live_seconds).otherwise(
            (length > 0) & exceeds_threshold
        )
    )


def viewing_totals() -> list[Column]:
    """Return the `strms` and `seconds` aggregate expressions for grouped clickstream rows."""
    return [
        sum_or_zero("media_start_cnt").alias("strms"),
        sum_or_zero("duration_sec_qty").alias("seconds"),
    ]
