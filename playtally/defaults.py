"""Default reporting period for the built-in queries. The underlying jobs take dates as arguments."""

from datetime import date, datetime, time

HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2024, 6, 30)
RUN_DAY = date(2024, 7, 1)


def scheduled_run_time(day: date) -> datetime:
    """Return the day's scheduled run time in UTC, by which most of the previous day's feed has arrived."""
    return datetime.combine(day, time(12))
