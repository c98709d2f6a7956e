"""Column expressions for dates, month ids and timestamps.

Timestamps are TIMESTAMP_NTZ values in UTC, and a month id is an integer in yyyymm format.
All results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    convert_timezone,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    expr,
    from_utc_timestamp,
    last_day,
    least,
    lit,
    make_date,
    raise_error,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
)

from playtally.functions.columns import (
    ColumnLike,
    as_column,
    floor_to_multiple,
    integer_divide,
)

BROADCAST_ZONE = "America/New_York"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def iso_date(day: ColumnLike) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return as_column(day).cast("string")


def try_parse_date(text: ColumnLike) -> Column:
    """Parse a year-month-day string with optional zero padding; return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: ColumnLike) -> Column:
    """Parse a date like `try_parse_date`, but fail the job on invalid non-null input."""
    text = as_column(text)
    parse_error = raise_error(concat(lit("Not a year-month-day date: "), text))
    return when(text.isNotNull(), coalesce(try_parse_date(text), parse_error))


def day_offsets(day: ColumnLike) -> dict[str, Column]:
    """Return the relative dates and month-start flag that loads use for a run day, as a `withColumns` mapping."""
    return {
        "yesterday_dt": date_sub(day, 1),
        "day_before_dt": date_sub(day, 2),
        "next_dt": date_add(day, 1),
        "is_month_start": dayofmonth(day) == 1,
    }


def explode_date_range(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive, or no rows if the range is empty."""
    start_date = as_column(start_date)
    end_date = as_column(end_date)
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def month_id(day: ColumnLike) -> Column:
    return F.year(day) * 100 + F.month(day)


def month_id_year(month: ColumnLike) -> Column:
    return integer_divide(month, 100).cast("int")


def month_id_month(month: ColumnLike) -> Column:
    return (as_column(month) % 100).cast("int")


def month_first_day(month: ColumnLike) -> Column:
    """Return the first day of the month, or null if the month id is not a valid six-digit yyyymm."""
    year = month_id_year(month)
    month_num = month_id_month(month)
    return when(
        year.between(1000, 9999) & month_num.between(1, 12),
        make_date(year, month_num, lit(1)),
    )


def month_id_sub(month: ColumnLike, num_months: Column | int) -> Column:
    """Subtract `num_months` (which may be negative) from a month id; return null if its month is not 1 to 12."""
    month_num = month_id_month(month)
    month_index = month_id_year(month) * 12 + month_num - 1 - num_months
    return when(
        month_num.between(1, 12),
        integer_divide(month_index, 12) * 100 + month_index % 12 + 1,
    ).cast("int")


def next_month_window(day: ColumnLike, max_date: ColumnLike) -> Column:
    """Return the bounds of the month after `day`, capped at `max_date`, as a struct of dates and ISO strings.

    The result is null if that month starts after `max_date`.
    """
    start = add_months(trunc(day, "month"), 1)
    end = least(last_day(start), max_date)
    window = struct(
        start.alias("start_dt"),
        end.alias("end_dt"),
        iso_date(start).alias("start_iso"),
        iso_date(end).alias("end_iso"),
    )
    return when(start <= as_column(max_date), window)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a UTC timestamp literal. Naive datetimes are treated as UTC, and dates as midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def utc_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def utc_month_id(timestamp: ColumnLike) -> Column:
    return month_id(utc_date(timestamp))


def local_date(timestamp: ColumnLike, time_zone: str = BROADCAST_ZONE) -> Column:
    """Convert a UTC timestamp to its calendar date in `time_zone`, accounting for daylight saving time."""
    # Unlike `convert_timezone`, this resolves the time zone once rather than per row.
    local_ts = from_utc_timestamp(timestamp_micros(epoch_micros(timestamp)), time_zone)
    return from_epoch_micros(unix_micros(local_ts)).cast("date")


def local_midnight(day: ColumnLike, time_zone: str = BROADCAST_ZONE) -> Column:
    """Return the UTC timestamp at which `day` starts in `time_zone`."""
    return convert_timezone(
        lit(time_zone), lit("UTC"), as_column(day).cast("timestamp_ntz")
    )


def epoch_micros(timestamp: ColumnLike) -> Column:
    return integer_divide(
        as_column(timestamp) - timestamp_literal(_EPOCH), interval(_MICROSECOND)
    )


def from_epoch_micros(micros: ColumnLike) -> Column:
    return timestamp_literal(_EPOCH) + as_column(micros) * interval(_MICROSECOND)


def elapsed_millis(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole milliseconds from `start` to `end`."""
    return integer_divide(
        as_column(end) - as_column(start), interval(timedelta(milliseconds=1))
    )


def time_bucket_start(timestamp: ColumnLike, bucket_width: timedelta) -> Column:
    """Return the start of the fixed-width UTC time bucket containing `timestamp`, in epoch microseconds."""
    return floor_to_multiple(epoch_micros(timestamp), bucket_width // _MICROSECOND)


def time_bucket_index(timestamp: ColumnLike, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width UTC time bucket containing `timestamp`; bucket 0 starts at the Unix epoch."""
    return integer_divide(
        time_bucket_start(timestamp, bucket_width), bucket_width // _MICROSECOND
    )
