"""Exact distinct visitor counts over rolling and cumulative windows.

Distinct counts are not additive, but first-visit counts are. Once each visit has the date of the visitor's previous
one, every metric here is a plain sum, and visitor rows are never duplicated across windows.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    months_between,
    posexplode,
    sequence,
    sort_array,
    trunc,
)

from playtally.functions.columns import is_true, all_not_null, integer_divide
from playtally.functions.dates import explode_date_range, month_id
from playtally.functions.measures import sum_positive, safe_divide, sum_where
from playtally.operators.catalog import with_series
from playtally.operators.filters import filter_days
from playtally.operators.ordered import rank_distinct_values

ACTIVE_WINDOWS = (1, 7, 28)
FREQUENCY_THRESHOLDS = (2, 3, 10)


def get_visit_days(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per key, visitor and day, with the previous visit date as `previous_dt`.

    The set collected per visitor is bounded by the number of days in the date range.
    """
    days = df.groupBy(*keys, "visitor_id").agg(
        sort_array(collect_set("day_dt")).alias("days")
    )
    visits = days.select("*", posexplode("days").alias("position", "day_dt"))
    return visits.select(
        *keys, "day_dt", get("days", col("position") - 1).alias("previous_dt")
    )


def compute_series_reach(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Count daily, month-to-date and first-time distinct visitors per series and day."""
    visits = get_visit_days(
        with_series(detail.filter(all_not_null("visitor_id", "day_dt")), content),
        ["series"],
    )
    month_start = trunc("day_dt", "month")
    daily_df = visits.groupBy("series", "day_dt").agg(
        count("*").alias("visitors"),
        count_if(~is_true(col("previous_dt") >= month_start)).alias("first_this_month"),
        count_if(isnull("previous_dt")).alias("new_visitors"),
    )
    mtd_visitors = F.sum("first_this_month").over(
        Window.partitionBy("series", month_start).orderBy("day_dt")
    )
    return daily_df.select(
        "series",
        "day_dt",
        "visitors",
        mtd_visitors.alias("mtd_visitors"),
        "new_visitors",
    )


def compute_series_frequency(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Count the visitors with at least 1, 2, 3 and 10 stream starts per month and series."""
    started_df = detail.filter(
        all_not_null("visitor_id", "day_dt") & (col("media_start_cnt") > 0)
    )
    starts = col("starts")
    return (
        with_series(started_df, content)
        .groupBy(month_id("day_dt").alias("month_id"), "series", "visitor_id")
        .agg(F.sum("media_start_cnt").alias("starts"))
        .groupBy("month_id", "series")
        .agg(
            F.sum(starts).alias("strms"),
            count("*").alias("reach"),
            *[
                count_if(starts >= threshold).alias(f"reach_{threshold}_plus")
                for threshold in FREQUENCY_THRESHOLDS
            ],
            avg(starts).alias("frequency"),
        )
    )


def count_active_visitors(detail: DataFrame, start: date, end: date) -> DataFrame:
    """Count distinct visitors in the trailing 1-, 7- and 28-day windows for each day from `start` through `end`."""
    max_days = max(ACTIVE_WINDOWS)
    visits = get_visit_days(
        filter_days(detail, start - timedelta(days=max_days - 1), end).filter(
            all_not_null("visitor_id")
        )
    )
    gap_days = least(datediff("day_dt", "previous_dt"), lit(max_days)).alias("absence")
    exploded_counts = (
        visits.groupBy("day_dt", gap_days)
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(max_days - 1))))
        .withColumn("day_dt", date_add("day_dt", "age"))
    )
    age = col("age")
    # Count only each visitor's first visit in a window: the previous visit must fall outside it.
    active_counts = [
        sum_where((age < days) & (age + col("absence") >= days), "count").alias(
            f"active_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    date_spine = detail.sparkSession.range(1).select(
        explode_date_range(lit(start), lit(end)).alias("day_dt")
    )
    days = filter_days(
        exploded_counts.unionByName(date_spine, allowMissingColumns=True), start, end
    )
    return (
        days.groupBy("day_dt")
        .agg(*active_counts)
        .withColumn("stickiness", safe_divide("active_1d", f"active_{max_days}d"))
    )


def compute_cohort_retention(detail: DataFrame) -> DataFrame:
    """Compute monthly retention and watch time for each cohort of visitors first seen in the same month."""
    visitor_months = (
        detail.filter(all_not_null("visitor_id", "day_dt"))
        .groupBy("visitor_id", trunc("day_dt", "month").alias("month"))
        .agg(sum_positive("duration_sec_qty").alias("seconds"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("visitor_id"))
        )
    )
    months_since = (
        months_between("month", "first_month").cast("int").alias("months_since")
    )
    cohorts = visitor_months.groupBy(
        month_id("first_month").alias("cohort_month"), months_since
    ).agg(count("*").alias("visitors"), F.sum("seconds").alias("seconds"))
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_month"))
    retention = (col("visitors") / cohort_size).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "visitors",
        cohort_size.alias("cohort_size"),
        retention,
        "seconds",
    )


def compute_viewing_deciles(
    detail: DataFrame, max_duration_sec: int = 86_400
) -> DataFrame:
    """Split each month's visitors into exact deciles by descending watch time, with each decile's share of the total.

    Visitors are not ranked individually. Those with equal totals are interchangeable, so it is enough to compute
    the rank range of each distinct total and split that range across the deciles.
    """
    totals = (
        detail.filter(
            all_not_null("visitor_id", "day_dt")
            & col("duration_sec_qty").between(1, max_duration_sec)
        )
        .groupBy(month_id("day_dt").alias("month_id"), "visitor_id")
        .agg(F.sum("duration_sec_qty").alias("total"))
    )
    audience_size = col("overall")
    decile = col("decile")
    rank_end = audience_size - col("below")
    rank_start = rank_end - col("ties")
    decile_range = sequence(
        *[
            integer_divide(rank * 10, audience_size).cast("int") + 1
            for rank in (rank_start, rank_end - 1)
        ]
    )
    decile_start, decile_end = (
        integer_divide(boundary * audience_size + 9, 10)
        for boundary in (decile - 1, decile)
    )
    visitor_count = least(rank_end, decile_end) - greatest(rank_start, decile_start)
    return (
        rank_distinct_values(totals, ["month_id"], "total")
        .withColumn("decile", explode(decile_range))
        .filter(visitor_count > 0)
        .groupBy("month_id", "decile")
        .agg(
            F.sum(visitor_count).alias("visitors"),
            F.sum(visitor_count * col("total")).alias("seconds"),
            F.min("total").alias("min_seconds"),
            F.max("total").alias("max_seconds"),
        )
        .withColumn(
            "share",
            col("seconds") / F.sum("seconds").over(Window.partitionBy("month_id")),
        )
    )
