"""Monthly tables and CSV extracts.

The `deliver_` and `load_` jobs write output only on the first day of a month and return whether they did so.
"""

from contextlib import ExitStack
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from playtally.functions.columns import is_true
from playtally.functions.dates import month_id, month_id_month, month_id_year
from playtally.functions.measures import growth_rate, sum_or_zero, sum_where
from playtally.functions.viewing import viewing_totals
from playtally.operators.catalog import DETAIL_GUID, get_videos, with_video_metadata
from playtally.operators.filters import arrived_between, filter_days
from playtally.operators.joins import (
    enable_bloom_filters,
    materialize_filtered_lookup,
    small_tasks,
)
from playtally.operators.loads import end_of_prior_month, is_month_start, load_months
from playtally.operators.periods import (
    filter_closed_months,
    filter_prior_month,
    year_over_year,
)
from playtally.sources.catalog_tables import Target
from playtally.sources.csv_folders import export_csv
from playtally.sources.tables import Table

EPISODE_YOY_SCHEMA = """
    month_id int, series string, is_repeat boolean, strms bigint, seconds bigint, prior_strms bigint,
    prior_seconds bigint, strms_change double
"""
BRAND_EXTRACT_SCHEMA = """
    month_id int, v1_brand_nm string, year_nbr int, month_nbr int, mobile_strms bigint, desktop_strms bigint,
    ott_strms bigint, other_strms bigint, strms_3m bigint
"""
LATE_NIGHT_SCHEMA = """
    month_id int, video_guid string, series string, title string, category string, air_dt date, strms bigint,
    seconds bigint, visitors bigint
"""

_DEVICE_COLUMNS = {
    "Mobile": "mobile_strms",
    "Desktop": "desktop_strms",
    "OTT": "ott_strms",
}


def _month_column() -> Column:
    return month_id("day_dt").alias("month_id")


def _distinct_visitor_count() -> Column:
    return count_distinct("visitor_id").alias("visitors")


def compute_episodes_year_over_year(consumption: DataFrame) -> DataFrame:
    """Compare each series' monthly totals year over year, from daily full-episode consumption."""
    with_prior_year = year_over_year(
        consumption, ["series", "is_repeat"], ["strms", "seconds"]
    )
    return with_prior_year.withColumn(
        "strms_change", growth_rate("strms", "prior_strms")
    )


def compute_monthly_brand_totals(detail: DataFrame) -> DataFrame:
    """Aggregate streams, seconds and visitors by month and site brand."""
    return detail.groupBy(_month_column(), "v1_brand_nm").agg(
        *viewing_totals(), _distinct_visitor_count()
    )


def load_monthly_brand_totals(
    detail: DataFrame, target: Target, run_time: datetime
) -> bool:
    """Load missing closed months into the brand table, using rows that arrived before `run_time`."""
    run_day = run_time.date()
    arrived_rows = arrived_between(detail, None, run_time)
    with ExitStack() as load_scope:

        def build(first: date | None, last: date | None) -> DataFrame:
            rows_in_range = filter_days(arrived_rows, first, last)
            load_scope.enter_context(small_tasks(rows_in_range))
            return compute_monthly_brand_totals(rows_in_range).withColumn(
                "run_dt", lit(run_day)
            )

        return is_month_start(run_day) and load_months(target, build, run_day)


def build_brand_extract(detail: DataFrame, run_day: date) -> DataFrame:
    """Aggregate streams by closed month and brand, pivoted by device class, with a trailing three-month total."""
    device = col("device_type_nm")
    device_conditions = {
        column: device == name for name, column in _DEVICE_COLUMNS.items()
    }
    device_conditions["other_strms"] = ~is_true(device.isin(*_DEVICE_COLUMNS))
    monthly = (
        filter_closed_months(detail, run_day)
        .groupBy(_month_column(), "v1_brand_nm")
        .agg(
            *[
                sum_where(condition, "media_start_cnt").alias(column)
                for column, condition in device_conditions.items()
            ]
        )
    )
    year = month_id_year("month_id")
    month = month_id_month("month_id")
    three_month_window = (
        Window.partitionBy("v1_brand_nm").orderBy(year * 12 + month).rangeBetween(-2, 0)
    )
    return monthly.select(
        "month_id",
        "v1_brand_nm",
        year.alias("year_nbr"),
        month.alias("month_nbr"),
        *device_conditions,
        F.sum(sum(map(col, device_conditions)))
        .over(three_month_window)
        .alias("strms_3m"),
    )


def deliver_brand_extract(detail: DataFrame, path: str, run_day: date) -> bool:
    if is_month_start(run_day):
        export_csv(build_brand_extract(detail, run_day), path)
    return is_month_start(run_day)


def build_partner_report(detail: DataFrame, run_day: date) -> DataFrame:
    """Compute the previous calendar month's totals per distribution partner."""
    return (
        filter_prior_month(detail, run_day)
        .groupBy(_month_column(), col("v32_video_partner_cd").alias("partner"))
        .agg(
            *viewing_totals(),
            sum_or_zero("ad_duration_sec_qty").alias("ad_seconds"),
            _distinct_visitor_count(),
            count_distinct(DETAIL_GUID).alias("videos"),
        )
    )


def deliver_partner_report(detail: DataFrame, target: Table, run_day: date) -> bool:
    """Write the previous month's partner report, overwriting only that month's partition."""
    if is_month_start(run_day):
        target.replace(
            build_partner_report(detail, run_day),
            [f"{end_of_prior_month(run_day):%Y%m}"],
        )
    return is_month_start(run_day)


def build_daypart_extract(
    detail: DataFrame, content: DataFrame, run_day: date, daypart: str
) -> DataFrame:
    """Aggregate viewing by closed month and video for the given daypart."""
    catalog_entries = get_videos(content).select(
        "video_guid", "daypart", "series", "title", "category", "air_dt"
    )
    daypart_videos = materialize_filtered_lookup(
        catalog_entries, col("daypart") == daypart
    )
    # Filter to the daypart before counting visitors, and join the long title strings after aggregating.
    daypart_views = with_video_metadata(
        filter_closed_months(detail, run_day), daypart_videos
    )
    monthly = daypart_views.groupBy(_month_column(), "video_guid").agg(
        *viewing_totals(), _distinct_visitor_count()
    )
    return monthly.join(daypart_videos, "video_guid").select(
        "month_id",
        "video_guid",
        "series",
        "title",
        "category",
        "air_dt",
        "strms",
        "seconds",
        "visitors",
    )


def deliver_late_night(
    detail: DataFrame, content: DataFrame, path: str, run_day: date
) -> bool:
    if is_month_start(run_day):
        with small_tasks(detail), enable_bloom_filters(detail.sparkSession):
            export_csv(
                build_daypart_extract(detail, content, run_day, "Late Night"), path
            )
    return is_month_start(run_day)
