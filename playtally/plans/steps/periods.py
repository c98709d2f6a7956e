"""Date functions, month arithmetic and snapshot lookups applied to feed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playtally.defaults import HISTORY_END, RUN_DAY
from playtally.functions import dates
from playtally.functions.viewing import viewing_totals
from playtally.operators import loads, periods
from playtally.operators.filters import filter_days
from playtally.operators.snapshots import Snapshots
from playtally.plans.reports.daily_tables import clickstream_titles
from playtally.plans.reports.monthly import build_partner_report
from playtally.sources.feeds import Feeds


def _count_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Feeds(spark, data_dir).detail.groupBy("day_dt").agg(count("*").alias("row_cnt"))
    )


def _read_goal_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).read("series_goals").select("goal_id", "month_id")


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing day with its row count and ISO date string."""
    return _count_rows_by_day(spark, data_dir).withColumn(
        "day_iso", dates.iso_date("day_dt")
    )


def day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing day with the relative dates that a load running on that day would use."""
    return _count_rows_by_day(spark, data_dir).withColumns(dates.day_offsets("day_dt"))


def next_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing day with its next backfill window, capped at the day before `HISTORY_END`."""
    window = dates.next_month_window("day_dt", lit(HISTORY_END - loads.ONE_DAY))
    return (
        _count_rows_by_day(spark, data_dir)
        .withColumn("window", window)
        .select("day_dt", "row_cnt", "window.*")
    )


def local_air_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's first air time as a UTC timestamp and a local date string."""
    air_date = dates.iso_date(dates.local_date("video_air_dt_ut")).alias(
        "video_air_dt_et"
    )
    return Feeds(spark, data_dir).content.select(
        "content_id", "video_air_dt_ut", air_date
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each vendor report row, with null for invalid dates."""
    report_df = Feeds(spark, data_dir).read("suite_report")
    return report_df.select(
        "report_row_id", "report_dt", dates.try_parse_date("report_dt").alias("day_dt")
    )


def month_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each goal's month ID into year and month."""
    parts = {
        "year_nbr": dates.month_id_year("month_id"),
        "month_nbr": dates.month_id_month("month_id"),
    }
    return _read_goal_months(spark, data_dir).withColumns(parts)


def month_id_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal's month ID with the month IDs one month, one quarter and one year earlier."""
    month_offsets = {"month_before": 1, "quarter_before": 3, "year_before": 12}
    offset_cols = {
        name: dates.month_id_sub("month_id", months)
        for name, months in month_offsets.items()
    }
    return _read_goal_months(spark, data_dir).withColumns(offset_cols)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the vendor report's string date column."""
    return loads.get_latest_date(
        Feeds(spark, data_dir).read("suite_report"), "report_dt"
    )


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month ID that has a goal."""
    return loads.latest_month(_read_goal_months(spark, data_dir))


def max_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing day with the effective date of the network snapshot as of that day."""
    return Snapshots(Feeds(spark, data_dir).archive).with_effective_date(
        _count_rows_by_day(spark, data_dir), "day_dt"
    )


def asof_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clickstream row to its network name and business unit as of the viewing day."""
    feeds = Feeds(spark, data_dir)
    views_df = feeds.detail.select(
        "day_dt", "visitor_id", "network_id", "media_start_cnt"
    )
    return Snapshots(feeds.archive).join_as_of(
        views_df, "day_dt", ["network_nm", "business_unit_nm"]
    )


def mtd_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date streams and seconds per title in a single run, without writing them."""
    return periods.month_to_date(
        clickstream_titles(Feeds(spark, data_dir).detail),
        ["title"],
        ["strms", "seconds"],
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site brand's monthly totals with the same month of the previous year."""
    daily_df = (
        filter_days(Feeds(spark, data_dir).detail)
        .groupBy("day_dt", "v1_brand_nm")
        .agg(*viewing_totals())
    )
    return periods.year_over_year(daily_df, ["v1_brand_nm"], ["strms", "seconds"])


def prior_month_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous month's totals per partner on demand, without writing them."""
    return build_partner_report(Feeds(spark, data_dir).detail, RUN_DAY)
