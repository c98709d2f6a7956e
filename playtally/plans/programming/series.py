"""Series rankings, rolling trends and goal pacing.

Viewing is pre-aggregated by video and day or week before the catalog join, so popular videos do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    dayofmonth,
    desc,
    last_day,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    unix_date,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import (
    explode_date_range,
    month_first_day,
    month_id,
    week_start,
)
from playtally.functions.measures import (
    growth_rate,
    zero_if_null,
    sum_positive,
    sum_or_zero,
)
from playtally.operators.catalog import rename_video_guid, get_videos
from playtally.operators.duplicates import latest_per_key
from playtally.operators.filters import filter_days
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import materialize


def _sum_daily_series_streams(
    detail: DataFrame, content: DataFrame, streams_agg: Column
) -> DataFrame:
    per_video = (
        rename_video_guid(filter_days(detail))
        .groupBy("video_guid", "day_dt")
        .agg(streams_agg.alias("strms"))
    )
    with_series = per_video.join(
        get_videos(content).filter(all_not_null("series")), "video_guid"
    )
    return with_series.groupBy("series", "day_dt").agg(F.sum("strms").alias("strms"))


def compute_rolling_trend(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Compute daily streams per series, rolling totals over 7 and 28 calendar days, and week-over-week growth."""
    series_window = Window.partitionBy("series").orderBy(unix_date("day_dt"))

    def rolling_sum(start_days_ago: int, end_days_ago: int) -> Column:
        return zero_if_null(
            F.sum("strms").over(
                series_window.rangeBetween(-start_days_ago, -end_days_ago)
            )
        )

    return (
        _sum_daily_series_streams(detail, content, sum_or_zero("media_start_cnt"))
        .withColumns(
            {
                "strms_7d": rolling_sum(6, 0),
                "strms_28d": rolling_sum(27, 0),
                "prior_7d": rolling_sum(13, 7),
            }
        )
        .withColumn("growth", growth_rate("strms_7d", "prior_7d"))
    )


def compute_goal_pacing(
    goals: DataFrame, detail: DataFrame, content: DataFrame
) -> DataFrame:
    """Compute each monthly goal's attainment, the date it was reached, and the number of days behind a linear pace.

    Only the latest revision of each goal is used, and only if it is positive and has a valid month.
    """
    keys = ["month_id", "video_series_nm"]
    first_day = month_first_day("month_id")
    latest_goals = latest_per_key(
        goals.filter(all_not_null(*keys) & first_day.isNotNull()), keys, ["goal_id"]
    )
    streams_by_month = (
        _sum_daily_series_streams(detail, content, sum_positive("media_start_cnt"))
        .groupBy(
            month_id("day_dt").alias("month_id"), col("series").alias("video_series_nm")
        )
        .agg(map_from_entries(collect_list(struct("day_dt", "strms"))).alias("daily"))
    )
    running_total = F.sum(try_element_at("daily", "day_dt")).over(
        Window.partitionBy(*keys).orderBy("day_dt")
    )
    daily_progress = (
        latest_goals.filter(col("goal_strms") > 0)
        .join(streams_by_month, keys, "left")
        .withColumn("day_dt", explode_date_range(first_day, last_day(first_day)))
        .withColumn("running", zero_if_null(running_total))
    )
    mtd_streams, goal = (
        col(name).cast("decimal(20, 0)") for name in ("running", "goal_strms")
    )
    is_behind = mtd_streams * dayofmonth(last_day("day_dt")) < goal * dayofmonth(
        "day_dt"
    )
    return daily_progress.groupBy(*keys, "goal_strms").agg(
        F.max("running").alias("strms"),
        (F.max("running") / col("goal_strms")).alias("attainment"),
        F.min(when(mtd_streams >= goal, col("day_dt"))).alias("reached_dt"),
        count_if(is_behind).cast("int").alias("days_behind"),
    )


def rank_weekly_top_series(
    detail: DataFrame, content: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N series by watch time per week and daypart, with their exact prior-week rank, even outside the top N.

    To avoid ranking every series, the top-N limit is applied before the shuffle, and the prior rank is computed
    by counting the series that ranked higher.
    """
    chart_keys = ["week_dt", "daypart"]
    weekly = materialize(
        rename_video_guid(filter_days(detail).filter(col("duration_sec_qty") > 0))
        .groupBy("video_guid", week_start("day_dt").alias("week_dt"))
        .agg(F.sum("duration_sec_qty").alias("seconds"))
        .join(
            get_videos(content).filter(all_not_null("series", "daypart")), "video_guid"
        )
        .groupBy(*chart_keys, "series")
        .agg(F.sum("seconds").alias("seconds"))
    )
    sort_key = struct((-col("seconds")).alias("deficit"), "series")
    rank = row_number().over(
        Window.partitionBy(*chart_keys).orderBy(desc("seconds"), "series")
    )
    top_series = weekly.withColumn("chart_rank", rank).filter(
        col("chart_rank") <= top_n
    )

    prior_week = weekly.select(
        date_add("week_dt", 7).alias("week_dt"),
        "daypart",
        "series",
        sort_key.alias("then"),
    )
    top_series_prior_week = prior_week.join(
        top_series, [*chart_keys, "series"], "left_semi"
    )
    prior_sort_keys = prior_week.select(*chart_keys, col("then").alias("rival"))
    prior_ranks = (
        lookup_join(prior_sort_keys, top_series_prior_week, chart_keys)
        .groupBy(*chart_keys, "series")
        .agg(count_if(col("rival") <= col("then")).cast("int").alias("prior_rank"))
    )
    totals = weekly.groupBy(*chart_keys).agg(F.sum("seconds").alias("chart_seconds"))
    share = (col("seconds") / col("chart_seconds")).alias("share")
    rankings = top_series.join(totals, chart_keys).join(
        prior_ranks, [*chart_keys, "series"], "left"
    )
    return rankings.select(
        *chart_keys, "chart_rank", "series", "seconds", "prior_rank", share
    )
