"""Season-over-season pacing, aligned by week since premiere."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.measures import sum_or_zero
from playtally.operators.catalog import rename_video_guid, get_full_episodes
from playtally.operators.filters import filter_days
from playtally.operators.joins import lookup_join

_SEASON_KEYS = ["series", "season_nbr"]


def season_pacing(
    detail: DataFrame, content: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute weekly and cumulative full-episode streams since each season's premiere, and pace against the prior season.

    Seasons that premiere before `first` and weeks that end after `last` are excluded because their data is
    incomplete. Viewing before the premiere counts toward week 1.
    """
    episodes = get_full_episodes(content).filter(all_not_null(*_SEASON_KEYS))
    seasons = (
        episodes.groupBy(*_SEASON_KEYS)
        .agg(F.min("air_dt").alias("premiere_dt"))
        .filter(col("premiere_dt") >= first)
    )

    def count_complete_weeks(end_date: Column) -> Column:
        return floor((datediff(end_date, "premiere_dt") + 1) / 7).cast("int")

    complete_weeks = count_complete_weeks(lit(last))
    exploded_weeks = explode(when(complete_weeks > 0, sequence(lit(1), complete_weeks)))
    daily = (
        rename_video_guid(filter_days(detail))
        .groupBy("video_guid", "day_dt")
        .agg(sum_or_zero("media_start_cnt").alias("strms"))
    )
    premieres = lookup_join(
        episodes.select("video_guid", *_SEASON_KEYS), seasons, _SEASON_KEYS
    )
    week_number = greatest(count_complete_weeks(date_sub("day_dt", 1)) + 1, lit(1))
    episode_streams = (
        daily.join(premieres, "video_guid")
        .withColumn("week_nbr", week_number)
        .filter(week_number <= complete_weeks)
    )
    weekly = (
        seasons.withColumn("week_nbr", exploded_weeks)
        .unionByName(episode_streams, allowMissingColumns=True)
        .groupBy(*_SEASON_KEYS, "week_nbr", "premiere_dt")
        .agg(sum_or_zero("strms").alias("strms"))
        .withColumn(
            "to_date_strms",
            F.sum("strms").over(Window.partitionBy(*_SEASON_KEYS).orderBy("week_nbr")),
        )
    )
    same_week_window = Window.partitionBy("series", "week_nbr").orderBy("season_nbr")
    is_consecutive_season = lag("season_nbr").over(same_week_window) + 1 == col(
        "season_nbr"
    )
    with_prior_season = weekly.withColumn(
        "prior_strms",
        when(is_consecutive_season, lag("to_date_strms").over(same_week_window)),
    )
    return with_prior_season.withColumn(
        "pace", when(col("prior_strms") > 0, col("to_date_strms") / col("prior_strms"))
    )
