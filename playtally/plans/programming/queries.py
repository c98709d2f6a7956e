"""Entry points that build the programming reports from a directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import HISTORY_END, HISTORY_START
from playtally.plans.programming import episodes, seasons, series, videos
from playtally.sources.feeds import Feeds


def top_series_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per week and daypart, with each series' prior-week rank."""
    feeds = Feeds(spark, data_dir)
    return series.rank_weekly_top_series(feeds.detail, feeds.content)


def rolling_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day streams per series, with week-over-week growth."""
    feeds = Feeds(spark, data_dir)
    return series.compute_rolling_trend(feeds.detail, feeds.content)


def series_goal_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' month-to-date streams with its monthly goal."""
    feeds = Feeds(spark, data_dir)
    return series.compute_goal_pacing(
        feeds.read("series_goals"), feeds.detail, feeds.content
    )


def season_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's full-episode streams with the prior season's, by week since premiere."""
    feeds = Feeds(spark, data_dir)
    return seasons.season_pacing(
        feeds.detail, feeds.content, HISTORY_START, HISTORY_END
    )


def air_date_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's streams on its air date and within 3, 7 and 35 days of airing."""
    feeds = Feeds(spark, data_dir)
    return episodes.compute_air_date_windows(feeds.detail, feeds.content)


def episode_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decay curve per series to episode viewing after the air date."""
    feeds = Feeds(spark, data_dir)
    return episodes.fit_decay_curves(feeds.detail, feeds.content)


def episode_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each episode's audience that starts the next episode."""
    feeds = Feeds(spark, data_dir)
    return episodes.compute_carryover(feeds.detail, feeds.content)


def qualified_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of qualified views (over 10% of the video, or over ten minutes if live) per series and month."""
    feeds = Feeds(spark, data_dir)
    return videos.compute_qualified_view_rates(feeds.detail, feeds.content)


def approx_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos with about 1% or more of a month's rows, using approximate counts."""
    return videos.find_heavy_hitter_videos(Feeds(spark, data_dir).detail)


def content_lineage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve clips to their root video and sum the streams of each lineage tree."""
    feeds = Feeds(spark, data_dir)
    return videos.roll_up_video_lineage(feeds.content, feeds.detail)
