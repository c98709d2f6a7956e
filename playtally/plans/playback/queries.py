"""Playback queries over a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.playback import coverage, experience, journeys
from playtally.sources.feeds import Feeds


def playback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playback counts at each funnel stage (init, start, complete) and the median startup time."""
    return experience.compute_startup_funnel(Feeds(spark, data_dir).events)


def playback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stalls, bitrate and errors per month and CDN."""
    return experience.compute_delivery_quality(Feeds(spark, data_dir).events)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent playbacks per video and day, and when the peak was first reached."""
    return coverage.compute_daily_peak_concurrency(Feeds(spark, data_dir).events)


def average_minute_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average minute audience per live video and hour."""
    feeds = Feeds(spark, data_dir)
    return coverage.compute_hourly_live_audience(feeds.events, feeds.content)


def dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's playback retention at 5% increments of its length."""
    feeds = Feeds(spark, data_dir)
    return coverage.compute_retention_curves(feeds.events, feeds.content)


def unique_seconds_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique seconds watched per visitor and video, excluding rewatches."""
    return coverage.compute_unique_seconds(Feeds(spark, data_dir).events)


def binge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binge sessions, in which a visitor starts consecutive episodes of a season back to back."""
    feeds = Feeds(spark, data_dir)
    return journeys.find_binges(feeds.events, feeds.content)


def series_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series by PageRank over visitor transitions between series."""
    feeds = Feeds(spark, data_dir)
    return journeys.compute_series_pagerank(feeds.events, feeds.content)
