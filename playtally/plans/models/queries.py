"""Model queries over a feed directory. The cutoffs hold out the end of the reporting period for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.models import forecast, lapse, tastes, titles, view_quality
from playtally.sources.feeds import Feeds

LAST_FOUR_WEEKS_START = date(2024, 6, 3)
LAST_TWO_MONTHS_START = date(2024, 5, 1)
CURRENT_YEAR_START = date(2024, 1, 1)


def visitor_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active visitor's predicted four-week lapse risk and the actual outcome."""
    return lapse.predict_lapse_risk(
        Feeds(spark, data_dir).detail, LAST_FOUR_WEEKS_START
    )


def qualified_view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent view's predicted probability of qualifying and the actual outcome."""
    feeds = Feeds(spark, data_dir)
    return view_quality.view_scores(feeds.detail, feeds.content, LAST_TWO_MONTHS_START)


def series_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unwatched series per visitor, based on what visitors with similar preferences watch."""
    feeds = Feeds(spark, data_dir)
    return tastes.recommend_series(feeds.detail, feeds.content, LAST_TWO_MONTHS_START)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into six taste segments by their share of viewing time per daypart."""
    feeds = Feeds(spark, data_dir)
    return tastes.cluster_taste_segments(feeds.detail, feeds.content)


def daily_streams_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily streams per device type."""
    return forecast.forecast_streams(
        Feeds(spark, data_dir).detail, LAST_FOUR_WEEKS_START
    )


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each new or uncategorised video from its title."""
    return titles.predict_categories(Feeds(spark, data_dir).content, CURRENT_YEAR_START)
