"""Entry points that run the audience queries on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import HISTORY_END, HISTORY_START
from playtally.plans.audience import accounts, affinity, reach, sketches
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path
from playtally.sources.tables import Table


def mtd_series_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, month-to-date and first-time visitor counts per series."""
    feeds = Feeds(spark, data_dir)
    return reach.compute_series_reach(feeds.detail, feeds.content)


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reach and frequency per series, for sponsorship planning."""
    feeds = Feeds(spark, data_dir)
    return reach.compute_series_frequency(feeds.detail, feeds.content)


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and 28-day active visitor counts for every day."""
    return reach.count_active_visitors(
        Feeds(spark, data_dir).detail, HISTORY_START, HISTORY_END
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's new visitors who return in each later month."""
    return reach.compute_cohort_retention(Feeds(spark, data_dir).detail)


def visitor_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's visitors into deciles by descending watch time, with each decile's share of the total."""
    return reach.compute_viewing_deciles(Feeds(spark, data_dir).detail)


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time visitors per device type from stored daily sketches."""
    sketch_table = Table(spark, scratch_path(spark, "visitor_sketches"), "month_id")
    sketches.refresh_sketches(Feeds(spark, data_dir).detail, sketch_table)
    return sketches.estimate_reach_by_period(sketch_table.read())


def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience intersection and union for each pair of site brands."""
    return sketches.estimate_brand_overlaps(
        sketches.build_brand_sketches(Feeds(spark, data_dir).detail)
    )


def approx_watch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of seconds watched, per month and device type."""
    return sketches.estimate_watch_percentiles(Feeds(spark, data_dir).detail)


def subscriber_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's subscriber and non-subscriber periods."""
    return accounts.compute_subscription_periods(Feeds(spark, data_dir).detail)


def conversion_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new subscriptions to the series watched in the preceding four weeks."""
    feeds = Feeds(spark, data_dir)
    return accounts.attribute_conversions(feeds.detail, feeds.content)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into households by shared accounts."""
    return accounts.cluster_households(Feeds(spark, data_dir).detail)


def household_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly household reach with device reach."""
    return accounts.compute_monthly_household_reach(Feeds(spark, data_dir).detail)


def series_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar series for each series, by audience overlap."""
    feeds = Feeds(spark, data_dir)
    return affinity.find_similar_series(feeds.detail, feeds.content)


def co_viewing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series, or pairs of series, whose visitors tend to watch another series in the same month."""
    feeds = Feeds(spark, data_dir)
    return affinity.mine_association_rules(feeds.detail, feeds.content)


def greedy_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the ten series that add the most incremental reach to a promotion."""
    feeds = Feeds(spark, data_dir)
    return affinity.build_reach_plan(feeds.detail, feeds.content)
