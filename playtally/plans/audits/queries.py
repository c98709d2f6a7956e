"""Entry points that run the audits against a directory of feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import HISTORY_END, HISTORY_START, RUN_DAY
from playtally.plans.audits import (
    arrivals,
    catalog_match,
    drift,
    reconciliation,
    traffic,
)
from playtally.plans.kpi.daily import KpiSettings
from playtally.sources.feeds import Feeds


def freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest date, lag and next load start date for each feed."""
    return arrivals.compute_feed_freshness(Feeds(spark, data_dir), RUN_DAY)


def feed_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new values and distribution drift per month for each clickstream string column."""
    return drift.compute_drift_profile(Feeds(spark, data_dir).detail)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per report suite, to help choose the lookback window for loads."""
    return arrivals.profile_late_arrivals(Feeds(spark, data_dir).detail)


def reload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report suite's missing date ranges, split by month for backfilling."""
    return arrivals.find_missing_windows(
        Feeds(spark, data_dir).detail, HISTORY_START, HISTORY_END
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops and spikes in each suite's daily volume relative to recent weeks."""
    start_date = HISTORY_START + timedelta(weeks=arrivals.BASELINE_WEEKS)
    return arrivals.detect_volume_anomalies(
        Feeds(spark, data_dir).detail, start_date, HISTORY_END
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic each KPI exclusion removes per month."""
    return traffic.summarize_exclusions(Feeds(spark, data_dir).detail, KpiSettings())


def suspect_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor-days with bot-like activity, as candidates for a discard rule."""
    return traffic.find_suspect_visitor_days(Feeds(spark, data_dir).detail)


def content_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic with no catalog match and the KPI inflation caused by duplicate GUIDs."""
    feeds = Feeds(spark, data_dir)
    return catalog_match.compute_match_quality(feeds.detail, feeds.content)


def unmatched_title_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely catalog video for each title without a known GUID."""
    feeds = Feeds(spark, data_dir)
    return catalog_match.fuzzy_match_by_title(feeds.detail, feeds.content)


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical streams that would change category after merging the catalog change feed."""
    feeds = Feeds(spark, data_dir)
    return catalog_match.count_reclassified_streams(
        feeds.detail, feeds.content, feeds.read("content_changes")
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile viewings between the clickstream and the event feed, summarized by day."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.reconcile_feeds(feeds.detail, feeds.events)


def partner_statement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile partner-reported streams against internal counts, per partner and month."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.reconcile_statements(
        feeds.read("partner_lines"), feeds.detail
    )
