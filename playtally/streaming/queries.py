"""Queries that replay each streaming job over stored feeds in three micro-batches, restarting before each."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.kpi.daily import DailyKpi
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path
from playtally.streaming.ads import AdMatching
from playtally.streaming.kpi import KpiStream
from playtally.streaming.landing import EventLanding
from playtally.streaming.live_audience import LiveAudience
from playtally.streaming.progress import QualifiedPlaybacks, ResumePoints
from playtally.streaming.replay import replay
from playtally.streaming.sessions import ViewingSessions

# Use long partition periods because each replayed micro-batch spans months.
_PERIOD_HOURS = 30 * 24


def stream_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily KPI table from a stream of playback rows, including late arrivals."""
    feeds = Feeds(spark, data_dir)
    return replay(
        KpiStream(spark, scratch_path(spark, "kpi_stream"), DailyKpi.of(feeds)), feeds
    )


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events exactly once and return the landed and quarantined counts per received date."""
    return replay(
        EventLanding(spark, scratch_path(spark, "landing")), Feeds(spark, data_dir)
    )


def stream_live_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live video audience in 15-minute sliding windows."""
    feeds = Feeds(spark, data_dir)
    return replay(
        LiveAudience(
            spark, scratch_path(spark, "live_audience"), feeds.content, _PERIOD_HOURS
        ),
        feeds,
    )


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's viewing sessions, using a 30-minute inactivity gap."""
    return replay(
        ViewingSessions(spark, scratch_path(spark, "sessions"), _PERIOD_HOURS),
        Feeds(spark, data_dir),
    )


def stream_ad_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad start to its end event, marking unmatched starts as abandoned."""
    return replay(
        AdMatching(spark, scratch_path(spark, "ads"), _PERIOD_HOURS),
        Feeds(spark, data_dir),
    )


def stream_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's latest playhead position in every unfinished video."""
    return replay(
        ResumePoints(spark, scratch_path(spark, "resume_points")),
        Feeds(spark, data_dir),
    )


def stream_qualified_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each playback became a qualified view."""
    feeds = Feeds(spark, data_dir)
    return replay(
        QualifiedPlaybacks(
            spark, scratch_path(spark, "qualified"), feeds.content, _PERIOD_HOURS
        ),
        feeds,
    )
