"""Network queries over a feed directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import HISTORY_START
from playtally.operators.snapshots import Snapshots
from playtally.plans.networks import traffic
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path
from playtally.sources.tables import Table


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Snapshots]:
    feeds = Feeds(spark, data_dir)
    return feeds.detail, Snapshots(feeds.archive)


def network_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic per network, labelled from the snapshot in effect on each day."""
    return traffic.compute_daily_traffic(*_load_inputs(spark, data_dir))


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the monthly network table for eighteen months, the last of which is partial."""
    target = Table(spark, scratch_path(spark, "network_months"), "month_id")
    traffic.backfill(
        *_load_inputs(spark, data_dir), target, HISTORY_START, date(2024, 6, 29)
    )
    return target.read()


def network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of every network, with total streams per version."""
    return traffic.versions(*_load_inputs(spark, data_dir))


def network_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly streams and visitors through the network hierarchy as of the start of each month."""
    return traffic.compute_subtree_totals(*_load_inputs(spark, data_dir))
