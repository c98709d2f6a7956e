"""Entry points that run ingest jobs on a directory of feeds, write to scratch storage and read back the results."""

from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from playtally.functions.dates import utc_date
from playtally.functions.viewing import normalize_account_id, viewing_totals
from playtally.operators.batches import split_by_arrival
from playtally.operators.filters import arrived_between
from playtally.operators.joins import null_safe_join
from playtally.operators.rules import get_active_rules
from playtally.plans.ingest.catalog_changes import StoredCatalog
from playtally.plans.ingest.clickstream import (
    ValidatedClickstream,
    row_totals,
    write_panel,
)
from playtally.plans.ingest.statements import Statements
from playtally.plans.ingest.suite_report import SuiteFigures
from playtally.plans.ingest.upkeep import (
    StoredFeed,
    compact_days,
    erase_expired_visitors,
)
from playtally.sources.feeds import Feeds
from playtally.sources.scratch import scratch_path
from playtally.sources.tables import Table
from playtally.sources.worksheets import read_worksheets, write_worksheets


def partner_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest partner statements and return each line with its typed values or quarantine reason."""
    statements = Statements(spark, scratch_path(spark, "statements"))
    statements.ingest(Feeds(spark, data_dir).read("partner_lines"))
    return statements.read()


def content_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the catalog in three batches and return the result."""
    feeds = Feeds(spark, data_dir)
    catalog = StoredCatalog(spark, scratch_path(spark, "catalog"))
    catalog.start(feeds.content)
    for batch_df in split_by_arrival(feeds.read("content_changes"), "change_id"):
        catalog.merge(batch_df)
    return catalog.read()


def suite_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor report in three half-year batches and return the latest metrics per day, suite and title."""
    report_df = Feeds(spark, data_dir).read("suite_report")
    metrics_table = SuiteFigures(spark, scratch_path(spark, "suite_figures"))
    for start_ts, end_ts in pairwise(
        [None, datetime(2023, 7, 1), datetime(2024, 1, 1), None]
    ):
        metrics_table.upsert(
            arrived_between(report_df, start_ts, end_ts, "delivered_ts")
        )
    return metrics_table.read()


def rule_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the worksheets through CSV and return the active rule for each sheet and name."""
    path = scratch_path(spark, "worksheets")
    write_worksheets(Feeds(spark, data_dir).rules, path)
    return get_active_rules(read_worksheets(spark, path))


def detail_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the clickstream and count clean and quarantined rows per load date and validation result."""
    clickstream = ValidatedClickstream(spark, scratch_path(spark, "clickstream"))
    clickstream.validate(Feeds(spark, data_dir).as_stored("video_detail"))
    return clickstream.report()


def detail_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append on-time and late clickstream batches, compact the table and report file counts and totals per day."""
    detail_df = Feeds(spark, data_dir).detail
    table = Table(spark, scratch_path(spark, "clickstream"), "day_dt")
    lag_days = datediff(utc_date("load_ts"), "day_dt")
    batch_id = when(lag_days > 7, 2).when(lag_days > 1, 1).otherwise(0)
    for index in range(3):
        table.append(detail_df.filter(batch_id == index))
    file_counts_df = compact_days(table)
    batch_count = count_distinct(batch_id).cast("int").alias("deliveries")
    daily_totals_df = (
        table.read()
        .groupBy("day_dt")
        .agg(batch_count, count("*").alias("row_cnt"), *viewing_totals())
    )
    report_df = null_safe_join(daily_totals_df, file_counts_df, ["day_dt"])
    return report_df.select(
        "day_dt",
        "deliveries",
        "files_before",
        "files_after",
        "row_cnt",
        "strms",
        "seconds",
    )


def visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase visitors who have been inactive for a year and summarize each daily partition of both feeds."""
    feeds = Feeds(spark, data_dir)
    detail_table = Table(spark, scratch_path(spark, "clickstream"), "day_dt")
    events_table = Table(spark, scratch_path(spark, "events"), "received_dt")
    detail_table.create(feeds.detail)
    events_table.create(feeds.events.withColumn("received_dt", utc_date("received_ts")))
    stored_feeds = {
        "video_detail": StoredFeed.clickstream(detail_table),
        "player_events": StoredFeed.events(events_table),
    }
    erased_counts_df = erase_expired_visitors(stored_feeds, cutoff=datetime(2023, 7, 1))
    identifier_dfs = [
        detail_table.read().select(
            lit("video_detail"),
            "day_dt",
            "visitor_id",
            normalize_account_id("v69_registration_id_nbr"),
        ),
        events_table.read().select(
            lit("player_events"), "received_dt", "visitor_id", lit(None)
        ),
    ]
    combined_df = reduce(DataFrame.union, identifier_dfs).toDF(
        "table_nm", "day_dt", "visitor_id", "account"
    )
    remaining_counts_df = combined_df.groupBy("table_nm", "day_dt").agg(
        count("*").alias("row_cnt"),
        count_if(isnull("visitor_id")).alias("anonymous_rows"),
        count_distinct("visitor_id").alias("visitors"),
        count_distinct("account").alias("accounts"),
    )
    report_df = null_safe_join(
        remaining_counts_df, erased_counts_df, ["table_nm", "day_dt"], "left"
    ).fillna(0, ["erased_rows"])
    return report_df.select(
        "table_nm",
        "day_dt",
        "row_cnt",
        "erased_rows",
        "anonymous_rows",
        "visitors",
        "accounts",
    )


def visitor_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and stream counts per visitor for a deterministic 10% sample of visitors."""
    panel_table = Table(spark, scratch_path(spark, "panel"))
    write_panel(Feeds(spark, data_dir).detail, panel_table)
    return panel_table.read().groupBy("visitor_id").agg(*row_totals())
