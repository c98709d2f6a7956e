"""Tests for physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, spark_partition_id

from playtally.operators.duplicates import repeat_rows
from playtally.operators.joins import (
    HOT_KEY_SALTS,
    MAX_HOT_KEYS,
    fits_broadcast,
    hot_key_join,
    lookup_join,
)
from playtally.plans.audience.reach import compute_cohort_retention
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.kpi.queries import rule_change_impact
from playtally.plans.programming.series import compute_rolling_trend
from playtally.plans.programming.videos import get_started_views
from playtally.plans.reports.daily_tables import event_titles
from playtally.session import temporary_settings
from tests.awkward import DAYS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def find_file_scans(df, feed_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and feed_name in line
    ]


def get_scanned_columns(df, feed_name):
    (scan,) = find_file_scans(df, feed_name)
    return set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]))


def count_operator_output_rows(df, operator_name):
    """Sum numOutputRows over operators with the given name. The DataFrame must have been executed with AQE disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == operator_name:
            total_rows += node.metrics().apply("numOutputRows").value()
    return total_rows


def test_kpi_query_scans_once_shuffles_once_and_pushes_down_filters(awkward):
    summary_df = DailyKpi.of(awkward).summary(awkward.detail)
    (scan,) = find_file_scans(summary_df, "video_detail")
    pushed_filters = scan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert all(
        fragment in pushed_filters
        for fragment in ("GreaterThanOrEqual(day_dt", "v32_video_partner_cd", "v9_rsid")
    )
    assert get_physical_plan(summary_df).count("Exchange hashpartitioning") == 1
    assert not {"visitor_id", "load_ts", "device_os_nm"} & get_scanned_columns(
        summary_df, "video_detail"
    )


def test_rule_sheet_comparison_uses_single_scan(spark, awkward):
    assert (
        len(
            find_file_scans(rule_change_impact(spark, awkward.location), "video_detail")
        )
        == 1
    )


def test_jobs_prune_unused_columns(awkward):
    assert get_scanned_columns(
        compute_cohort_retention(awkward.detail), "video_detail"
    ) == {"day_dt", "visitor_id", "duration_sec_qty"}
    trend_df = compute_rolling_trend(awkward.detail, awkward.content)
    assert get_scanned_columns(trend_df, "video_content") == {
        "content_id",
        "src_video_guid",
        "video_series_nm",
    }


def test_local_date_range_is_pushed_down_to_event_scan(awkward):
    (scan,) = find_file_scans(
        event_titles(awkward.events, awkward.content, DAYS[-2], DAYS[-1]),
        "player_events",
    )
    assert "GreaterThanOrEqual(event_ts" in scan and "LessThan(event_ts" in scan


def test_catalog_above_threshold_is_not_broadcast(spark, awkward):
    assert fits_broadcast(awkward.content)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            DailyKpi.of(awkward).summary(awkward.detail)
        )


def test_large_catalog_adds_no_extra_scan_or_row_replication(
    spark, awkward, no_broadcast
):
    kpi = DailyKpi.of(awkward)
    detail_df = awkward.detail
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "building the KPI query")
    summary_df = kpi.summary(detail_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(
        find_file_scans(summary_df, "video_detail")
    ) == 1 and "Generate" not in get_physical_plan(summary_df)
    assert not tracker.getJobIdsForGroup("planning")


def test_filter_is_pushed_down_through_large_lookup_join(awkward, no_broadcast):
    (scan,) = find_file_scans(
        get_started_views(awkward.detail, awkward.content).filter(
            col("day_dt") >= DAYS[-2]
        ),
        "video_detail",
    )
    assert "GreaterThanOrEqual(day_dt" in scan


def test_catalog_pruned_to_single_day_is_broadcast(spark, awkward, tmp_path):
    unwatched_df = spark.range(50_000).select(
        sha1(col("id").cast("string")).alias("src_video_guid")
    )
    awkward.content.unionByName(unwatched_df, allowMissingColumns=True).write.parquet(
        str(tmp_path), "append"
    )
    kpi = DailyKpi(spark.read.parquet(str(tmp_path)), awkward.rules)
    day_df = awkward.detail.filter("day_dt = '2024-06-01'")
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}
    ), kpi.narrowed_to(day_df) as pruned_kpi:
        assert "Broadcast" not in get_physical_plan(kpi.summary(day_df))
        assert (
            get_physical_plan(pruned_kpi.summary(day_df)).count(
                "Exchange hashpartitioning"
            )
            == 1
        )
        assert_same_rows(pruned_kpi.summary(day_df), kpi.summary(day_df))


def test_only_hot_keys_of_large_lookup_are_replicated(spark, no_broadcast):
    skewed_df = spark.range(300_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = hot_key_join(skewed_df, spark.range(300_000).toDF("key"), ["key"])
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert max(count for _, count in partition_sizes_df.collect()) < 300_000 / 20
    assert (
        300_000
        < count_operator_output_rows(partition_sizes_df, "Generate")
        <= 300_000 + MAX_HOT_KEYS * HOT_KEY_SALTS
    )


def test_lookup_join_distributes_hot_key_and_allows_aqe_skew_split(spark, no_broadcast):
    skewed_df = spark.range(300_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS filler"
    )
    lookup_df = spark.range(300_000).groupBy((col("id") + 0).alias("key")).count()
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        partition_sizes_df = (
            lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("filler"))
        )
        assert max(count for _, count, _ in partition_sizes_df.collect()) < 300_000 / 20
        assert "skew=true" in get_physical_plan(partition_sizes_df)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(1), lit(1_000_000), ["id"])
    partition_sizes = [
        count
        for _, count in repeated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 1_000_000 / 4
