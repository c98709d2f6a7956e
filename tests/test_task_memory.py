"""Tests that per-task memory stays bounded as input size and video key skew increase."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playtally.operators import joins
from playtally.operators.catalog import with_video_metadata
from playtally.queries import get_all_queries
from playtally.session import temporary_settings
from playtally.sources.feeds import Feeds
from tests.awkward import generate_edge_case_feeds
from tests.support import get_physical_plan, write_feeds, written_plans

STREAMED_QUERIES = [
    "project_detail",
    "rules_base",
    "classified_detail",
    "rule_change_impact",
    "rules_classify",
    "rules_group_keys",
    "rules_override",
]
GROUPED_QUERIES = [
    "daily_video_kpi",
    "saved_worksheet_kpi",
    "daily_kpi_incremental_load",
    "daily_kpi_late_restate",
    "named_table_load",
    "kpi_change_drivers",
    "late_night_csv",
    "co_viewing_rules",
]
CLASSIFICATION_QUERIES = [
    "rules_base",
    "classified_detail",
    "rule_change_impact",
    "rules_classify",
    "rules_group_keys",
    "rules_override",
    "saved_worksheet_kpi",
]


def make_skewed_rows(spark, num_rows):
    """Return a DataFrame with a third of its rows on one hot key and the rest spread over 20,000 keys."""
    key_expr = "if(id % 3 = 0, 0, id % 20000) AS video_guid"
    return spark.range(num_rows, numPartitions=32).selectExpr(
        key_expr, "xxhash64(id) AS filler"
    )


def get_max_rows_per_task(df):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max("filler")
    )
    return max(count for _, count, _ in partition_stats_df.collect())


def test_hot_key_is_spread_across_added_partitions(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "HASHED_BYTES", 5_000)
    joined_df = joins.hash_lookup_join(
        make_skewed_rows(spark, 90_000),
        spark.range(20_000).toDF("video_guid"),
        ["video_guid"],
    )
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert (
        joined_df.count() == 90_000 and get_max_rows_per_task(joined_df) < 90_000 / 10
    )


def test_lookup_of_unknown_size_uses_spillable_sort_merge_join(spark, no_broadcast):
    lookup_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id bigint"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.hash_lookup_join(spark.range(10), lookup_df, ["id"])
    )


@pytest.mark.parametrize("name", GROUPED_QUERIES)
def test_shuffle_partitions_scale_with_viewing_data_size(
    spark, awkward, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr(
        joins, "TASK_BYTES", joins._estimate_size_bytes(awkward.detail) // 4
    )
    default_partitions = joins.get_shuffle_partitions(spark)
    with written_plans() as plans:
        plans.append(
            get_physical_plan(get_all_queries()[name](spark, awkward.location))
        )
    viewing_plans = "\n".join(
        plan
        for plan in plans
        if re.search("FileScan.*(v31_mpx_reference_guid|visitor_id)#", plan)
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", viewing_plans
    )
    assert (
        min(map(int, partition_counts))
        > default_partitions
        == joins.get_shuffle_partitions(spark)
    )


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Scale the target task size and AQE's minimum coalesced partition size down to fit the test inputs."""
    monkeypatch.setattr(joins, "TASK_BYTES", 100_000)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "6k"}
    ):
        yield


@pytest.mark.parametrize("count", [60_000, 240_000])
def test_task_size_stays_bounded_as_hot_key_grows(
    spark, no_broadcast, tiny_tasks, count
):
    skewed_df = make_skewed_rows(spark, count)
    with joins.small_tasks(skewed_df):
        joined_df = joins.hash_lookup_join(
            skewed_df, spark.range(20_000).toDF("video_guid"), ["video_guid"]
        )
        assert get_max_rows_per_task(joined_df) < 15_000


def test_rule_coverage_scales_partitions_for_event_deduplication(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(
        joins, "TASK_BYTES", joins._estimate_size_bytes(awkward.events) // 4
    )
    with written_plans() as plans:
        plans.append(
            get_physical_plan(
                get_all_queries()["rule_catalog_scan"](spark, awkward.location)
            )
        )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*event_id.*, (\d+)\), [A-Z]", "\n".join(plans)
    )
    assert min(map(int, partition_counts)) > joins.get_shuffle_partitions(spark)


def test_hot_video_key_is_split_when_catalog_is_near_broadcast_threshold(
    spark, tiny_tasks
):
    skewed_df = make_skewed_rows(spark, 120_000)
    catalog_df = make_skewed_rows(spark, 20_000).groupBy("video_guid").count()
    threshold = str(2 * joins._estimate_size_bytes(catalog_df.select("video_guid")))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), joins.small_tasks(skewed_df):
        assert (
            get_max_rows_per_task(with_video_metadata(skewed_df, catalog_df)) < 15_000
        )


@pytest.fixture(scope="module")
def wide_rule(spark, tmp_path_factory):
    """Return feeds with a synthetic rule that reads catalog columns not passed to any downstream stage."""
    rule_sql = """CASE WHEN vc.parent_video_guid IS NOT NULL THEN 'clip' WHEN vc.device_type_nm <> 'any' THEN 'rendition'
        WHEN vc.season_nbr > 0 AND vc.episode_nbr > 0 THEN 'full' ELSE lower(vc.primary_category_nm) END"""
    feeds = generate_edge_case_feeds(seed=1)
    for rule in feeds["rule_sheet"]:
        if (rule["sheet_nm"], rule["filter_name"]) == ("clickstream_bq", "ep_type"):
            rule["filter_value"] = rule_sql
    return Feeds(spark, write_feeds(tmp_path_factory.mktemp("wide_rule"), feeds))
