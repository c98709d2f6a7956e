"""Catalog joins must not sort the viewing data: sorting a popular video's skewed rows would exhaust a task's memory."""

import re

import pytest
from pyspark.sql.functions import col, count, format_string, lit, repeat

from playtally.operators import joins
from playtally.operators.catalog import get_videos, with_video_metadata
from playtally.queries import get_all_queries
from playtally.session import temporary_settings
from tests.support import get_physical_plan, written_plans

QUERIES = [
    "enrich_content",
    "project_detail",
    "rules_base",
    "classified_detail",
    "rule_change_impact",
    "rules_classify",
    "rules_group_keys",
    "rules_override",
    "daily_video_kpi",
    "nightly_run",
    "saved_worksheet_kpi",
    "daily_kpi_incremental_load",
    "daily_kpi_late_restate",
    "rule_catalog_scan",
    "named_table_load",
    "kpi_change_drivers",
    "late_night_csv",
    "co_viewing_rules",
]


@pytest.mark.parametrize("name", QUERIES)
def test_catalog_join_uses_shuffled_hash_join(spark, awkward, no_broadcast, name):
    with written_plans() as plans:
        plans.append(
            get_physical_plan(get_all_queries()[name](spark, awkward.location))
        )
    join_strategies = re.findall(
        r"(\w+Join) \[(?:v31_mpx_reference|video)_guid#\d+, _salt", "\n".join(plans)
    )
    assert set(join_strategies) == {"ShuffledHashJoin"}


def test_oversized_lookup_falls_back_to_sort_merge_join(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 100)
    joined_df = joins.lookup_join(
        spark.range(10_000), joins.with_hash_join_hint(spark.range(10_000)), ["id"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_underestimated_catalog_size_does_not_cause_sort_merge_join(spark, tmp_path):
    guid = format_string("video-%020d", col("id") % 20_000)
    air_date = lit(None).cast("timestamp_ntz").alias("video_air_dt_ut")
    catalog_df = spark.range(20_000).select(
        col("id").alias("content_id"), guid.alias("src_video_guid"), air_date
    )
    catalog_df.withColumn("video_title", repeat(lit("title "), 20)).write.parquet(
        str(tmp_path), "append"
    )
    videos_df = get_videos(spark.read.parquet(str(tmp_path)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert joins.fits_broadcast(videos_df.select("video_guid", "title"))
        enriched_df = with_video_metadata(
            spark.range(100_000).select(guid.alias("video_guid")), videos_df, "title"
        )
        count_df = enriched_df.agg(count("title"))
        assert count_df.collect() == [(100_000,)]
        assert "SortMergeJoin" not in get_physical_plan(count_df)
