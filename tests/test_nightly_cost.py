"""Tests that nightly jobs avoid shuffling viewing data where the catalog allows it, without changing results."""

import pytest
from pyspark.sql.functions import col, sha1

from playtally.defaults import RUN_DAY
from playtally.plans.kpi import loading
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.reports.nightly import Deliveries
from playtally.session import temporary_settings
from playtally.sources.feeds import Feeds
from tests.awkward import generate_edge_case_feeds
from tests.support import assert_matches_sql, write_feeds, written_plans

SELECTIVE_JOBS = ["episode_consumption_clickstream", "late_night_csv"]


def test_initial_load_uses_broadcast_join_for_popular_videos(spark, awkward, tmp_path):
    unwatched_df = spark.range(50_000).select(
        sha1(col("id").cast("string")).alias("src_video_guid")
    )
    awkward.content.unionByName(unwatched_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/catalog"
    )
    kpi = DailyKpi(spark.read.parquet(f"{tmp_path}/catalog"), awkward.rules)
    target = loading.kpi_table(spark, f"{tmp_path}/kpi")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        loading.load_new_days(kpi, awkward.detail.limit(0), target)
        assert target.read().isEmpty()
        with written_plans() as plans:
            loading.load_new_days(kpi, awkward.detail, target)
    joins = [line for line in plans[-1].splitlines() if "LeftOuter" in line]
    assert ["BroadcastHashJoin" in join for join in joins] == [True, False]
    assert "LeftSemi" not in plans[-1]
    assert_matches_sql(target.read(), "daily_video_kpi", awkward.location)


@pytest.mark.parametrize("name", SELECTIVE_JOBS)
def test_bloom_filter_drops_unrelated_views_at_scan(
    awkward, no_broadcast, tmp_path, name
):
    with written_plans() as plans:
        output_df = Deliveries(awkward, str(tmp_path), RUN_DAY).jobs()[name]()
    assert any(
        "might_contain" in line and "v31_mpx_reference_guid" in line
        for line in plans[-1].splitlines()
    )
    assert_matches_sql(output_df, name, awkward.location)


@pytest.mark.parametrize("name", SELECTIVE_JOBS)
def test_superseded_and_null_guid_catalog_rows_match_no_views(
    spark, no_broadcast, tmp_path, name
):
    matching_categories = {
        "primary_category_nm": "Full Episodes",
        "category_level1_nm": "Late Night",
    }
    catalog_rows = [
        {"content_id": 1, "src_video_guid": "g0", **matching_categories},
        {"content_id": 2, "src_video_guid": "g0"},
        {"content_id": 3, "src_video_guid": None, **matching_categories},
    ]
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path / "feeds",
            {**generate_edge_case_feeds(seed=1), "video_content": catalog_rows},
        ),
    )
    assert Deliveries(feeds, f"{tmp_path}/reports", RUN_DAY).jobs()[name]().isEmpty()
