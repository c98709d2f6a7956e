"""Tests that the KPI stream avoids redundant work per micro-batch while counting each batch exactly once."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, isnull, sha1

from playtally.plans.kpi.daily import DailyKpi
from playtally.session import temporary_settings
from playtally.sources.tables import Table
from playtally.streaming.kpi import KpiStream
from tests.support import assert_same_rows, stopped_write, written_plans


@pytest.fixture
def job(spark, awkward, tmp_path):
    return KpiStream(spark, str(tmp_path), DailyKpi.of(awkward))


def get_june_viewings(feeds, *days):
    """Return viewing rows for the given days of June 2024, plus rows with a null date."""
    return feeds.detail.filter(
        col("day_dt").isin([f"2024-06-0{day}" for day in days]) | isnull("day_dt")
    )


def prunes_catalog(job, batch_df, batch_id):
    with written_plans() as plans:
        job.apply(batch_df, batch_id)
    return any("LeftSemi" in plan for plan in plans)


def test_writes_new_days_once_and_skips_empty_batch(awkward, job):
    with written_plans() as plans:
        for batch_id, days in ((0, ()), (1, (1, 2)), (1, (1, 2))):
            job.apply(get_june_viewings(awkward, *days), batch_id)
    assert len(plans) == 1
    assert_same_rows(job.read(), job.kpi.summary(get_june_viewings(awkward, 1, 2)))


def test_batch_with_new_and_existing_days_is_idempotent_across_failures(awkward, job):
    first_batch = get_june_viewings(awkward, 1)
    second_batch = get_june_viewings(awkward, 1, 2, 3)
    job.apply(first_batch, 0)
    with stopped_write(keep="hash(*) > 0"):
        job.apply(second_batch, 1)
    with patch.object(Table, "replace", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        job.apply(second_batch, 1)
    with patch.object(Table, "_publish", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        job.apply(second_batch, 1)
    for _ in range(2):
        job.apply(second_batch, 1)
    assert_same_rows(job.read(), job.kpi.summary(first_batch.union(second_batch)))


def test_catalog_is_pruned_periodically_when_result_is_not_broadcastable(
    awkward, job, no_broadcast
):
    job.merge_every = 2
    assert [
        prunes_catalog(job, get_june_viewings(awkward, day), day - 1)
        for day in (1, 2, 3)
    ] == [True, False, True]
    assert_same_rows(job.read(), job.kpi.summary(get_june_viewings(awkward, 1, 2, 3)))


def test_catalog_is_pruned_every_batch_when_result_is_broadcastable(
    spark, awkward, tmp_path
):
    unwatched_df = spark.range(50_000).select(
        sha1(col("id").cast("string")).alias("src_video_guid")
    )
    awkward.content.unionByName(unwatched_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/catalog"
    )
    job = KpiStream(
        spark,
        f"{tmp_path}/job",
        DailyKpi(spark.read.parquet(f"{tmp_path}/catalog"), awkward.rules),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert all(
            prunes_catalog(job, get_june_viewings(awkward, day), day) for day in (1, 2)
        )
