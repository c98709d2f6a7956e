"""Test that KPI table builds and reconciliation minimize shuffling without changing results."""

from pyspark.sql.functions import col, sha1

from playtally.plans.kpi import checks, loading
from playtally.plans.kpi.daily import RULE_KEYS, DailyKpi
from playtally.session import temporary_settings
from tests.support import assert_same_rows, written_plans


def test_popular_videos_in_large_catalog_use_broadcast_join(spark, awkward, tmp_path):
    unwatched_df = spark.range(50_000).select(
        sha1(col("id").cast("string")).alias("src_video_guid")
    )
    awkward.content.unionByName(unwatched_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/catalog"
    )
    kpi = DailyKpi(spark.read.parquet(f"{tmp_path}/catalog"), awkward.rules)
    target = loading.kpi_table(spark, f"{tmp_path}/kpi")
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ), written_plans() as plans:
        loading.build_table(kpi, awkward.detail, target)
        report_df = checks.reconcile_with_feed(kpi, awkward.detail, target)
    joins = [
        line for plan in plans for line in plan.splitlines() if "LeftOuter" in line
    ]
    assert ["BroadcastHashJoin" in join for join in joins] == [True, False] * 2
    assert_same_rows(target.read(), kpi.summary(awkward.detail))
    assert {row.is_current for row in report_df.collect()} == {True}


def test_packed_keys_distinguish_nulls_empty_strings_and_separators(spark):
    values = [None, "", ":", "a", "a:", ":a", "-1", "1:a", "a:-1", "0:"]
    rows = [
        (first, second, *[""] * (len(RULE_KEYS) - 2))
        for first in values
        for second in values
    ]
    keys_df = spark.createDataFrame(
        rows, ", ".join(f"{key} string" for key in RULE_KEYS)
    )
    assert keys_df.select(*checks._packed_keys(keys_df)).distinct().count() == len(rows)
