"""Tests that validation shuffles the wide clickstream rows only once."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id

from playtally.operators.duplicates import count_duplicates
from playtally.plans.ingest.clickstream import (
    ValidatedClickstream,
    row_rejection_reason,
)
from playtally.sources.frames import create_small_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    get_input_rows_by_stage,
    written_plans,
)


def test_clean_rows_are_written_to_few_files_without_second_shuffle(
    spark, awkward, tmp_path
):
    clickstream = ValidatedClickstream(spark, str(tmp_path))
    with written_plans() as plans:
        clickstream.validate(awkward.detail)
    (clean_plan,) = [plan for plan in plans if "Filter isnull(fault" in plan]
    assert "Exchange" not in clean_plan
    num_days = len(clickstream.clean.partitions())
    assert (
        len(list_data_files(clickstream.clean.path))
        <= num_days + spark.sparkContext.defaultParallelism
    )


def test_duplicate_counts_are_exact_for_hot_and_regular_keys(spark, no_broadcast):
    # Rows that differ only in which column is null have the same hash.
    rows = (
        [(1, "a", None)] * 40
        + [(1, None, "a"), (None, None, None), (2, "b", None)] * 2
        + [(2, None, "b")]
    )
    df = spark.createDataFrame(rows, "day int, left string, right string")
    assert_same_rows(
        count_duplicates(df, ["day"], hot_copies=10),
        df.groupBy(*df.columns).agg(F.count("*")),
    )


def test_validation_scans_feed_twice_and_staged_copy_once(spark, awkward, tmp_path):
    (valid_row,) = awkward.detail.filter(isnull(row_rejection_reason())).head(1)
    visitors_df = spark.range(20_000).select((col("id") % 19_900).alias("visitor_id"))
    create_small_df(spark, [valid_row], awkward.detail.schema).drop("visitor_id").join(
        visitors_df
    ).write.parquet(f"{tmp_path}/in")
    clickstream = ValidatedClickstream(spark, f"{tmp_path}/out")
    input_rows_before = get_input_rows_by_stage(spark)
    clickstream.validate(spark.read.parquet(f"{tmp_path}/in"))
    assert (
        20_000
        <= sum((get_input_rows_by_stage(spark) - input_rows_before).values())
        < 3.1 * 20_000
    )
    assert_same_rows(
        clickstream.report().select("verdict", "row_cnt"),
        [("clean", 19_900), ("duplicate", 100)],
    )


def test_skewed_day_is_distributed_evenly_even_when_null(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS day", "id"
    )
    counts_df = count_duplicates(skewed_df, ["day"])
    assert "rangepartitioning" not in get_physical_plan(counts_df)
    rows_per_task = [
        count
        for _, count in counts_df.groupBy(spark_partition_id()).sum("count").collect()
    ]
    assert (
        sum(rows_per_task) == 60_000
        and max(rows_per_task) < 1.1 * 60_000 / spark.sparkContext.defaultParallelism
    )


def test_validating_empty_input_preserves_existing_partitions(spark, awkward, tmp_path):
    clickstream = ValidatedClickstream(spark, str(tmp_path))
    clickstream.validate(awkward.detail.limit(0))
    assert clickstream.report().isEmpty()
    null_date_df = awkward.detail.filter(isnull("day_dt"))
    for batch_df in (null_date_df, null_date_df.limit(0)):
        clickstream.validate(batch_df)
        assert_same_rows(clickstream.quarantine.read().drop("verdict"), null_date_df)
