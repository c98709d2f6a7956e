"""Tests for table writes and incremental loads, especially recovery from interrupted writes."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from playtally.operators.filters import filter_days
from playtally.operators.loads import (
    compute_freshness,
    load_days,
    load_months,
    get_loaded_days,
)
from playtally.operators.periods import month_windows, monthly_totals
from playtally.sources.catalog_tables import CatalogTable
from playtally.sources.frames import create_small_df
from playtally.sources.schemas import SchemaError
from playtally.sources.scratch import create_scratch_namespace
from playtally.sources.tables import BucketedTable, Table
from tests.support import list_data_files, collect_sorted_rows, stopped_write


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def make_daily_amounts(spark, *rows):
    return create_small_df(
        spark,
        [(day(day_of_month), amount) for day_of_month, amount in rows],
        "day_dt date, amount bigint",
    )


def read_daily_amounts(table):
    return sorted((day_dt.day, amount) for day_dt, amount in table.read().collect())


def add_up(old, new):
    return old.unionByName(new).groupBy("day_dt").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "day_dt")


def test_append_creates_table_and_keeps_duplicates(spark, table):
    assert not table.exists()
    table.append(make_daily_amounts(spark, (1, 5)))
    table.append(make_daily_amounts(spark, (1, 5)).select("amount", "day_dt"))
    assert read_daily_amounts(table) == [(1, 5), (1, 5)]
    assert spark.read.parquet(table.path).count() == 2


def test_preserves_empty_table_schema_and_string_partition_type(spark, table):
    df = make_daily_amounts(spark, (1, 5)).withColumn(
        "day_dt", col("day_dt").cast("string")
    )
    for batch_df in (df.limit(0), df):
        table.load(batch_df)
        assert table.read().dtypes == [("day_dt", "string"), ("amount", "bigint")]


@pytest.mark.parametrize(
    "columns", [["day_dt"], ["day_dt", "string(amount) AS amount"], ["*", "1 AS extra"]]
)
def test_load_rejects_schema_mismatch(spark, table, columns):
    table.load(make_daily_amounts(spark, (1, 5)))
    with pytest.raises(SchemaError):
        table.load(make_daily_amounts(spark, (2, 5)).selectExpr(*columns))
    assert read_daily_amounts(table) == [(1, 5)]


def test_does_not_overwrite_externally_written_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/theirs").overwrite(spark.range(1))
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 3


def test_rejects_bucket_count_mismatch(spark, tmp_path):
    four_bucket_table, eight_bucket_table = (
        BucketedTable(spark, str(tmp_path), ["id"], num_buckets)
        for num_buckets in (4, 8)
    )
    four_bucket_table.append(four_bucket_table.with_bucket(spark.range(9)))
    with pytest.raises(SchemaError):
        eight_bucket_table.append(eight_bucket_table.with_bucket(spark.range(9)))


def test_failed_query_leaves_table_unchanged(spark, table):
    table.load(make_daily_amounts(spark, (1, 5)))
    failing_df = (
        make_daily_amounts(spark, (2, 1), (3, 0))
        .repartition(2)
        .selectExpr("day_dt", "6 div amount AS amount")
    )
    with pytest.raises(PySparkException):
        table.load(failing_df)
    assert read_daily_amounts(table) == [(1, 5)]


def test_create_can_be_retried_after_failed_query(spark, table):
    with pytest.raises(PySparkException):
        table.create(
            make_daily_amounts(spark, (1, 0))
            .repartition(2)
            .selectExpr("day_dt", "6 div amount AS amount")
        )
    table.create(make_daily_amounts(spark, (1, 5)))
    assert read_daily_amounts(table) == [(1, 5)]


def test_partially_written_partitions_are_ignored_and_replaced(spark, table):
    table.load(make_daily_amounts(spark, (1, 5)))
    committed_files = list_data_files(table.path)
    with stopped_write(keep="amount = 1"):
        table.load(make_daily_amounts(spark, (2, 1), (2, 2), (3, 1)))
    assert spark.read.parquet(table.path).count() == 3
    assert (get_loaded_days(table), read_daily_amounts(table)) == ([day(1)], [(1, 5)])

    table.load(make_daily_amounts(spark, (2, 1), (2, 2)))
    assert read_daily_amounts(table) == [(1, 5), (2, 1), (2, 2)]
    assert get_loaded_days(table) == [day(1), day(2)]
    assert committed_files <= list_data_files(table.path)


def test_load_completes_after_two_interruptions(spark, table):
    df = make_daily_amounts(spark, (1, 1), (1, 2), (2, 1), (2, 2))
    for predicate in ("amount = 1", "amount = 2"):
        with stopped_write(predicate):
            load_days(table, lambda *date_range: filter_days(df, *date_range))
    load_days(table, lambda *date_range: filter_days(df, *date_range))
    assert read_daily_amounts(table) == [(1, 1), (1, 2), (2, 1), (2, 2)]


OTHER_WRITES = {
    "replace": Table.replace,
    "overwrite": Table.overwrite,
    "append": Table.append,
    "merge": lambda table, df: table.merge(df, add_up),
}


@pytest.mark.parametrize("write", OTHER_WRITES)
def test_resumed_load_preserves_partitions_committed_after_interruption(
    spark, table, write
):
    source_df = make_daily_amounts(
        spark,
        *[
            (day_of_month, amount)
            for day_of_month in (1, 3, 4, 5, 6, 7)
            for amount in (1, 2)
        ],
    )
    load_days(
        table, lambda *date_range: filter_days(source_df, *date_range), through=day(3)
    )
    with stopped_write(keep="amount = 1 AND day_dt < '2024-01-06'"):
        load_days(table, lambda *date_range: filter_days(source_df, *date_range))
    # Day 2 precedes the interrupted load's range, day 4 was partially written, and day 6 follows a day still pending.
    OTHER_WRITES[write](table, make_daily_amounts(spark, (2, 9), (4, 9), (6, 9)))
    assert read_daily_amounts(table) == [
        (1, 1),
        (1, 2),
        (2, 9),
        (3, 1),
        (3, 2),
        (4, 9),
        (6, 9),
    ]
    load_days(table, lambda *date_range: filter_days(source_df, *date_range))
    assert read_daily_amounts(table) == [
        (1, 1),
        (1, 2),
        (2, 9),
        (3, 1),
        (3, 2),
        (4, 9),
        (5, 1),
        (5, 2),
        (6, 9),
        (7, 1),
        (7, 2),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    spark, table
):
    null_date_df = make_daily_amounts(spark, (1, 7)).withColumn(
        "day_dt", lit(None).cast("date")
    )
    for batch_df in (
        make_daily_amounts(spark, (1, 1), (2, 1)),
        make_daily_amounts(spark, (1, 1), (1, 2)),
    ):
        table.append(batch_df.union(null_date_df))
    rows_before = collect_sorted_rows(table.read())
    unfragmented_files = list_data_files(f"{table.path}/day_dt=2024-01-02")
    with stopped_write(keep="amount = 1"):
        table.compact()
    table.compact()
    assert collect_sorted_rows(
        table.read()
    ) == rows_before and unfragmented_files <= list_data_files(table.path)
    assert collect_sorted_rows(table.file_sizes(), "files") == [(1,)] * 3
    assert table.compact() == []


def test_large_partition_is_compacted_to_target_file_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day_dt", rebalance=False)
    df = spark.range(60_000, numPartitions=40).select(
        lit(day(1)).alias("day_dt"), xxhash64("id").alias("amount")
    )
    table.append(df)
    assert table.compact(file_bytes=100_000) == ["2024-01-01"]
    assert all(
        50_000 < file.stat().st_size < 110_000 for file in list_data_files(table.path)
    )
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(df)
        and table.compact(file_bytes=100_000) == []
    )


def test_catalog_table_loads_incrementally_from_its_latest_day(spark):
    catalog_table = CatalogTable(
        spark, f"{create_scratch_namespace(spark)}.figures", "day_dt"
    )
    initial_df = make_daily_amounts(spark, (1, 1), (2, 1), (3, 1))
    updated_df = make_daily_amounts(spark, (1, 2), (2, 2), (4, 2))

    def load(source_df, **options):
        return load_days(
            catalog_table,
            lambda *date_range: filter_days(source_df, *date_range),
            **options,
        )

    assert [load(initial_df, through=day(end_day)) for end_day in (1, 3, 3)] == [
        True,
        True,
        False,
    ]
    load(updated_df, lookback_days=2)
    assert collect_sorted_rows(catalog_table.read(), "day_dt", "amount") == [
        (day(1), 1),
        (day(2), 2),
        (day(4), 2),
    ]
    with pytest.raises(SchemaError, match="extra is not expected"):
        load(make_daily_amounts(spark, (5, 1)).withColumn("extra", lit(0)))


def test_orphaned_task_files_are_not_committed_by_later_append(spark, table):
    table.append(make_daily_amounts(spark, (1, 5)))
    orphan_path = f"{table.path}/_temporary/0/task_1_0001_m_000000/day_dt=2024-01-02"
    make_daily_amounts(spark, (2, 7)).drop("day_dt").write.parquet(orphan_path)
    table.append(make_daily_amounts(spark, (2, 7)))
    assert read_daily_amounts(table) == [(1, 5), (2, 7)]


def test_replace_clears_only_specified_partitions(spark, table):
    table.load(make_daily_amounts(spark, (1, 1), (2, 2), (3, 3)))
    table.replace(
        table.read([day(1)]).withColumn("amount", col("amount") + 10), [day(1), day(2)]
    )
    assert read_daily_amounts(table) == [(1, 11), (3, 3)]
    assert not list_data_files(f"{table.path}/_staged")


def test_interrupted_merge_is_applied_exactly_once_on_retry(spark, table):
    table.merge(make_daily_amounts(spark, (1, 1), (2, 1)), add_up, batch_id=0)
    batch_df = make_daily_amounts(spark, (1, 10), (2, 10))
    with stopped_write(keep="day_dt = '2024-01-01'"):
        table.merge(batch_df, add_up, batch_id=1)
    for _ in range(2):
        table.merge(batch_df, add_up, batch_id=1)
        assert read_daily_amounts(table) == [(1, 11), (2, 11)]


def test_append_new_completes_interrupted_append_idempotently(spark, table):
    df = make_daily_amounts(spark, (1, 1), (1, 2), (2, 3))
    with stopped_write(keep="amount = 1"):
        table.append_new(df, ["amount"])
    for _ in range(2):
        table.append_new(df, ["amount"])
        assert read_daily_amounts(table) == [(1, 1), (1, 2), (2, 3)]


def test_daily_loads_match_single_load_and_are_idempotent(spark, table):
    df = make_daily_amounts(spark, (1, 1), (2, 2), (4, 4), (5, 5))

    def load(end_day):
        return load_days(
            table,
            lambda *date_range: filter_days(df, *date_range),
            initial_start=day(2),
            through=day(end_day),
        )

    assert [load(end_day) for end_day in (1, 2, 2, 3, 4, 3)] == [
        False,
        True,
        False,
        True,
        True,
        False,
    ]
    assert read_daily_amounts(table) == [(2, 2), (4, 4)]


def test_late_rows_are_loaded_only_within_lookback_window(spark, table):
    table.load(make_daily_amounts(spark, (1, 1), (2, 1), (3, 1)))
    updated_df = make_daily_amounts(spark, (1, 2), (2, 2), (3, 2), (4, 2))
    load_days(
        table, lambda *date_range: filter_days(updated_df, *date_range), lookback_days=2
    )
    assert read_daily_amounts(table) == [(1, 1), (2, 2), (3, 2), (4, 2)]


def test_load_months_backfills_and_skips_current_month(spark, tmp_path):
    days = [date(2023, 11, 30), date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 1)]
    daily_df = create_small_df(
        spark, [(day_dt, 1) for day_dt in days], "day_dt date, amount bigint"
    )
    target = Table(spark, str(tmp_path), "month_id")

    def load(run_day):
        return load_months(
            target,
            lambda *date_range: monthly_totals(
                filter_days(daily_df, *date_range), [], ["amount"]
            ),
            run_day,
        )

    assert [
        load(date(2023, 12, 1)),
        load(date(2024, 2, 9)),
        load(date(2024, 2, 10)),
    ] == [True, True, False]
    assert collect_sorted_rows(target.read()) == [(202311, 1), (202312, 1), (202401, 1)]


def test_month_windows_are_clipped_to_date_range(spark):
    assert collect_sorted_rows(
        month_windows(spark, date(2023, 12, 30), date(2024, 2, 10))
    ) == [
        (202312, date(2023, 12, 30), date(2023, 12, 31)),
        (202401, day(1), day(31)),
        (202402, date(2024, 2, 1), date(2024, 2, 10)),
    ]
    assert month_windows(spark, day(2), day(1)).isEmpty()


def test_freshness_distinguishes_five_statuses(spark):
    rows_by_status = {
        "current": [(30, 1)],
        "due": [(29, 1)],
        "behind": [(28, 1)],
        "ahead": [(31, 1)],
        "empty": [],
    }
    report_df = compute_freshness(
        {
            name: (make_daily_amounts(spark, *rows), "day_dt")
            for name, rows in rows_by_status.items()
        },
        day(31),
    )
    assert collect_sorted_rows(report_df, "table_nm", "status") == sorted(
        zip(rows_by_status, rows_by_status)
    )
