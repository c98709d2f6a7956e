"""Tests for feeds, CSV import and export, SQL queries and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from playtally.session import temporary_settings
from playtally.sources.catalog_tables import CatalogTable
from playtally.sources.csv_folders import export_csv, read_csv
from playtally.sources.feeds import Feeds, read_feed_stream
from playtally.sources.frames import create_small_df
from playtally.sources.schemas import SchemaError, enforce_schema
from playtally.sources.scratch import (
    CHECKPOINT_SETTING,
    discard,
    scratch_path,
    get_shared_dir,
    materialize,
)
from playtally.sources.sql import read_query, store_query_result
from playtally.sources.tables import Table
from playtally.sources.worksheets import (
    read_worksheets,
    save_worksheet,
    write_worksheets,
)
from tests.support import assert_same_rows, feed, get_physical_plan, collect_sorted_rows

TRICKY_TEXT = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "\r",
    "a\r\nb",
    "x\n",
    "#a",
    "﻿a",
    "\0",
    "\\N",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text(alphabet='",\\\r\n #a'), max_size=40))
@example(TRICKY_TEXT)
def test_csv_round_trip_preserves_arbitrary_text(spark, values):
    rows = [(value, index, value) for index, value in enumerate(values)]
    df = create_small_df(spark, rows, "first string, number int, last string")
    path = scratch_path(spark, "csv")
    export_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), rows)


def test_export_csv_writes_header_and_overwrites_previous_export(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["id\n0\n"]


def test_export_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="budget.csv"):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "budget.csv").read_text() == "keep me"


def test_worksheets_round_trip_with_any_sheet_name(spark, tmp_path):
    sheet_names = ["plain", "", "a/b=c", "007", " spaced "]
    catalog_df = feed(
        spark,
        "rule_sheet",
        [{"sheet_nm": n, "filter_name": n} for n in sheet_names],
        filter_value='"a",\nb',
    )
    write_worksheets(catalog_df, str(tmp_path))
    assert len(list(tmp_path.glob("sheet=*"))) == len(sheet_names)
    assert_same_rows(read_worksheets(spark, str(tmp_path)), catalog_df)


@pytest.mark.parametrize(("mark", "line_end"), [("\ufeff", "\r\n"), ("", "\n")])
def test_worksheet_requires_only_filter_name_and_value_columns(
    spark, tmp_path, mark, line_end
):
    records = [
        "filter_value,comment,filter_name",
        '"a,\r\n""b""\nc",why,x',
        "",
        " 2 ,,x",
        ",,",
    ]
    (tmp_path / "my sheet.csv").write_bytes(
        (mark + line_end.join(records) + line_end).encode()
    )
    expected = [
        (1, "x", 'a,\r\n"b"\nc'),
        (2, None, None),
        (3, "x", " 2 "),
        (4, None, None),
    ]
    assert collect_sorted_rows(read_worksheets(spark, str(tmp_path))) == [
        ("my sheet", *row) for row in expected
    ]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("filter_name,rule\nx,1\n", "filter_value is missing"),
        ('filter_name,filter_value\nx,"', "quote"),
    ],
)
def test_invalid_worksheet_error_reports_file_name(spark, tmp_path, text, fault):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(SchemaError, match=f"bad.csv.*{fault}"):
        read_worksheets(spark, str(tmp_path / "bad.csv"))


def test_save_worksheet_writes_spreadsheet_compatible_csv(spark, tmp_path):
    rules = [
        {"sheet_row": 9, "filter_name": "b", "filter_value": '"x",\ny'},
        {"sheet_row": 2, "filter_name": "a"},
    ]
    csv_path = save_worksheet(
        feed(spark, "rule_sheet", rules, sheet_nm="s"), "s", str(tmp_path)
    )
    assert (
        Path(csv_path).read_bytes()
        == '\ufefffilter_value,comment,filter_name\r\n,,a\r\n"""x"",\ny",,b\r\n'.encode()
    )


def test_column_missing_from_latest_partition_raises_schema_error(
    spark, awkward, tmp_path
):
    feed_dir = f"{tmp_path}/video_detail.parquet"
    column = "v32_video_partner_cd"
    awkward.detail.filter("day_dt = '2024-06-01'").write.partitionBy("day_dt").parquet(
        feed_dir
    )
    renamed_df = awkward.detail.filter("day_dt = '2024-06-02'").withColumnRenamed(
        column, "partner"
    )
    renamed_df.write.partitionBy("day_dt").parquet(feed_dir, "append")
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        Feeds(spark, str(tmp_path)).read("video_detail")
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        read_feed_stream(spark, "video_detail", feed_dir)


def test_date_partitioned_feed_supports_partition_pruning(spark, awkward, tmp_path):
    two_days_df = awkward.detail.filter(
        col("day_dt").between(date(2024, 6, 1), date(2024, 6, 2))
    )
    two_days_df.write.partitionBy("day_dt").parquet(f"{tmp_path}/video_detail.parquet")
    detail_df = Feeds(spark, str(tmp_path)).detail
    assert_same_rows(detail_df, two_days_df)
    assert "PartitionFilters: [isnotnull(day_dt" in get_physical_plan(
        detail_df.filter("day_dt > '2024-06-01'")
    )


def test_reads_feeds_from_database_tables(spark, awkward):
    spark.sql("CREATE DATABASE warehouse")
    awkward.content.write.saveAsTable("warehouse.video_content")
    assert_same_rows(Feeds(spark, "database:warehouse").content, awkward.content)


def test_enforce_schema_reports_every_missing_or_mistyped_column(awkward):
    invalid_df = awkward.detail.drop("visitor_id").withColumn(
        "day_dt", lit("2024-01-01")
    )
    with pytest.raises(
        SchemaError, match="day_dt is string, not date; visitor_id is missing"
    ):
        enforce_schema(invalid_df, "video_detail")


def test_query_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1'='1"
    assert collect_sorted_rows(
        read_query(spark, "SELECT :name, 'x' = :name", {"name": payload})
    ) == [(payload, False)]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_store_query_result_creates_table_on_call_one_and_inserts_otherwise(
    spark, tmp_path, in_catalog
):
    target = (
        CatalogTable(spark, "numbers")
        if in_catalog
        else Table(spark, str(tmp_path / "numbers"))
    )
    with pytest.raises(FileNotFoundError):
        store_query_result("SELECT :n AS a, 0 AS b", {"n": 9}, target, call_number=2)
    store_query_result("SELECT :n AS a, 0 AS b", {"n": 1}, target, call_number=1)
    store_query_result("SELECT 0 AS b, :n AS a", {"n": 1}, target, call_number=0)
    with pytest.raises(FileExistsError):
        store_query_result("SELECT :n AS a, 0 AS b", {"n": 9}, target, call_number=1)
    with pytest.raises(SchemaError):
        store_query_result("SELECT :n AS a", {"n": 9}, target, call_number=2)
    assert collect_sorted_rows(target.read()) == [(1, 0), (1, 0)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert materialized_df.inputFiles() and all(
        file.startswith(checkpoint_uri) for file in materialized_df.inputFiles()
    )


def test_discard_deletes_files_only_for_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    discard(materialized_df.select("id"), spark.read.parquet(str(files[0].parent)))
    assert all(file.exists() for file in files)
    discard(materialized_df)
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_temporary_settings_restores_config_after_exception(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "own.flag": "on"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.flag", None),
    ) == ("8", None)
