"""End-to-end CLI tests, from argument parsing to stored output."""

import shlex
from datetime import date, datetime
from pathlib import Path

import pytest

from playtally.cli import main
from playtally.plans.ingest.catalog_changes import StoredCatalog
from playtally.plans.ingest.clickstream import ValidatedClickstream
from playtally.plans.ingest.statements import Statements
from playtally.plans.ingest.suite_report import SuiteFigures
from playtally.plans.kpi.loading import notices_table
from playtally.sources.csv_folders import read_csv
from playtally.sources.scratch import create_scratch_namespace
from playtally.sources.tables import Table
from playtally.streaming.progress import ResumePoints
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    read_stored_rules,
    write_feeds,
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(awkward, target):
    return lambda line: main(
        [*shlex.split(line.replace("TARGET", target)), "--feeds", awkward.location]
    )


@pytest.mark.parametrize(
    ("line", "output", "query"),
    [
        ("build-kpi", Table, "daily_video_kpi"),
        ("report-partners --run-day 2024-07-01", Table, "partner_prior_month"),
        (
            "backfill-networks --first-day 2023-01-01 --last-day 2024-06-29",
            Table,
            "monthly_backfill",
        ),
        ("ingest-statements", Statements, "partner_file_ingest"),
        ("upsert-suite-report --since 2020-01-01", SuiteFigures, "suite_report_upsert"),
        ("merge-catalog --first-change 0", StoredCatalog, "content_catalog_merge"),
    ],
)
def test_commands_write_expected_tables(
    spark, awkward, run, target, line, output, query
):
    assert run(f"{line} --target TARGET") == 0
    assert_matches_sql(output(spark, target).read(), query, awkward.location)


def test_daily_load_applies_options_skips_rerun_and_supports_restatement(
    spark, run, target, capsys
):
    options = "--target TARGET --start 2024-06-01 --sheet clickstream --exclude-partners p|syn q|syn"
    for _ in range(2):
        run(f"load-kpi {options} --run-time 2024-06-03T23:00-05:00 --closed-days-only")
    assert capsys.readouterr().out.splitlines() == [
        "Done.",
        f"{target} now reaches 2024-06-03.",
        "Nothing to do.",
    ]
    table = Table(spark, target, "day_dt")
    assert table.partitions() == ["2024-06-01", "2024-06-02", "2024-06-03"]
    assert set(collect_sorted_rows(table.read(), "caca_partner")) == {
        ("none",),
        ("affiliate",),
    }
    assert run(f"check-kpi {options}") == 1
    assert "2024-06-03: " in capsys.readouterr().out
    assert (
        run(f"restate-kpi {options} --since 2024-06-04T04:00 --run-day 2024-07-01") == 0
    )
    assert run(f"check-kpi {options}") == 0


def test_rules_can_be_exported_edited_and_used_from_csv(run, target, capsys):
    assert run("export-rules --target TARGET") == 0
    (exported_path,) = Path(target).glob("sheet=clickstream_bq/*.csv")
    edited_path = Path(target).with_name("edited.csv")
    edited_path.write_text(
        exported_path.read_text("utf-8").replace("geo_country_cd", "no_such_column"),
        "utf-8",
    )
    assert run("check-rules clickstream_bq --worksheets TARGET") == 0
    assert run(f"check-rules clickstream_bq --worksheets {edited_path}") == 1
    assert "stage 1, region: " in capsys.readouterr().out


def test_worksheet_with_bom_and_crlf_passes_validation(run, target):
    assert run("export-rules --target TARGET --sheet clickstream_bq") == 0
    assert run("check-rules clickstream_bq --worksheets TARGET/clickstream_bq.csv") == 0
    assert run("export-rules --target TARGET --sheet draft") == 0
    assert run("try-worksheet TARGET/draft.csv --target TARGET/kpi") == 1
    assert not Path(target, "kpi").exists()


def test_future_dated_row_does_not_stall_daily_load(spark, tmp_path, target, capsys):
    arrivals = [(1, 2), (20, 2), (2, 3), (3, 4)]
    rows = [
        {"day_dt": date(2024, 1, day), "load_ts": datetime(2024, 1, load_day, 7)}
        for day, load_day in arrivals
    ]
    feeds = write_feeds(
        tmp_path / "feeds", {"video_detail": rows, "rule_sheet": read_stored_rules()}
    )
    for day in (2, 3, 4):
        main(
            shlex.split(
                f"load-kpi --feeds {feeds} --target {target} --run-time 2024-01-0{day}T12:00"
            )
        )
    assert Table(spark, target, "day_dt").partitions() == [
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    assert "future" not in capsys.readouterr().out.replace(target, "")
    main(
        shlex.split(
            f"load-kpi --feeds {feeds} --target {target} --run-time 2024-01-05T12:00 --no-closed-days-only"
        )
    )
    assert "now reaches 2024-01-20. That is in the future" in capsys.readouterr().out


def test_named_table_loads_are_idempotent(spark, run, capsys):
    namespace = create_scratch_namespace(spark)
    time_options = "--run-time 2024-06-02T12:00 --start 2024-06-01"
    for _ in range(2):
        run(f"load-kpi --in-catalog --target {namespace}.kpi {time_options}")
        run(
            f"load-brand-months --in-catalog --target {namespace}.brands --run-time 2023-02-01"
        )
    run(
        f"load-warehouse --daily-table {namespace}.kpi --monthly-table {namespace}.brands {time_options}"
    )
    assert capsys.readouterr().out.splitlines() == [
        "Done.",
        f"{namespace}.kpi now reaches 2024-06-01.",
        "Done.",
        *["Nothing to do."] * 2,
        f"daily: from 2024-06-01 to 2024-06-01, {spark.table(f'{namespace}.kpi').count()} rows",
        f"monthly: from 202301 to 202301, {spark.table(f'{namespace}.brands').count()} rows",
    ]


def test_invalid_sheet_is_reported_and_nothing_is_written(spark, run, target, capsys):
    assert (run("check-rules clickstream_bq"), run("check-rules draft")) == (0, 1)
    assert run("build-kpi --target TARGET --sheet draft") == 1
    assert "mvpd_provider" in capsys.readouterr().err
    assert not Table(spark, target).exists()


def test_store_sql_writes_parameterized_query_results(spark, awkward, run, target):
    sql = "'SELECT goal_id FROM IDENTIFIER(:source) WHERE goal_id < :bound'"
    line = f"store-sql {sql} --view series_goals --parameter source=series_goals --parameter bound=2 --target TARGET"
    assert [run(f"{line} --call {call_id}") for call_id in (1, 1, 2)] == [0, 1, 0]
    assert collect_sorted_rows(Table(spark, target).read()) == [(0,), (0,), (1,), (1,)]


def test_nightly_runs_load_closed_days_and_warn_of_missed_days(spark, run, target):
    for day in ("2023-01-03", "2023-01-05"):
        assert run(f"nightly --target TARGET --run-day {day} --closed-days-only") == 0
    assert Table(spark, f"{target}/daily_video_kpi", "day_dt").partitions()[-2:] == [
        "2023-01-02",
        "2023-01-04",
    ]
    assert Table(spark, f"{target}/job_log").read().filter("finished").count() == 16
    notices_df = notices_table(Table(spark, f"{target}/daily_video_kpi")).read()
    assert collect_sorted_rows(notices_df, "missed_days", "warning") == [
        (0, False),
        (1, True),
    ]


def test_deliver_writes_requested_output_only_when_due(run, target):
    run("deliver late_night_csv --target TARGET --run-day 2024-07-02")
    assert not Path(target).exists()
    run("deliver late_night_csv --target TARGET --run-day 2024-07-01")
    assert [output.name for output in Path(target).iterdir()] == ["late_night_csv"]


def test_monthly_load_runs_only_on_first_of_month(spark, run, target):
    run("load-brand-months --target TARGET --run-time 2023-02-02")
    assert not Table(spark, target).exists()
    run("load-brand-months --target TARGET --run-time 2023-02-01")
    assert Table(spark, target, "month_id").partitions() == ["202212", "202301"]


def test_validation_can_be_limited_to_date_range(spark, run, target):
    run(
        "validate-clickstream --target TARGET --first-day 2024-06-01 --last-day 2024-06-02"
    )
    assert ValidatedClickstream(spark, target).clean.partitions() == [
        "2024-06-01",
        "2024-06-02",
    ]


def test_draw_panel_overwrites_previous_sample(spark, awkward, run, target):
    for fraction in (0.5, 1):
        run(f"draw-panel --target TARGET --share {fraction} --seed 3")
    assert_same_rows(
        Table(spark, target).read(), awkward.detail.dropna(subset="visitor_id")
    )


def test_stream_processes_available_input_files(spark, awkward, run, target, tmp_path):
    awkward.events.repartition(2).write.parquet(str(tmp_path / "inbox"))
    run(
        f"stream resume-points --inbox {tmp_path}/inbox --files-per-batch 1 --target TARGET"
    )
    assert_matches_sql(
        ResumePoints(spark, target).read(), "stream_resume_points", awkward.location
    )


def test_queries_are_listed_shown_and_exported(spark, awkward, run, target, capsys):
    assert (
        main(["list"]),
        run("check-freshness"),
        run("query latest_month --csv TARGET"),
    ) == (0, 0, 0)
    stdout = capsys.readouterr().out
    assert "cohort_retention: " in stdout and "networks_archive" in stdout
    assert_matches_sql(
        read_csv(spark, target, "latest_month_id int"), "latest_month", awkward.location
    )
