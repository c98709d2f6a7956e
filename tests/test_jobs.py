"""Test scheduled jobs across runs: incremental loads, rewrites, run logging and input validation."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, to_date

from playtally.defaults import RUN_DAY, scheduled_run_time
from playtally.operators.snapshots import Snapshots
from playtally.plans.ingest.catalog_changes import StoredCatalog
from playtally.plans.ingest.clickstream import ValidatedClickstream
from playtally.plans.ingest.queries import detail_compaction
from playtally.plans.ingest.statements import Statements
from playtally.plans.ingest.suite_report import SuiteFigures
from playtally.plans.ingest.upkeep import StoredFeed, erase_expired_visitors
from playtally.plans.kpi import checks, loading
from playtally.plans.kpi.daily import DailyKpi
from playtally.plans.networks.traffic import backfill, compute_monthly_traffic
from playtally.plans.reports import monthly
from playtally.plans.reports.daily_tables import (
    refresh_suite_titles,
    compute_suite_title_mtd,
)
from playtally.plans.reports.nightly import Deliveries, JobFailure, run_jobs
from playtally.plans.reports.playback_index import PlaybackIndex
from playtally.plans.reports.queries import nightly_run
from playtally.sources.schemas import SchemaError
from playtally.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    feed,
    collect_sorted_rows,
    run_crosscheck_sql,
    stopped_write,
)


def make_viewings(spark, *arrivals):
    """Build a detail feed with one media start per (event day, load day) pair in January 2024, loaded at 07:00."""
    rows = [
        {"day_dt": date(2024, 1, day), "load_ts": datetime(2024, 1, load_day, 7)}
        for day, load_day in arrivals
    ]
    return feed(spark, "video_detail", rows, media_start_cnt=1)


def noon(day: int) -> datetime:
    return scheduled_run_time(date(2024, 1, day))


def collect_streams_by_day(table):
    return {
        int(day[-2:]): streams
        for day, streams in collect_sorted_rows(table.read(), "day_dt", "strms")
    }


@pytest.fixture(scope="module")
def kpi(awkward):
    return DailyKpi.of(awkward)


@pytest.fixture
def target(spark, tmp_path):
    return loading.kpi_table(spark, str(tmp_path / "kpi"))


def test_daily_load_records_notices_and_warns_of_missed_days(spark, kpi, target):
    detail_df = make_viewings(spark, (1, 2), (2, 3), (2, 5), (3, 4), (4, 5))
    assert [
        loading.run_daily_load(kpi, detail_df, target, noon(day))
        for day in (2, 3, 3, 5)
    ] == [True, True, False, True]
    assert collect_streams_by_day(target) == {1: 1, 2: 1, 3: 1, 4: 1}
    assert collect_sorted_rows(
        loading.notices_table(target).read(), "run_ts", "found_dt", "warning"
    ) == [
        (noon(2), None, False),
        (noon(3), date(2024, 1, 1), False),
        (noon(5), date(2024, 1, 2), True),
    ]


@pytest.mark.parametrize(
    ("closed_days_only", "expected"), [(False, {1: 1, 2: 1}), (True, {1: 1, 2: 2})]
)
def test_closed_days_only_defers_incomplete_day_to_next_run(
    spark, kpi, target, closed_days_only, expected
):
    detail_df = make_viewings(spark, (1, 2), (2, 2), (2, 3))
    for day in (2, 3):
        loading.run_daily_load(
            kpi, detail_df, target, noon(day), closed_days_only=closed_days_only
        )
    assert collect_streams_by_day(target) == expected


def test_restatement_rewrites_only_affected_partitions(spark, kpi, target):
    on_time_df = make_viewings(spark, (1, 2), (2, 3))
    loading.build_table(kpi, on_time_df, target)
    unaffected_files = list_data_files(f"{target.path}/day_dt=2024-01-02")
    excluded_df = make_viewings(spark, (2, 9)).withColumn(
        "v9_rsid", lit("suite_blocked")
    )
    detail_df = on_time_df.union(make_viewings(spark, (1, 9), (5, 9))).union(
        excluded_df
    )
    for _ in range(2):
        assert loading.restate_late_days(kpi, detail_df, target, since=noon(3)) == [
            "2024-01-01",
            "2024-01-05",
        ]
        assert collect_streams_by_day(target) == {1: 2, 2: 1, 5: 1}
    assert unaffected_files == list_data_files(f"{target.path}/day_dt=2024-01-02")


def test_rebuilding_drops_days_that_no_longer_have_rows(spark, kpi, target):
    loading.build_table(kpi, make_viewings(spark, (1, 2), (2, 3)), target)
    loading.build_table(kpi, make_viewings(spark, (2, 3), (2, 3), (3, 4)), target)
    assert collect_streams_by_day(target) == {2: 2, 3: 1}


def test_incremental_load_reloads_partition_emptied_by_rebuild(spark, kpi, target):
    loading.build_table(kpi, make_viewings(spark, (1, 2), (3, 4)), target)
    loading.build_table(kpi, make_viewings(spark, (1, 2)), target)
    loading.load_new_days(kpi, make_viewings(spark, (1, 2), (2, 3), (3, 4)), target)
    assert collect_streams_by_day(target) == {1: 1, 2: 1, 3: 1}
    assert target.partitions()[-1] == "2024-01-03"


def test_reconciliation_detects_stale_duplicated_and_missing_days(spark, kpi, target):
    on_time_df = make_viewings(spark, (1, 2), (2, 3), (4, 5))
    loading.build_table(kpi, make_viewings(spark), target)
    assert checks.reconcile_with_feed(kpi, on_time_df, target).isEmpty()
    loading.build_table(kpi, on_time_df, target)
    target.append(kpi.summary(make_viewings(spark, (4, 5))))
    report_df = checks.reconcile_with_feed(
        kpi, on_time_df.union(make_viewings(spark, (2, 9), (3, 9), (8, 9))), target
    )
    assert collect_sorted_rows(
        report_df,
        "day_dt",
        "missing_rows",
        "surplus_rows",
        "changed_rows",
        "is_current",
    ) == [
        ("2024-01-01", 0, 0, 0, True),
        ("2024-01-02", 0, 0, 1, False),
        ("2024-01-03", 1, 0, 0, False),
        ("2024-01-04", 0, 1, 1, False),
    ]


def test_backfill_resumes_and_fills_partial_and_earlier_months(
    spark, awkward, tmp_path
):
    inputs = (awkward.detail, Snapshots(awkward.archive))
    target = Table(spark, str(tmp_path), "month_id")
    backfill(*inputs, target, date(2023, 6, 1), date(2024, 3, 2))
    june_files = list_data_files(f"{target.path}/month_id=202306")
    full_range = date(2023, 1, 1), date(2024, 6, 29)
    with stopped_write(keep="network_id = 0"):
        backfill(*inputs, target, *full_range)
    backfill(*inputs, target, *full_range, months_per_write=4)
    assert_same_rows(target.read(), compute_monthly_traffic(*inputs, *full_range))
    assert june_files == list_data_files(f"{target.path}/month_id=202306")


def test_snapshot_effective_dates_are_inclusive_and_compared_chronologically(spark):
    date_strings = ["2023-9-1", "2023-10-01", "pending", "9999-12-31"]
    snapshots = Snapshots(
        feed(
            spark,
            "networks_archive",
            [{"effective_date": value} for value in date_strings],
        )
    )
    cutoffs = [date(2023, 8, 31), date(2023, 9, 1), date(2023, 9, 30), date(2030, 1, 1)]
    expected = [None, date(2023, 9, 1), date(2023, 9, 1), date(2023, 10, 1)]
    assert [snapshots.effective_date(cutoff) for cutoff in cutoffs] == expected
    days_df = feed(
        spark, "video_detail", [{"day_dt": cutoff} for cutoff in [*cutoffs, None]]
    )
    actual_df = snapshots.with_effective_date(days_df, "day_dt")
    assert_same_rows(
        actual_df.select("day_dt", "effective_date"),
        [*zip(cutoffs, expected), (None, None)],
    )


def test_monthly_jobs_write_nothing_mid_month(spark, awkward, tmp_path):
    run_day = date(2024, 7, 2)
    table = Table(spark, str(tmp_path / "table"), "month_id")
    assert not monthly.load_monthly_brand_totals(
        awkward.detail, table, scheduled_run_time(run_day)
    )
    assert not monthly.deliver_partner_report(awkward.detail, table, run_day)
    assert not monthly.deliver_brand_extract(
        awkward.detail, str(tmp_path / "brands"), run_day
    )
    assert not monthly.deliver_late_night(
        awkward.detail, awkward.content, str(tmp_path / "late"), run_day
    )
    assert not list(tmp_path.iterdir())
    assert len(Deliveries(awkward, str(tmp_path), run_day).jobs()) == 8


def test_partner_report_preserves_other_month_partitions(spark, awkward, tmp_path):
    table = Table(spark, str(tmp_path), "month_id")
    for run_day in (date(2024, 1, 1), RUN_DAY):
        monthly.deliver_partner_report(awkward.detail, table, run_day)
    assert table.partitions() == ["202312", "202406"]


def test_failure_stops_later_jobs_and_retry_resumes_from_failed_job(spark, tmp_path):
    log_table = Table(spark, str(tmp_path), "run_dt")
    calls = []

    def make_job(name):
        def run():
            calls.append(name)
            if calls == ["a", "b"]:
                raise OSError("disk full")
            return spark.range(len(calls))

        return run

    jobs = {name: make_job(name) for name in "abc"}
    with pytest.raises(JobFailure, match="Job 2, b"):
        run_jobs(jobs, log_table, RUN_DAY)
    for _ in range(2):
        run_jobs(jobs, log_table, RUN_DAY)
    assert calls == ["a", "b", "b", "c"]
    assert collect_sorted_rows(
        log_table.read(), "job_nm", "attempt", "row_cnt", "error"
    ) == [
        ("a", 1, 1, None),
        ("b", 1, None, "disk full"),
        ("b", 2, 3, None),
        ("c", 2, 4, None),
    ]
    run_jobs(jobs, log_table, date(2024, 7, 2))
    assert calls[4:] == ["a", "b", "c"]


def test_nightly_run_row_counts_match_reference_sql(spark, awkward):
    job_log = sorted(nightly_run(spark, awkward.location).collect())
    assert [(job.step_nbr, job.attempt) for job in job_log] == [
        (n, 1 if n <= 5 else 2) for n in range(1, 13)
    ]
    assert [job.row_cnt for job in job_log] == [
        len(run_crosscheck_sql(job.job_nm, awkward.location)) for job in job_log
    ]


def test_catalog_merge_handles_out_of_order_and_duplicate_changes(
    spark, awkward, tmp_path
):
    changes_df = awkward.read("content_changes")
    catalog = StoredCatalog(spark, str(tmp_path), buckets=4, merge_every=3)
    is_delete = col("change_type").eqNullSafe("delete")
    for batch_df in (
        changes_df.filter(is_delete),
        changes_df.filter(~is_delete),
        changes_df.filter("change_id < 60"),
    ):
        catalog.start(awkward.content)
        catalog.merge(batch_df)
    assert_matches_sql(catalog.read(), "content_catalog_merge", awkward.location)
    valid_df = changes_df.dropna(subset=["src_video_guid", "change_ts"]).filter(
        "change_type IN ('upsert', 'delete')"
    )
    assert_same_rows(
        catalog.quarantine.read().drop("reason"), changes_df.subtract(valid_df)
    )


def test_suite_report_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward, tmp_path
):
    report_df = awkward.read("suite_report")
    metrics_table = SuiteFigures(spark, str(tmp_path))
    for batch_filter in (
        "year(delivered_ts) = 2024",
        "year(delivered_ts) = 2023",
        "month(delivered_ts) = 2",
    ):
        metrics_table.upsert(report_df.filter(batch_filter))
    assert_matches_sql(metrics_table.read(), "suite_report_upsert", awkward.location)
    invalid_date_ids = [
        (key,)
        for key, _, day in run_crosscheck_sql("parse_iso_date", awkward.location)
        if day is None
    ]
    assert_same_rows(
        metrics_table.quarantine.read().select("report_row_id"), invalid_date_ids
    )


def test_suite_title_refresh_recomputes_only_restated_months(spark, awkward, tmp_path):
    metrics = [
        ("2023-12-31", 1, 1),
        ("2024-01-01", 1, 2),
        ("2024-01-02", 2, 3),
        ("2024-1-1", 7, 3),
        ("soon", 9, 4),
    ]
    rows = [
        {
            "report_row_id": row_id,
            "report_dt": day,
            "video_views": views,
            "delivered_ts": noon(delivery_day),
        }
        for row_id, (day, views, delivery_day) in enumerate(metrics)
    ]
    report_df = feed(spark, "suite_report", rows)
    table = Table(spark, str(tmp_path), "month_id")
    refresh_suite_titles(report_df.filter("report_row_id < 3"), awkward.rules, table)
    december_files = list_data_files(f"{table.path}/month_id=202312")
    for _ in range(2):
        refresh_suite_titles(report_df, awkward.rules, table)
        assert collect_sorted_rows(table.read(), "mtd_strms") == [(1,), (7,), (9,)]
    assert_same_rows(table.read(), compute_suite_title_mtd(report_df, awkward.rules))
    assert december_files and december_files <= list_data_files(table.path)


def test_statement_ingest_is_idempotent_and_quarantines_lines_unchanged(
    spark, awkward, tmp_path
):
    lines_df = awkward.read("partner_lines")
    statements = Statements(spark, str(tmp_path))
    for batch_df in (lines_df.filter("line_id < 200"), lines_df, lines_df):
        statements.ingest(batch_df)
    assert_matches_sql(statements.read(), "partner_file_ingest", awkward.location)
    assert (
        statements.quarantine.read()
        .select(*lines_df.columns)
        .exceptAll(lines_df)
        .isEmpty()
    )


def test_validation_preserves_all_rows_and_is_idempotent(spark, awkward, tmp_path):
    clickstream = ValidatedClickstream(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="visitor_id is missing"):
        clickstream.validate(awkward.detail.drop("visitor_id"))
    assert not list(Path(tmp_path).iterdir())
    for _ in range(2):
        clickstream.validate(awkward.detail)
    assert_same_rows(
        clickstream.clean.read().union(clickstream.quarantine.read().drop("verdict")),
        awkward.detail,
    )


def test_revalidating_corrected_day_replaces_previous_rows(spark, tmp_path):
    clickstream = ValidatedClickstream(spark, str(tmp_path))
    for starts, verdict in ((-1, "negative"), (1, "clean"), (-1, "negative")):
        clickstream.validate(
            make_viewings(spark, (1, 2)).withColumn(
                "media_start_cnt", lit(starts).cast("bigint")
            )
        )
        assert collect_sorted_rows(clickstream.report(), "verdict", "row_cnt") == [
            (verdict, 1)
        ]


def test_rebuild_after_interrupted_load_preserves_all_days(spark, kpi, target):
    loading.load_new_days(kpi, make_viewings(spark, (1, 2), (3, 4)), target)
    detail_df = make_viewings(spark, (1, 2), (2, 9), (3, 4), (4, 5), (5, 6))
    with stopped_write(keep="day_dt = '2024-01-04'"):
        loading.load_new_days(kpi, detail_df, target)
    loading.build_table(kpi, detail_df, target)
    loading.load_new_days(kpi, detail_df, target)
    assert collect_streams_by_day(target) == dict.fromkeys(range(1, 6), 1)


def test_small_catalog_merge_does_not_rewrite_existing_files(spark, awkward, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path), buckets=4)
    catalog.start(awkward.content)
    files_before = list_data_files(catalog.table.path)
    count_before = catalog.table.read().count()
    catalog.merge(awkward.read("content_changes").filter("change_id < 10"))
    assert (
        files_before < list_data_files(catalog.table.path)
        and catalog.table.read().count() <= count_before + 10
    )


def test_playback_index_prunes_indexed_days_without_matching_events(spark, tmp_path):
    rows = [
        {"event_id": day, "playback_id": day % 7, "received_ts": noon(day)}
        for day in range(1, 31)
    ]
    events_df = feed(spark, "player_events", rows)
    index = PlaybackIndex(spark, str(tmp_path))
    playback_ids_df = spark.range(3, 4).toDF("playback_id")
    for open_day in (date(2024, 1, 12), date(2024, 1, 20)):
        assert collect_sorted_rows(
            index.events_of(events_df, playback_ids_df, open_day), "event_id"
        ) == [(10,), (17,), (24,), (3,)]
    # Give every event the requested playback ID, so rescanning a day that should be pruned would return extra rows.
    scanned_df = index.events_of(
        events_df.withColumn("playback_id", lit(3).cast("bigint")),
        playback_ids_df,
        date(2024, 1, 20),
    )
    assert sorted(collect_sorted_rows(scanned_df, "event_id")) == [
        (day,) for day in (3, 10, 17, *range(20, 31))
    ]


def test_clickstream_compaction_writes_one_file_per_day_and_preserves_rows(
    spark, awkward
):
    report_df = detail_compaction(spark, awkward.location).cache()
    assert report_df.filter("files_before < deliveries OR files_after != 1").isEmpty()
    assert not report_df.filter("files_before > 1").isEmpty()
    with connect_duckdb(awkward.location) as connection:
        expected = connection.sql(
            """SELECT day_dt, count(DISTINCT [load_ts::DATE - day_dt > 1, load_ts::DATE - day_dt > 7]), count(*),
                   coalesce(sum(media_start_cnt), 0), coalesce(sum(duration_sec_qty), 0)
               FROM video_detail GROUP BY ALL"""
        ).fetchall()
    assert_same_rows(report_df.drop("files_before", "files_after"), expected)


def test_interrupted_erasure_resumes_and_preserves_other_days_and_visitors(
    spark, tmp_path
):
    # Visitor 1 has expired. Visitor 2 has an event after the cutoff, and visitor 3 shares their account.
    visits = [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (3, 20)]
    rows = [
        {"visitor_id": visitor, "day_dt": date(2024, 1, day), "load_ts": noon(day)}
        for visitor, day in visits
    ]
    events_df = feed(
        spark,
        "player_events",
        [{"visitor_id": v, "received_ts": noon(day)} for v, day in ((1, 3), (2, 15))],
    )
    detail_table = Table(spark, f"{tmp_path}/detail", "day_dt")
    events_table = Table(spark, f"{tmp_path}/events", "received_dt")
    detail_table.create(feed(spark, "video_detail", rows, v69_registration_id_nbr="a"))
    events_table.create(events_df.withColumn("received_dt", to_date("received_ts")))
    unaffected_files = list_data_files(f"{detail_table.path}/day_dt=2024-01-20")
    stored_feeds = {
        "detail": StoredFeed.clickstream(detail_table),
        "events": StoredFeed.events(events_table),
    }
    with stopped_write(keep="visitor_id = 2", table="detail"):
        erase_expired_visitors(stored_feeds, noon(10))
    assert collect_sorted_rows(erase_expired_visitors(stored_feeds, noon(10))) == [
        (date(2024, 1, 3), 1, "events")
    ]
    expected = [(2, "a"), (3, "a"), (3, "a"), *[(None, None)] * 3]
    assert (
        collect_sorted_rows(
            detail_table.read(), "visitor_id", "v69_registration_id_nbr"
        )
        == expected
    )
    assert unaffected_files <= list_data_files(detail_table.path)
    assert not any(
        1 in pq.ParquetFile(file).read()["visitor_id"].to_pylist()
        for file in list_data_files(str(tmp_path))
    )
    files_before = list_data_files(str(tmp_path))
    assert erase_expired_visitors(
        stored_feeds, noon(10)
    ).isEmpty() and files_before == list_data_files(str(tmp_path))
