"""Compare sketches, samples and rankings against exact results."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from playtally.defaults import scheduled_run_time
from playtally.plans.audience import queries as audience
from playtally.plans.audience.sketches import (
    build_daily_sketches,
    estimate_reach_by_period,
    refresh_sketches,
)
from playtally.plans.ingest.clickstream import sample_visitor_panel
from playtally.plans.ingest.queries import visitor_panel_sample
from playtally.plans.kpi.daily import RULE_KEYS
from playtally.plans.kpi.insights import REMAINDER_LABEL, explain_changes
from playtally.plans.kpi.queries import kpi_change_drivers
from playtally.plans.playback.queries import series_flow_rank
from playtally.plans.programming.queries import approx_heavy_videos
from playtally.sources.frames import create_small_df
from playtally.sources.tables import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_data_dir,
    connect_duckdb,
    solve_exact_pagerank,
    feed,
    collect_sorted_rows,
    run_crosscheck_sql,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward):
    return (
        awkward.location if request.param == "awkward" else get_data_dir(request.param)
    )


def run_duckdb_query(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_reach_estimates_are_within_tolerance_for_every_period(spark, folder):
    expected = run_duckdb_query(
        folder,
        """SELECT period, device_type_nm, count(*), count(DISTINCT visitor_id)
           FROM video_detail, unnest([day_dt::VARCHAR, strftime(day_dt, '%Y-%m'), 'all']) periods(period)
           WHERE day_dt IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(audience.approx_reach_rollup(spark, folder))
    }
    assert actual == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in expected
    }


def test_sketches_refresh_incrementally_and_merge_idempotently(
    spark, awkward, tmp_path
):
    table = Table(spark, str(tmp_path), "month_id")
    expected_df = estimate_reach_by_period(build_daily_sketches(awkward.detail))
    for detail_df in (awkward.detail.filter("day_dt < '2024-03-03'"), awkward.detail):
        refresh_sketches(detail_df, table)
    assert_same_rows(estimate_reach_by_period(table.read()), expected_df)
    assert_same_rows(
        estimate_reach_by_period(table.read().union(table.read())).drop("row_cnt"),
        expected_df.drop("row_cnt"),
    )


def test_sketch_refresh_includes_row_arriving_45_days_late(spark, tmp_path):
    arrivals = [
        (date(2024, 1, 9), 1),
        (date(2024, 2, 20), 1),
        (date(2024, 4, 2), 1),
        (date(2024, 2, 20), 45),
    ]
    rows = [
        {
            "visitor_id": visitor,
            "day_dt": day,
            "load_ts": scheduled_run_time(day + timedelta(days=lag)),
        }
        for visitor, (day, lag) in enumerate(arrivals)
    ]
    table = Table(spark, str(tmp_path), "month_id")
    refresh_sketches(feed(spark, "video_detail", rows[:3]), table)
    january_files = list_data_files(f"{tmp_path}/month_id=202401")
    refresh_sketches(feed(spark, "video_detail", rows), table)
    assert collect_sorted_rows(
        estimate_reach_by_period(table.read()).filter("period = '2024-02'"),
        "visitors_est",
    ) == [(2,)]
    assert january_files <= list_data_files(table.path)


def test_percentiles_are_within_rank_error_tolerance(spark, folder):
    expected = run_duckdb_query(
        folder,
        """SELECT strftime(day_dt, '%Y%m')::INT, device_type_nm, list(duration_sec_qty)
           FROM video_detail WHERE day_dt IS NOT NULL AND duration_sec_qty >= 0 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(audience.approx_watch_percentiles(spark, folder))
    }
    assert len(actual) == len(expected)
    for month, device, values in expected:
        count, max_duration, *estimates = actual[month, device]
        assert (count, max_duration) == (len(values), max(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.002) * count
            )


def test_heavy_hitters_include_frequent_videos_and_exclude_rare_ones(spark, folder):
    expected = run_duckdb_query(
        folder,
        """SELECT strftime(day_dt, '%Y%m')::INT AS m, v31_mpx_reference_guid AS guid,
               sum(count(*)) OVER (PARTITION BY m), count(*)
           FROM video_detail WHERE day_dt IS NOT NULL AND guid IS NOT NULL GROUP BY m, guid""",
    )
    exact_counts = {row[:3]: row[3] for row in expected}
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_heavy_videos(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * key[2]
    } <= set(actual)
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.005 * key[2]
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.0025 * key[2])


def test_brand_overlaps_are_within_tolerance_for_every_pair(spark, folder):
    sql = "SELECT v1_brand_nm, list(visitor_id) FROM video_detail WHERE visitor_id IS NOT NULL GROUP BY ALL"
    brand_visitors = {
        brand: set(visitors)
        for brand, visitors in run_duckdb_query(folder, sql)
        if brand is not None
    }
    actual = collect_sorted_rows(audience.approx_brand_overlap(spark, folder))
    assert_same_rows(
        [row[:2] for row in actual],
        [(a, b) for a in brand_visitors for b in brand_visitors if a < b],
    )
    for a, b, union_size, intersection_size in actual:
        expected = len(brand_visitors[a] | brand_visitors[b]), len(
            brand_visitors[a] & brand_visitors[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=max(0.05 * expected[0], 2)
        )
        assert 0 <= intersection_size <= union_size


def test_panel_samples_ten_percent_of_visitors_with_all_their_rows(spark, folder):
    visitors = run_duckdb_query(
        folder,
        """SELECT visitor_id, count(*), sum(coalesce(media_start_cnt, 0))
           FROM video_detail WHERE visitor_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    panel = set(collect_sorted_rows(visitor_panel_sample(spark, folder)))
    midpoint = len(visitors) // 2
    assert panel <= set(visitors)
    for subset in (visitors, visitors[:midpoint], visitors[midpoint:]):
        assert (
            abs(len(panel & set(subset)) - len(subset) / 10)
            <= 1.5 * math.sqrt(len(subset)) + 1
        )


def test_panels_are_nested_by_fraction_and_differ_by_seed(spark):
    def sample_visitors(fraction, seed):
        return set(
            collect_sorted_rows(
                sample_visitor_panel(
                    spark.range(500).toDF("visitor_id"), fraction, seed
                )
            )
        )

    assert (
        set()
        == sample_visitors(0, 1)
        < sample_visitors(0.1, 1)
        < sample_visitors(0.5, 1)
        != sample_visitors(0.5, 2)
    )
    assert len(sample_visitors(1, 1)) == 500


def test_flow_scores_match_exact_pagerank(spark, folder):
    starts = run_duckdb_query(
        folder,
        """SELECT visitor_id, series
           FROM (SELECT DISTINCT * FROM player_events)
           JOIN (SELECT src_video_guid, arg_max_null(video_series_nm, content_id) AS series
                 FROM video_content GROUP BY ALL) ON src_video_guid = video_guid
           WHERE event_type = 'start' AND visitor_id IS NOT NULL AND event_ts IS NOT NULL AND series IS NOT NULL
           ORDER BY visitor_id, event_ts, event_id""",
    )
    transitions = [
        (a, b)
        for (visitor, a), (next_visitor, b) in pairwise(starts)
        if visitor == next_visitor and a != b
    ]
    exact_ranks = solve_exact_pagerank(
        {series for _, series in starts}, Counter(transitions)
    )
    out_degree, in_degree = map(Counter, zip(*transitions))
    actual = {
        series: metrics
        for series, *metrics in collect_sorted_rows(series_flow_rank(spark, folder))
    }
    assert actual == {
        s: [in_degree[s], out_degree[s], pytest.approx(rank, rel=1e-3)]
        for s, rank in exact_ranks.items()
    }
    assert sum(score for _, _, score in actual.values()) == pytest.approx(1)


def test_injected_changes_are_attributed_to_correct_slices(spark):
    def generate_rows(day, multiplier_fn):
        for region in ("us", "intl", None):
            for platform in ("web", "tv", "app"):
                dimensions = {"region": region, "t_platform": platform}
                yield (
                    day,
                    *(dimensions.get(key, "same") for key in RULE_KEYS),
                    multiplier_fn(region, platform) * 100,
                )

    rows = [
        *generate_rows("2024-01-01", lambda *_: 1),
        *generate_rows(
            "2024-01-08", lambda *slice_: 9 if slice_ == (None, "tv") else 1
        ),
        *generate_rows("2024-01-02", lambda *_: 1),
        *generate_rows("2024-01-09", lambda _, platform: 0 if platform == "web" else 1),
        *generate_rows("2024-01-03", lambda *_: 1),
        *generate_rows("2024-01-10", lambda *_: 2),
        *generate_rows("2024-01-04", lambda *_: 1),
        *generate_rows("2024-01-11", lambda *_: 1),
    ]
    schema = (
        ", ".join(f"{key} string" for key in ("day_dt", *RULE_KEYS)) + ", strms bigint"
    )
    actual = explain_changes(create_small_df(spark, rows, schema)).collect()
    slices = [
        (row.day_dt.day, row.slice_nbr, set(row.slice.split(" and ")), row.strms_change)
        for row in actual
    ]
    assert sorted(slices) == [
        (8, 1, {"region is null", "t_platform = tv"}, 800),
        (8, 2, {REMAINDER_LABEL}, 0),
        (9, 1, {"t_platform = web"}, -300),
        (9, 2, {REMAINDER_LABEL}, 0),
        (10, 1, {REMAINDER_LABEL}, 900),
    ]


def test_change_drivers_sum_to_week_over_week_change(spark, awkward):
    control_totals = run_crosscheck_sql("daily_kpi_restart", awkward.location)
    totals = Counter(
        {date.fromisoformat(row[0]): row[2] or 0 for row in control_totals}
    )
    week = timedelta(days=7)
    days = [
        day
        for day in {*totals, *(day + week for day in totals)}
        if min(totals) + week <= day <= max(totals)
    ]
    changes = {day: totals[day] - totals[day - week] for day in days}
    attributed = Counter()
    for row in kpi_change_drivers(spark, awkward.location).collect():
        assert row.day_change == changes[row.day_dt]
        attributed[row.day_dt] += row.strms_change
    assert dict(attributed) == {
        d: c for d, c in changes.items() if c and abs(c) >= 0.2 * abs(totals[d - week])
    }
