"""Small test cases with hand-computed results, so they share no assumptions with the cross-check SQL."""

from datetime import date, datetime, timedelta

import pytest

from playtally.queries import get_all_queries
from tests.support import assert_same_rows, read_stored_rules, write_feeds

NOON = datetime(2024, 1, 1, 12)


def day(day_of_month: int, month: int = 1, year: int = 2024) -> date:
    return date(year, month, day_of_month)


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_video(
    guid: str,
    series: str | None = None,
    category: str = "Full Episodes",
    **columns: object,
) -> dict:
    return {
        "src_video_guid": guid,
        "video_series_nm": series,
        "primary_category_nm": category,
        **columns,
    }


def view(
    view_date: date,
    guid: str | None = None,
    visitor: int = 1,
    starts: int = 1,
    seconds: int = 60,
    **columns,
) -> dict:
    view_fields = {
        "visitor_id": visitor,
        "media_start_cnt": starts,
        "duration_sec_qty": seconds,
    }
    return {
        "day_dt": view_date,
        "v31_mpx_reference_guid": guid,
        "load_ts": NOON,
        **view_fields,
        **columns,
    }


def make_event(
    seconds: float,
    playback_id: int,
    event_type: str = "heartbeat",
    guid: str = "a",
    **columns: object,
) -> dict:
    event_fields = {
        "event_ts": timestamp_at(seconds),
        "playback_id": playback_id,
        "event_type": event_type,
        "video_guid": guid,
    }
    return {"visitor_id": playback_id, "received_ts": NOON, **event_fields, **columns}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's result on the given rows. Feeds with a row ID get sequential IDs."""
    id_columns = {
        "video_content": "content_id",
        "player_events": "event_id",
        "networks_archive": "archive_id",
    }
    id_columns |= {"series_goals": "goal_id", "content_changes": "change_id"}

    def assert_query_result(
        query: str, expected: list[tuple], columns: str = "*", **feeds: list[dict]
    ) -> None:
        feeds_with_ids = {
            name: [{id_columns.get(name): i, **row} for i, row in enumerate(rows)]
            for name, rows in feeds.items()
        }
        result_df = get_all_queries()[query](
            spark, write_feeds(tmp_path, feeds_with_ids)
        )
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_query_result


def test_peak_concurrency(check):
    # Playback 1 covers 0-60s in two overlapping intervals, 2 covers 30-90s, and 3 starts exactly when 1 ends.
    intervals = [(40, 1, 40), (60, 1, 40), (90, 2, 60), (70, 3, 10)]
    events = [
        make_event(end, playback_id, watched_sec=duration)
        for end, playback_id, duration in intervals
    ]
    check(
        "peak_concurrency", [("a", day(1), 2, timestamp_at(30))], player_events=events
    )


def test_average_minute_audience(check):
    events = [
        make_event(300, 1, watched_sec=600),
        make_event(900, 2, watched_sec=600),
        make_event(900, 3, watched_sec=601),
    ]
    expected = [("a", timestamp_at(-3600), 1, 5.0, 5 / 60), ("a", NOON, 2, 15.0, 0.25)]
    check(
        "average_minute_audience",
        expected,
        player_events=events,
        video_content=[make_video("a", category="Live")],
    )


def test_binge_runs(check):
    content = [
        make_video(str(episode), "S", season_nbr=1, episode_nbr=episode)
        for episode in range(1, 9)
    ]
    # A gap of exactly two hours continues a run. One more second ends it, as does a skipped episode.
    starts = [(0, 1), (7200, 2), (7300, 3), (14_501, 4), (14_600, 5), (14_700, 7)]
    events = [
        make_event(seconds, 1, "start", str(episode)) for seconds, episode in starts
    ]
    expected = [
        (0, 1, "S", 1, 1, 3, timestamp_at(0), timestamp_at(7300)),
        (3, 1, "S", 1, 4, 2, timestamp_at(14_501), timestamp_at(14_600)),
    ]
    check("binge_runs", expected, player_events=events, video_content=content)


def test_playback_funnel(check):
    steps = [
        (0, 1, "init"),
        (1, 1, "start"),
        (9, 1, "complete"),
        (0, 2, "init"),
        (1, 2, "complete"),
        (2.5, 2, "start"),
    ]
    steps += [(0, 3, "start"), (1, 3, "init"), (2, 3, "error"), (0, 4, "start")]
    check(
        "playback_funnel",
        [(202401, None, 3, 2, 1, 1, 1750.0)],
        player_events=[make_event(*step) for step in steps],
    )


def test_dropoff_curve(check):
    # Playback 1 covers the first half. Playback 2 covers the first ten seconds, then skips to the last ten.
    segments = [(1, 50, 50), (2, 10, 10), (2, 100, 10)]
    events = [
        make_event(0, playback_id, playhead_sec=end, watched_sec=duration)
        for playback_id, end, duration in segments
    ]
    playback_counts = [2, 2, *[1] * 8, *[0] * 8, 1, 1]
    expected = [
        ("a", step, 5 * step, 2, count, count / 2)
        for step, count in enumerate(playback_counts)
    ]
    check(
        "dropoff_curve",
        expected,
        player_events=events,
        video_content=[make_video("a", length_in_seconds=100)],
    )


def test_visitor_deciles(check):
    rows = [
        view(day(1), visitor=visitor, seconds=seconds)
        for visitor, seconds in ((1, 20), (2, 30), (2, 30), (3, 20), (4, 0))
    ]
    expected = [
        (202401, 1, 1, 60, 60, 60, 0.6),
        (202401, 4, 1, 20, 20, 20, 0.2),
        (202401, 7, 1, 20, 20, 20, 0.2),
    ]
    check("visitor_deciles", expected, video_detail=rows)


def test_top_series_weekly(check):
    content = [
        make_video(guid, guid.upper(), category_level1_nm="Kids") for guid in "abc"
    ]
    views = [(1, "a", 10), (7, "b", 30), (8, "a", 50), (14, "c", 50)]
    expected = [
        (day(1), "Kids", 1, "B", 30, None, 0.75),
        (day(1), "Kids", 2, "A", 10, None, 0.25),
        (day(8), "Kids", 1, "A", 50, 2, 0.5),
        (day(8), "Kids", 2, "C", 50, None, 0.5),
    ]
    rows = [
        view(day(day_of_month), guid, seconds=seconds)
        for day_of_month, guid, seconds in views
    ]
    check("top_series_weekly", expected, video_detail=rows, video_content=content)


def test_series_goal_pacing(check):
    # The revised goal is 10 streams a day. The 50 on April 2 cover it through April 5, so April 1 and 6-19 are behind.
    goals = [
        {"month_id": 202404, "video_series_nm": "A", "goal_strms": goal}
        for goal in (9, 300)
    ]
    rows = [
        view(day(2, 4), "a", starts=50),
        view(day(20, 4), "a", starts=400),
        view(day(21, 4), "a", starts=-5),
    ]
    expected = [(202404, "A", 300, 450, 1.5, day(20, 4), 15)]
    check(
        "series_goal_pacing",
        expected,
        series_goals=goals,
        video_detail=rows,
        video_content=[make_video("a", "A")],
    )


def test_season_pacing(check):
    # The first season premieres on June 10, New York time, and the second a week later.
    premieres = {
        "a": (1, datetime(2024, 6, 11, 1)),
        "b": (2, datetime(2024, 6, 17, 20)),
    }
    content = [
        make_video(guid, "S", season_nbr=season, video_air_dt_ut=air_ts)
        for guid, (season, air_ts) in premieres.items()
    ]
    views = [(1, "a", 1), (16, "a", 3), (24, "a", 5), (23, "b", 2), (30, "b", 4)]
    expected = [
        ("S", 1, 1, day(10, 6), 4, 4, None, None),
        ("S", 1, 2, day(10, 6), 0, 4, None, None),
        ("S", 1, 3, day(10, 6), 5, 9, None, None),
        ("S", 2, 1, day(17, 6), 2, 2, 4, 0.5),
        ("S", 2, 2, day(17, 6), 4, 6, 4, 1.5),
    ]
    rows = [
        view(day(day_of_month, 6), guid, starts=starts)
        for day_of_month, guid, starts in views
    ]
    check("season_pacing", expected, video_detail=rows, video_content=content)


def test_network_history(check):
    # Network 1 is renamed in March and absent in April.
    snapshots = [
        (1, 1, "old"),
        (2, 1, "old"),
        (3, 1, "new"),
        (4, 2, "other"),
        (5, 1, "new"),
    ]
    archive = [
        {
            "effective_date": f"2024-{month}-1",
            "network_id": network_id,
            "network_nm": name,
        }
        for month, network_id, name in snapshots
    ]
    rows = [view(day(1, month), starts=2**month, network_id=1) for month in range(1, 7)]
    expected = [
        (1, day(1, 1), day(1, 3), "old", 6),
        (1, day(1, 3), day(1, 4), "new", 8),
        (1, day(1, 5), None, "new", 96),
        (2, day(1, 4), day(1, 5), "other", 0),
    ]
    columns = "network_id valid_from valid_to network_nm strms"
    check(
        "network_history",
        expected,
        columns,
        networks_archive=archive,
        video_detail=rows,
    )


def test_conversion_credit(check):
    # Account x converts on January 30, so January 1 is one day outside the attribution window.
    # Account y has no attributable views before converting, and z never registered.
    history = [
        ("x", 1, "registered", "a", 900),
        ("x", 2, "registered", "a", 10),
        ("x", 29, "registered", "b", 30),
        ("x", 30, "subscriber", "b", 900),
        ("y", 1, "registered", None, 60),
        ("y", 2, "subscriber", "a", 60),
        ("z", 2, "subscriber", "a", 60),
    ]
    rows = [
        view(
            day(day_of_month),
            guid,
            seconds=seconds,
            v69_registration_id_nbr=account,
            v15_user_status_cd=status,
        )
        for account, day_of_month, status, guid, seconds in history
    ]
    expected = [(202401, "A", 0.25, 1), (202401, "B", 0.75, 1), (202401, None, 1.0, 1)]
    check(
        "conversion_credit",
        expected,
        video_detail=rows,
        video_content=[make_video("a", "A"), make_video("b", "B")],
    )


def test_greedy_reach_plan(check):
    audiences = {"a": [1, 2, 3, 4], "b": [1, 2, 5], "c": [6, 7], "d": [3]}
    rows = [
        view(day(1), guid, visitor)
        for guid, visitors in audiences.items()
        for visitor in visitors
    ]
    expected = [
        (1, "a", 4, 4, 4, 4 / 7),
        (2, "c", 2, 2, 6, 6 / 7),
        (3, "b", 3, 1, 7, 1.0),
    ]
    check(
        "greedy_reach_plan",
        expected,
        video_detail=rows,
        video_content=[make_video(guid, guid) for guid in audiences],
    )


def test_year_over_year(check):
    rows = [
        view(day(1, 1, 2023), starts=2),
        view(day(5), starts=3),
        view(day(6), seconds=1),
        view(day(1, 2)),
    ]
    expected = [
        (202301, None, 2, 60, None, None),
        (202401, None, 4, 61, 2, 60),
        (202402, None, 1, 60, None, None),
    ]
    check("year_over_year", expected, video_detail=rows)


def test_reach_and_frequency(check):
    rows = [
        view(day(1), "a", visitor, starts)
        for visitor, starts in ((1, 1), (2, 1), (2, 1), (3, 12), (4, 0))
    ]
    expected = [(202401, "A", 15, 3, 2, 1, 1, 5.0)]
    check(
        "reach_and_frequency",
        expected,
        video_detail=rows,
        video_content=[make_video("a", "A")],
    )


def test_household_reach(check):
    # Devices 1 and 3 are linked only through device 2, which is seen in February. Account ID 0 means no account.
    sign_ins = [
        (1, 1, "x"),
        (1, 3, "y"),
        (1, 4, "0"),
        (1, 5, "0"),
        (2, 2, "x"),
        (2, 2, "y"),
    ]
    rows = [
        view(day(1, month), visitor=visitor, v69_registration_id_nbr=account)
        for month, visitor, account in sign_ins
    ]
    check(
        "household_reach",
        [(202401, 4, 3, 1, 2, 4 / 3), (202402, 1, 1, 0, 1, 1.0)],
        video_detail=rows,
    )


def test_ad_load(check):
    rows = [
        view(day(1), seconds=seconds, ad_duration_sec_qty=ad_seconds)
        for seconds, ad_seconds in ((1200, 180), (600, 0), (0, 30))
    ]
    columns = "viewings content_min ad_min ad_min_per_hour ad_free_share"
    check(
        "ad_load",
        [(2, 30.0, 3.0, 6.0, 0.5)],
        columns,
        video_detail=rows,
        rule_sheet=read_stored_rules(),
    )


def test_catalog_change_impact(check):
    change = {
        "src_video_guid": "a",
        "change_type": "upsert",
        "change_ts": timestamp_at(86_400),
        "primary_category_nm": "Clips",
    }
    rows = [view(day(1), "a", starts=5), view(day(2), "a", starts=7)]
    expected = [(202401, "Full Episodes", "Clips", 1, 5)]
    check(
        "catalog_change_impact",
        expected,
        video_detail=rows,
        video_content=[make_video("a")],
        content_changes=[change],
    )


def test_feed_drift_profile(spark, tmp_path):
    brands_by_month = {1: ["a", "a", "b", None], 2: ["a", "A", "", ""], 4: ["b"]}
    rows = [
        view(day(1, month), v1_brand_nm=brand)
        for month, brands in brands_by_month.items()
        for brand in brands
    ]
    profile_df = get_all_queries()["feed_drift_profile"](
        spark, write_feeds(tmp_path, {"video_detail": rows})
    )
    expected = [
        (202401, 0.25, 2, 2, 3, "a", None),
        (202402, 0.0, 3, 2, 3, "", 0.75),
        (202404, 0.0, 1, 0, 0, None, None),
    ]
    assert_same_rows(
        profile_df.filter("column_nm = 'v1_brand_nm'").drop("column_nm"), expected
    )
