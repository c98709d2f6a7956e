"""Tests for streaming jobs with out-of-order events, redelivery and restarts."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.plans.kpi.daily import DailyKpi
from playtally.sources.feeds import Feeds, read_feed_stream
from playtally.sources.scratch import materialize
from playtally.sources.tables import Table
from playtally.streaming.ads import AdMatching
from playtally.streaming.kpi import KpiStream
from playtally.streaming.landing import EventLanding
from playtally.streaming.live_audience import LiveAudience
from playtally.streaming.periods import EventLog
from playtally.streaming.progress import QualifiedPlaybacks, ResumePoints
from playtally.streaming.replay import replay
from playtally.streaming.sessions import ViewingSessions
from tests.support import (
    list_data_files,
    get_data_dir,
    feed,
    collect_sorted_rows,
    write_feeds,
)

MIDNIGHT = datetime(2024, 2, 1)

# Query name -> (job factory, table whose write is to be interrupted).
JOBS = {
    "stream_daily_kpi": (
        lambda feeds, path: KpiStream(feeds.spark, path, DailyKpi.of(feeds)),
        "kpi",
    ),
    "stream_event_landing": (
        lambda feeds, path: EventLanding(feeds.spark, path),
        "quarantine",
    ),
    "stream_live_audience": (
        lambda feeds, path: LiveAudience(feeds.spark, path, feeds.content),
        "results",
    ),
    "stream_viewing_sessions": (
        lambda feeds, path: ViewingSessions(feeds.spark, path),
        "sessions",
    ),
    "stream_ad_matching": (
        lambda feeds, path: AdMatching(feeds.spark, path),
        "results",
    ),
    "stream_resume_points": (
        lambda feeds, path: ResumePoints(feeds.spark, path, 4),
        "points",
    ),
    "stream_qualified_playbacks": (
        lambda feeds, path: QualifiedPlaybacks(feeds.spark, path, feeds.content),
        "qualified",
    ),
}


def deliver(job, batches):
    """Append each batch to the job's input directory, then resume the job to process it as one micro-batch."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        job.start(read_feed_stream(job.spark, job.feed, input_dir)).awaitTermination()


@pytest.mark.parametrize(
    "query",
    [name for name in JOBS if name not in ("stream_daily_kpi", "stream_event_landing")],
)
def test_small_batch_after_long_history_adds_few_rows_without_rewriting_files(
    spark, tmp_path, query
):
    make_job, table_name = JOBS[query]
    feeds = Feeds(spark, get_data_dir("sf0.01"))
    job = make_job(feeds, str(tmp_path))
    output_table = Table(spark, f"{tmp_path}/{table_name}")
    history_df = feeds.events.filter("received_ts >= '2024-05-01'")
    is_latest = col("received_ts") >= "2024-06-30"
    latest_ids_df = materialize(
        job.select(history_df)
        .filter(is_latest)
        .orderBy(F.hash("event_id"))
        .limit(10)
        .select("event_id")
    )
    deliver(job, [history_df.join(latest_ids_df, "event_id", "left_anti")])
    files_before = list_data_files(str(tmp_path))
    count_before = output_table.read().count()
    with patch.object(
        EventLog, "read", autospec=True, side_effect=EventLog.read
    ) as read_spy:
        deliver(job, [history_df.join(latest_ids_df, "event_id")])
    assert files_before < list_data_files(str(tmp_path))
    assert output_table.read().count() <= count_before + 60
    assert (
        sum(len(call.args[1]) for call in read_spy.call_args_list) <= 6
    ), "of some sixty days in the log"


def timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def events(spark, *offsets_sec, **common_columns):
    rows = [
        {"event_id": int(offset * 1e6), "event_ts": timestamp_at(offset)}
        for offset in offsets_sec
    ]
    return feed(
        spark,
        "player_events",
        rows,
        visitor_id=1,
        playback_id=1,
        video_guid="v",
        **common_columns,
    )


def test_late_event_merges_sessions_across_days(spark, tmp_path):
    job = ViewingSessions(spark, str(tmp_path))
    deliver(job, [events(spark, -900_000, -900, 900)])
    assert job.read().count() == 3
    oldest_partition_files = list_data_files(
        f"{job.sessions.path}/{job.sessions.partition_by}={job.sessions.periods()[0]}"
    )
    deliver(job, [events(spark, -1)])
    expected = [
        (timestamp_at(-900_000), timestamp_at(-900_000), 1),
        (timestamp_at(-900), timestamp_at(900), 3),
    ]
    assert (
        collect_sorted_rows(job.read(), "start_ts", "end_ts", "event_cnt") == expected
    )
    assert oldest_partition_files and oldest_partition_files <= list_data_files(
        job.sessions.path
    )


def test_next_day_ad_end_can_arrive_first_and_match_two_starts(spark, tmp_path):
    job = AdMatching(spark, str(tmp_path))
    ad_ends_df = events(spark, 60, 61, event_type="ad_end", ad_slot=1)
    deliver(
        job,
        [
            ad_ends_df,
            events(spark, -60.5, -60, 59.9995, event_type="ad_start", ad_slot=1),
        ],
    )
    assert dict(collect_sorted_rows(job.read(), "start_ts", "played_ms")) == {
        timestamp_at(-60.5): None,
        timestamp_at(-60): 120_000,
        timestamp_at(59.9995): 0,
    }


@pytest.mark.parametrize("merge_every", [1, 2])
def test_only_newer_event_restores_resume_point_of_completed_video(
    spark, tmp_path, merge_every
):
    job = ResumePoints(spark, str(tmp_path), merge_every=merge_every)
    deliver(
        job,
        [
            events(spark, 50, event_type="complete", playhead_sec=99),
            events(spark, 10, playhead_sec=5),
        ],
    )
    assert job.read().isEmpty()
    deliver(job, [events(spark, 70, playhead_sec=3)])
    assert collect_sorted_rows(job.read()) == [(1, "v", 3, timestamp_at(70))]


def test_late_event_moves_qualified_timestamp_earlier(spark, tmp_path):
    content_df = feed(
        spark,
        "video_content",
        [{"content_id": 1, "src_video_guid": "v", "length_in_seconds": 600}],
    )
    job = QualifiedPlaybacks(spark, str(tmp_path), content_df)
    deliver(job, [events(spark, 30, 60, 90, watched_sec=30)])
    assert collect_sorted_rows(job.read(), "qualified_ts", "qualified_sec") == [
        (timestamp_at(90), 90)
    ]
    deliver(job, [events(spark, -9_000_000, watched_sec=1)])
    assert collect_sorted_rows(job.read(), "qualified_ts", "qualified_sec") == [
        (timestamp_at(60), 61)
    ]
    deliver(job, [events(spark, -200_000, watched_sec=60)])
    assert collect_sorted_rows(job.read(), "qualified_ts", "qualified_sec") == [
        (timestamp_at(-200_000), 61)
    ]


def test_replay_uses_requested_number_of_micro_batches(spark, awkward, tmp_path):
    assert not replay(AdMatching(spark, str(tmp_path)), awkward, batches=4).isEmpty()
    assert sorted(path.name for path in tmp_path.glob("progress/commits/[0-9]")) == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_replay_of_empty_feed_returns_empty_table(spark, tmp_path):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", {}))
    for job in (
        AdMatching(spark, f"{tmp_path}/ads"),
        ViewingSessions(spark, f"{tmp_path}/sessions"),
    ):
        assert replay(job, feeds).isEmpty()
