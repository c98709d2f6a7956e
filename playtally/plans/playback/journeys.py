"""Sequence analysis of playback starts: binges within a series and transitions between series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif, struct

from playtally.functions.columns import is_true, all_not_null
from playtally.functions.dates import interval, time_bucket_start
from playtally.functions.measures import zero_if_null, sum_where
from playtally.operators.catalog import (
    get_full_episodes,
    with_series,
    with_video_metadata,
)
from playtally.operators.duplicates import deduplicate_events
from playtally.operators.graphs import pagerank
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_lag_and_lead
from playtally.sources.scratch import materialize


def _get_start_events(events: DataFrame) -> DataFrame:
    starts = events.filter(
        (col("event_type") == "start") & all_not_null("visitor_id", "event_ts")
    )
    return deduplicate_events(starts, "visitor_id", "event_ts", "video_guid")


def _with_adjacent_starts(starts: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    minute_bucket = time_bucket_start("event_ts", timedelta(minutes=1))
    return with_lag_and_lead(
        starts, ["visitor_id"], ["event_ts", "event_id"], minute_bucket, value_cols
    )


def find_binges(
    events: DataFrame, content: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find runs in which a visitor starts two or more consecutive episodes of a season, at most `max_gap` apart."""
    episode_cols = ("series", "season_nbr", "episode_nbr")
    starts = with_video_metadata(
        _get_start_events(events),
        get_full_episodes(content).filter(all_not_null(*episode_cols)),
        *episode_cols
    )

    def continues_binge(earlier: Column, later: Column) -> Column:
        return is_true(
            (earlier["series"] == later["series"])
            & (earlier["season_nbr"] == later["season_nbr"])
            & (earlier["episode_nbr"].cast("bigint") + 1 == later["episode_nbr"])
            & (later["event_ts"] <= earlier["event_ts"] + interval(max_gap))
        )

    current = struct(*episode_cols, "event_ts")
    linked_to_prev = continues_binge(col("previous"), current)
    linked_to_next = continues_binge(current, col("next"))
    # Keep only the first and last event of each run, so a lag pairs each last event with its run's first.
    boundaries = _with_adjacent_starts(starts, [*episode_cols, "event_ts"]).filter(
        linked_to_prev != linked_to_next
    )
    boundaries = boundaries.select(*starts.columns, linked_to_prev.alias("closes"))
    return (
        _with_adjacent_starts(boundaries, ["event_id", "episode_nbr", "event_ts"])
        .filter("closes")
        .select(
            col("previous.event_id").alias("first_event_id"),
            "visitor_id",
            "series",
            "season_nbr",
            col("previous.episode_nbr").alias("first_episode"),
            (col("episode_nbr").cast("bigint") - col("previous.episode_nbr") + 1).alias(
                "episodes"
            ),
            col("previous.event_ts").alias("first_ts"),
            col("event_ts").alias("last_ts"),
        )
    )


def compute_series_pagerank(events: DataFrame, content: DataFrame) -> DataFrame:
    """Compute each series' inbound and outbound transition counts and its PageRank `score` in the transition graph."""
    pair_counts = materialize(
        _with_adjacent_starts(
            with_series(_get_start_events(events), content), ["series"]
        )
        .groupBy(
            nullif("previous.series", "series").alias("source"),
            col("series").alias("node"),
        )
        .agg(count("*").alias("moves"))
    )
    transitions = pair_counts.filter(all_not_null("source"))
    inbound = pair_counts.groupBy("node").agg(
        sum_where(all_not_null("source"), "moves").alias("moves_in")
    )
    outbound = transitions.groupBy("source").agg(F.sum("moves").alias("moves_out"))
    transition_probability = (col("moves") / col("moves_out")).alias("chance")
    edges = lookup_join(transitions, outbound, ["source"]).select(
        "source", "node", transition_probability
    )
    return (
        pagerank(inbound.select("node"), edges)
        .join(inbound, "node")
        .join(outbound.withColumnRenamed("source", "node"), "node", "left")
        .select("node", "moves_in", zero_if_null("moves_out"), "share")
        .toDF("series", "moves_in", "moves_out", "score")
    )
