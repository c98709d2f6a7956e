"""An index of the dates on which each playback's events were received, so nightly jobs can avoid a full history scan."""

from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playtally.functions.columns import all_not_null
from playtally.functions.dates import timestamp_literal, utc_date
from playtally.operators.filters import arrived_between, is_in_range_of
from playtally.operators.joins import lookup_join
from playtally.operators.loads import ONE_DAY, parse_partition_dates, get_loaded_days
from playtally.sources.tables import Table, partitions_of

_MAX_RANGES = 64


class PlaybackIndex:
    """An index table with one row per playback and UTC date on which its events were received."""

    def __init__(self, spark: SparkSession, path: str):
        # Each update writes one partition, keyed by the exclusive upper bound of the received dates it covers.
        self.table = Table(spark, path, "until_dt")

    def events_of(
        self, events: DataFrame, playback_ids: DataFrame, open_day: date
    ) -> DataFrame:
        """Return all events in the feed for the given playback IDs.

        Received dates before `open_day` must be complete. Each is indexed once and reread only if it has matching events.
        """
        self._update(events, open_day)
        index_entries = self.table.read().filter(
            is_in_range_of(playback_ids, "playback_id")
        )
        received_dates = parse_partition_dates(
            partitions_of(
                index_entries.join(playback_ids, "playback_id", "left_semi"),
                "received_dt",
            )
        )
        candidates = events.filter(
            _received_date_predicate(received_dates)
            | (col("received_ts") >= timestamp_literal(open_day))
        )
        return lookup_join(candidates, playback_ids, ["playback_id"], "left_semi")

    def _update(self, events: DataFrame, open_day: date) -> None:
        self.table.recover()
        indexed_until = max(get_loaded_days(self.table), default=None)
        if indexed_until is None or indexed_until < open_day:
            events_to_index = arrived_between(
                events, indexed_until, open_day, "received_ts"
            ).filter(all_not_null("playback_id"))
            index_entries = events_to_index.select(
                "playback_id", utc_date("received_ts").alias("received_dt")
            ).distinct()
            self.table.load(index_entries.withColumn("until_dt", lit(open_day)))


def _received_date_predicate(days: list[date]) -> Column:
    """Build a range predicate on the sorted `days` for pushdown, merging the oldest ranges to stay within `_MAX_RANGES`."""
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(days), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    if len(date_ranges) > _MAX_RANGES:
        date_ranges = [
            [days[0], date_ranges[-_MAX_RANGES][-1]],
            *date_ranges[1 - _MAX_RANGES :],
        ]
    received_ts = col("received_ts")
    predicates = [
        (received_ts >= timestamp_literal(dates[0]))
        & (received_ts < timestamp_literal(dates[-1] + ONE_DAY))
        for dates in date_ranges
    ]
    return reduce(or_, predicates, lit(False))
