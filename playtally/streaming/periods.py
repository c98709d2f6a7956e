"""Tables partitioned into fixed-length time periods, so that micro-batches avoid scanning the full history."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from playtally.functions.columns import ColumnLike
from playtally.functions.dates import time_bucket_index
from playtally.sources.tables import Table

PERIOD_HOURS = 24


class PeriodTable(Table):
    """A table partitioned by the period index of a timestamp column, counted from the Unix epoch.

    Use periods of hours for high-volume live streams, and weeks when a micro-batch spans months. The length is
    encoded in the partition column name, so using the table with a different length fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        period_hours: int = PERIOD_HOURS,
    ):
        super().__init__(spark, path, f"period_of_{period_hours}h")
        self._time_column = time_column
        self._length = timedelta(hours=period_hours)

    def period(self, timestamp: ColumnLike) -> Column:
        return time_bucket_index(timestamp, self._length)

    def with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, self.period(self._time_column))

    def periods(self) -> list[int]:
        """Return the stored periods in ascending order."""
        return sorted(map(int, self.partitions()))

    def periods_of(self, df: DataFrame, *timestamps: ColumnLike) -> list[int]:
        """Collect the distinct periods of the given timestamp columns. The result size is bounded by the date range."""
        periods = df.select(
            explode(array(*map(self.period, timestamps))).alias(self.partition_by)
        )
        return sorted(map(int, self.partitions_of(periods)))

    def periods_between(self, df: DataFrame, start: str, end: str) -> list[int]:
        """Return the stored periods that overlap any row's time range from `start` to `end`."""
        period_ranges = (
            df.groupBy(self.period(start)).agg(F.max(self.period(end))).collect()
        )
        stored, overlapping = self.periods(), set()
        for first, last in period_ranges:
            overlapping.update(
                stored[bisect_left(stored, first) : bisect_right(stored, last)]
            )
        return sorted(overlapping)


class EventLog(PeriodTable):
    """A log of a job's input events, used to recompute results affected by late data.

    Appends do not check existing data, so redeliveries and replays leave exact duplicates that readers must drop.
    """

    def __init__(
        self, spark: SparkSession, path: str, period_hours: int = PERIOD_HOURS
    ):
        super().__init__(spark, path, "event_ts", period_hours)

    def add(self, events: DataFrame) -> None:
        self.append(self.with_period(events))

    def drop_repeats(self, fragmentation_threshold: int) -> None:
        self.compact(
            slack=fragmentation_threshold, combine=lambda events: events.distinct()
        )
