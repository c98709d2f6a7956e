"""Base classes for streaming jobs.

These jobs must never drop late data, so watermarks cannot be used to evict state from Spark's state store. State is
kept in partitioned tables instead. Each micro-batch reads the affected partitions and appends the changed rows, and
replaying a micro-batch is idempotent. Partitions that accumulate small files are compacted periodically.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import time_bucket_index, interval
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import persisted
from playtally.sources.tables import MERGE_EVERY
from playtally.streaming.periods import PERIOD_HOURS, EventLog, PeriodTable
from playtally.streaming.versions import VersionedTable


class StreamJob(ABC):
    """A streaming job that reads `columns` from `feed`. Its tables and checkpoint are stored in one shared directory."""

    feed = "player_events"
    columns: Sequence[str] = ("*",)
    merge_every = MERGE_EVERY

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def select(self, stream: DataFrame) -> DataFrame:
        """Select the rows the job needs. Filtering before `foreachBatch` allows predicate pushdown."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of selected rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the currently stored result."""

    def compact(self, batch_id: int) -> None:
        """Compact the tables before a micro-batch. Called once every `merge_every` batches."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. Without `trigger_interval`, process all available data and stop."""
        writer = self.select(stream.select(*self.columns)).writeStream.foreachBatch(
            self._take
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.merge_every == 0:
            self.compact(batch_id)
        self.apply(batch, batch_id)


class LookaheadJob(StreamJob):
    """A job where each result row depends only on its `group`'s events from `time_column` to `lookahead` later.

    Rows that a micro-batch can affect are recomputed from the event log and stored as new versions, keyed by
    `result_keys`. Stored results are never used as input.
    """

    group: Sequence[str]
    result_keys: Sequence[str]
    time_column: str
    lookahead: timedelta

    def __init__(
        self, spark: SparkSession, folder: str, period_hours: int = PERIOD_HOURS
    ):
        super().__init__(spark, folder)
        self.log = EventLog(spark, f"{folder}/events", period_hours)
        self.results = PeriodTable(
            spark, f"{folder}/results", self.time_column, period_hours
        )
        self.versions = VersionedTable(self.results, self.result_keys)

    @abstractmethod
    def compute(self, events: DataFrame) -> DataFrame:
        """Compute results from deduplicated events. Additional events may update or add rows, but never delete them."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # With time bucketed into slots of length `lookahead`, an event affects results in its own and the previous slot.
        # Recomputing those results requires the events from both slots and from the next one.
        def filter_to_slots(
            df: DataFrame, time_column: str, *offsets: int
        ) -> DataFrame:
            slots = explode(
                array(
                    *(
                        time_bucket_index("event_ts", self.lookahead) + offset
                        for offset in offsets
                    )
                )
            )
            affected_slots = batch.select(*self.group, slots.alias("slot")).distinct()
            bucketed_df = df.withColumn(
                "slot", time_bucket_index(time_column, self.lookahead)
            )
            return lookup_join(
                bucketed_df, affected_slots, [*self.group, "slot"], "left_semi"
            ).select(*df.columns)

        margin = interval(2 * self.lookahead)
        with persisted(batch):
            self.log.add(batch)
            # The margin is shorter than a period, so the range's endpoints and midpoint cover every period it overlaps.
            periods = self.log.periods_of(
                batch, col("event_ts") - margin, "event_ts", col("event_ts") + margin
            )
            results = self.compute(
                filter_to_slots(self.log.read(periods), "event_ts", -1, 0, 1).distinct()
            )
            self.versions.put(
                self.results.with_period(
                    filter_to_slots(results, self.time_column, -1, 0)
                ),
                batch_id,
            )

    def compact(self, batch_id: int) -> None:
        self.log.drop_repeats(self.merge_every)
        self.versions.compact(batch_id, self.merge_every)

    def read(self) -> DataFrame:
        return self.versions.read()
