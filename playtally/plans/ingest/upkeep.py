"""Maintenance of stored feeds: small-file compaction and erasure of expired visitors' identifiers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from playtally.functions.columns import all_not_null
from playtally.functions.dates import timestamp_literal
from playtally.operators.filters import arrived_between
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import discard, materialize
from playtally.sources.tables import TARGET_FILE_BYTES, Table, partitions_of

logger = logging.getLogger(__name__)


def compact_days(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a table partitioned by day and return `files_before` and `files_after` per `day_dt`."""
    table.recover()
    before = materialize(
        table.file_sizes().select("partition", col("files").alias("files_before"))
    )
    table.compact(file_bytes)
    day = col("partition").try_cast("date").alias("day_dt")
    return before.join(table.file_sizes(), "partition").select(
        day, "files_before", col("files").alias("files_after")
    )


@dataclass(frozen=True)
class StoredFeed:
    """A table partitioned by day, with its arrival timestamp column and visitor identifier columns."""

    table: Table
    arrival: str
    identifiers: Sequence[str]

    @classmethod
    def clickstream(cls, table: Table) -> "StoredFeed":
        return cls(table, "load_ts", ("visitor_id", "v69_registration_id_nbr"))

    @classmethod
    def events(cls, table: Table) -> "StoredFeed":
        return cls(table, "received_ts", ("visitor_id",))


def erase_expired_visitors(
    feeds: Mapping[str, StoredFeed], cutoff: datetime
) -> DataFrame:
    """Null the identifiers on all rows of visitors not seen in any of the feeds since `cutoff` (UTC).

    No rows are deleted, and only partitions containing an expired visitor are rewritten. A partially erased visitor
    still counts as expired, so an interrupted run is safe to retry. Returns `erased_rows` per `table_nm` and `day_dt`.
    """
    for feed in feeds.values():
        feed.table.recover()
    arrivals = [
        feed.table.read().select("visitor_id", col(feed.arrival).alias("seen_ts"))
        for feed in feeds.values()
    ]
    by_visitor = (
        reduce(DataFrame.union, arrivals)
        .filter(all_not_null("visitor_id"))
        .groupBy("visitor_id")
    )
    expired = materialize(
        by_visitor.agg(
            (F.max("seen_ts") < timestamp_literal(cutoff)).alias("_expired")
        ).filter("_expired")
    )
    erased = [
        _erase_identifiers(feed, expired, cutoff).withColumn("table_nm", lit(name))
        for name, feed in feeds.items()
    ]
    discard(expired)
    return reduce(DataFrame.union, erased)


def _erase_identifiers(
    feed: StoredFeed, expired: DataFrame, cutoff: datetime
) -> DataFrame:
    table = feed.table
    affected = lookup_join(
        arrived_between(table.read(), None, cutoff, feed.arrival),
        expired,
        ["visitor_id"],
    )
    counts = materialize(
        affected.groupBy(col(table.partition_by).alias("day_dt")).agg(
            count("*").alias("erased_rows")
        )
    )
    if days := partitions_of(counts, "day_dt"):
        flagged = lookup_join(table.read(days), expired, ["visitor_id"], "left")
        masked_columns = {
            column: when(isnull("_expired"), col(column)) for column in feed.identifiers
        }
        table.replace(flagged.withColumns(masked_columns).drop("_expired"))
    for folder in table.abandoned_copies():
        logger.warning(
            "A stopped write left rows in %s, which erasure does not reach. Delete that folder.",
            folder,
        )
    return counts
