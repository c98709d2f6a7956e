"""Merge-on-read tables: micro-batches upsert by appending row versions, without rewriting unchanged rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playtally.operators.duplicates import latest_per_key
from playtally.sources.tables import Table

_VERSION_COLUMNS = ("batch_id", "is_present")


@dataclass(frozen=True)
class VersionedTable:
    """A table that resolves each key to its version from the latest batch. A key must not change partition.

    Writes are idempotent: a batch replayed after a restart appends the same versions, leaving the result unchanged.
    """

    table: Table
    keys: Sequence[str]

    def put(
        self, updates: DataFrame, batch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert `updates` and write tombstones for `deletes`. If a key is in both, the update takes precedence."""
        versions = updates.withColumn("is_present", lit(True))
        if deletes is not None:
            versions = versions.unionByName(
                deletes.withColumn("is_present", lit(False))
            )
        self.table.append(versions.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def read(self) -> DataFrame:
        return self.resolve(self.table.read())

    def resolve(
        self, versions: DataFrame, before_batch_id: int | None = None
    ) -> DataFrame:
        """Return the current row for each key, or its row as of just before `before_batch_id`.

        `versions` must include every stored version of the keys being resolved.
        """
        return self._current(versions, before_batch_id).drop(
            *_VERSION_COLUMNS, self.table.partition_by
        )

    def compact(self, before_batch_id: int, slack: int) -> None:
        """Drop superseded versions from partitions with too many files.

        Rows left in those partitions by an interrupted attempt at batch `before_batch_id` are also dropped.
        """
        self.table.compact(
            slack=slack,
            combine=lambda versions: self._current(versions, before_batch_id),
        )

    def _current(self, versions: DataFrame, before_batch_id: int | None) -> DataFrame:
        visible_versions = (
            versions
            if before_batch_id is None
            else versions.filter(col("batch_id") < before_batch_id)
        )
        return latest_per_key(visible_versions, self.keys, _VERSION_COLUMNS).filter(
            "is_present"
        )
