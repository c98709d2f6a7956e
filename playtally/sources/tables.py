"""Target tables stored as plain partitioned Parquet directories, using Spark's built-in writers.

Spark's commit protocol handles executor loss, but not an application failure while partitions are being
committed. Critical writes therefore record a marker file first, which the next run uses to complete or
redo the write. Only one application may write to a table at a time.
"""

import json
import logging
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.session import temporary_settings
from playtally.sources.folders import Folder
from playtally.sources.frames import create_empty_df
from playtally.sources.schemas import SchemaError, find_schema_mismatches
from playtally.sources.scratch import persisted, staged_copy

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TARGET_FILE_BYTES = 128 << 20
# Number of appends before a small partition of changes is compacted. The threshold scales with partition size.
MERGE_EVERY = 16

_SCHEMA_FILE = "_schema.json"
_PENDING_LOAD_MARKER = "_unfinished_load.json"
_PENDING_REPLACE_MARKER = "_unfinished_replace.json"
_LAST_BATCH_MARKER = "_last_batch.json"
_OPENED_BY_BATCH_MARKER = "_opened_by_batch.json"
_EMPTIED_MARKER = "_emptied.json"

logger = logging.getLogger(__name__)


def partitions_of(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct partition values. The result size is bounded by the date range or bucket count."""
    values = df.select(col(column).cast("string")).distinct().collect()
    return sorted(NULL_PARTITION if value is None else value for (value,) in values)


class Table:
    """A Parquet table, optionally partitioned by a single date, month id or bucket column.

    Partitions are identified by their string values. Every write creates the table if needed and rejects
    data whose columns or types differ from the table's. Disable `rebalance` if the input is already repartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def __str__(self) -> str:
        return self.path

    def schema(self) -> StructType | None:
        """Return the table schema, or None if the table does not exist."""
        if schema_json := self._note(_SCHEMA_FILE):
            return StructType.fromJson(schema_json)
        return (
            self.spark.read.parquet(self.path).schema
            if self._folder.data_names()
            else None
        )

    def exists(self) -> bool:
        return self.schema() is not None

    def partitions(self) -> list[str]:
        """Return the committed, non-empty partitions. Only previously truncated partitions are scanned."""
        committed = self._finished_partitions()
        if truncated := committed & self._emptied_partitions():
            committed -= truncated - set(self.partitions_of(self.read(truncated)))
        return sorted(committed)

    def loaded_partitions(self) -> list[str]:
        """Return the partitions that determine where an incremental load resumes.

        Partitions added by other writes after an interrupted load are excluded, as they could mask missing ones.
        """
        pending_load = self._note(_PENDING_LOAD_MARKER)
        return [
            value
            for value in self.partitions()
            if not pending_load or value in pending_load["finished_partitions"]
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        return partitions_of(df, self.partition_by)

    def file_sizes(self) -> DataFrame:
        """Return the number of data `files` and total `bytes` per `partition`, using only file listings."""
        if not self._listed_partitions():
            return create_empty_df(
                self.spark, "partition string, files bigint, bytes bigint"
            )
        files = self._load_files(
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True),
            [self.path],
        )
        partition = regexp_extract("path", "=([^/]*)/[^/]*$", 1).alias("partition")
        return files.groupBy(partition).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def abandoned_copies(self) -> list[str]:
        """List non-empty staging directories left by interrupted writes. They are unused once the table has recovered."""
        hidden = [
            name
            for name in self._folder.names()
            if name.startswith(("_staged", "_temporary", ".spark-staging"))
        ]
        folders = [Folder(self.spark, f"{self.path}/{name}") for name in hidden]
        return sorted(folder.path for folder in folders if folder.size())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the committed rows. If `partitions` is given, files in other partitions are not listed."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        paths = [self.path]
        if partitions is not None or self._note(_PENDING_LOAD_MARKER):
            selected = self._finished_partitions()
            if partitions is not None:
                selected &= {str(value) for value in partitions}
            if not selected:
                return create_empty_df(self.spark, schema)
            paths = [self._partition_path(value) for value in sorted(selected)]
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self.path)
        )
        return self._load_files(reader, paths).select(*schema.names)

    def create(self, df: DataFrame) -> None:
        """Create the table from a DataFrame. A failed computation leaves no table, so the call can be retried."""
        if self.exists():
            raise FileExistsError(f"There is already a table at {self.path}")
        self._write(df, "append")
        self._set_note(_SCHEMA_FILE, df.schema.jsonValue())

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication."""
        self._write_finished(self.prepare(df), "append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. Equal keys must map to the same partition.

        Retrying after an interruption appends only the missing rows.
        """
        df = self.prepare(df)
        if self._listed_partitions():
            existing_keys = self.read(self.partitions_of(df)).select(*keys)
            df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        self._write_finished(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the entire table if it is unpartitioned.

        Refuses to overwrite Parquet data not written by this class, so a mistyped path cannot cause data loss.
        """
        df = self.prepare(df)
        if not (schema := self._note(_SCHEMA_FILE)):
            raise FileExistsError(f"{self.path} holds data that something else wrote")
        self._write_finished(df, "overwrite")
        if not self.partition_by:
            self._set_note(_SCHEMA_FILE, schema)

    def empty(self, partitions: Iterable[object]) -> None:
        """Truncate the given partitions if they exist. Dynamic partition overwrite cannot do this."""
        if (
            to_truncate := {str(value) for value in partitions}
            & self._listed_partitions()
        ):
            self._set_note(
                _EMPTIED_MARKER,
                {"partitions": sorted(to_truncate | self._emptied_partitions())},
            )
            empty_df = create_empty_df(self.spark, self.schema()).drop(
                self.partition_by
            )
            for value in sorted(to_truncate):
                empty_df.write.parquet(self._partition_path(value), "overwrite")

    def load(self, df: DataFrame) -> None:
        """Load complete new partitions, committing them only after all have been written.

        Partial output from an interrupted load is replaced. Partitions since committed by other writes are preserved.
        """
        df = self.prepare(df)
        pending_load = self._note(_PENDING_LOAD_MARKER)
        if pending_load and pending_load.get("added_since"):
            df = df.filter(~self._partition().isin(pending_load["added_since"]))
        if uncommitted := self._listed_partitions() - self._finished_partitions():
            logger.warning(
                "Replacing %d partition(s) that a stopped load left in %s",
                len(uncommitted),
                self.path,
            )
            self.replace(df, uncommitted)
        else:
            self._set_note(
                _PENDING_LOAD_MARKER,
                pending_load or {"finished_partitions": self.partitions()},
            )
            self._write(df, "overwrite")
        self._set_note(_PENDING_LOAD_MARKER, None)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any of `partitions` that receive no rows.

        The data is staged first, so `df` may be derived from this table. An interrupted replacement is
        completed from the staged copy before the next write.
        """
        self._replace(
            df, partitions=[str(value) for value in partitions], batch_id=batch_id
        )

    def compact(
        self,
        file_bytes: int = TARGET_FILE_BYTES,
        slack: int = 2,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[str]:
        """Compact partitions that have at least `slack` times as many files as their size requires.

        Rows are unchanged unless `combine` is given. Compaction is idempotent and recovers from interruptions
        in the same way as `replace`. Returns the rewritten partitions.
        """
        self.recover()
        target_count = greatest(ceil(col("bytes") / file_bytes), lit(1))
        is_fragmented = col("files") >= max(slack, 2) * target_count
        rewritten = set()
        # Compaction shrinks the data, so a partition that still has multiple files may need another pass.
        while files := dict(
            self.file_sizes()
            .filter(is_fragmented)
            .select("partition", target_count)
            .collect()
        ):
            df = self.read(files)
            self._replace(
                combine(df) if combine else df, partitions=list(files), files=files
            )
            rewritten.update(files)
            if max(files.values()) == 1:
                break
        return sorted(rewritten)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        *,
        are_combined: bool = False,
    ) -> None:
        """Rewrite the partitions affected by `changes` as `combine(existing rows, changes)`.

        Pass increasing batch ids if `combine` is not idempotent, so that already merged batches are skipped.
        Set `are_combined` if a batch's changes are pre-combined: new partitions are then written directly,
        without staging. If such a batch is interrupted, retry it before merging any other.
        """
        changes = self.prepare(changes)
        last_batch = self._note(_LAST_BATCH_MARKER)
        if batch_id is not None and last_batch and batch_id <= last_batch["batch_id"]:
            return
        with persisted(changes):
            affected, remaining_df = set(self.partitions_of(changes)), changes
            new_partitions = (
                self._opened_by(batch_id, affected)
                if are_combined and batch_id is not None
                else []
            )
            if new_partitions:
                is_new = self._partition().isin(new_partitions)
                self._write_finished(changes.filter(is_new), "overwrite")
                remaining_df = changes.filter(~is_new)
            if existing_partitions := affected.difference(new_partitions):
                self.replace(
                    combine(self.read(existing_partitions), remaining_df),
                    batch_id=batch_id,
                )
            elif new_partitions:
                self._set_note(_LAST_BATCH_MARKER, {"batch_id": batch_id})

    def recover(self) -> None:
        """Complete any pending replacement from an earlier run. Called before every write."""
        if replacement := self._note(_PENDING_REPLACE_MARKER):
            logger.warning(
                "Completing a stopped write to %s from %s",
                self.path,
                replacement["staged"],
            )
            self._publish(**replacement)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Validate the schema and recover the table before a write. Return `df` in the table's column order."""
        schema = self.schema()
        if schema is None:
            schema = df.schema
            self._set_note(_SCHEMA_FILE, schema.jsonValue())
        if mismatches := find_schema_mismatches(df.schema, schema):
            raise SchemaError(
                f"The rows do not fit the table at {self.path}: {'; '.join(mismatches)}"
            )
        # Listing raises if the table is partitioned by a different column.
        self._listed_partitions()
        self.recover()
        return df.select(*schema.names)

    def _load_files(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        cores = str(self.spark.sparkContext.defaultParallelism)
        # Cap the parallelism; by default Spark starts one listing task per directory.
        with temporary_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores},
        ):
            return reader.load(paths)

    def _opened_by(self, batch_id: int, affected: set[str]) -> list[str]:
        """Return the partitions that were new on the batch's first attempt. Replays overwrite rather than merge them."""
        marker = self._note(_OPENED_BY_BATCH_MARKER)
        if not marker or marker["batch_id"] != batch_id:
            marker = {
                "batch_id": batch_id,
                "partitions": sorted(affected - self._listed_partitions()),
            }
            self._set_note(_OPENED_BY_BATCH_MARKER, marker)
        return marker["partitions"]

    def _replace(self, df: DataFrame, **replacement: object) -> None:
        with staged_copy(self.prepare(df), f"{self.path}/_staged") as staged:
            self._set_note(_PENDING_REPLACE_MARKER, {"staged": staged, **replacement})
            self._publish(staged, **replacement)

    def _publish(
        self,
        staged: str,
        partitions: list[str],
        batch_id: int | None = None,
        files: Mapping[str, int] | None = None,
    ) -> None:
        df = self.spark.read.schema(self.schema()).parquet(staged)
        outdated = set(partitions) & self._listed_partitions()
        if files:
            no_rebalance_table = Table(
                self.spark, self.path, self.partition_by, rebalance=False
            )
            no_rebalance_table._write_finished(self._in_files(df, files), "overwrite")
        else:
            self._write_finished(df, "overwrite")
        if outdated:
            self.empty(outdated - set(self.partitions_of(df)))
        if batch_id is not None:
            self._set_note(_LAST_BATCH_MARKER, {"batch_id": batch_id})
        self._set_note(_PENDING_REPLACE_MARKER, None)

    def _in_files(self, staged: DataFrame, files: Mapping[str, int]) -> DataFrame:
        """Repartition staged rows so that each table partition has one task per target output file."""
        offsets = accumulate(files.values(), initial=0)
        plan = {
            value: {"first": offset, "count": count}
            for (value, count), offset in zip(files.items(), offsets)
        }
        task_range = from_json(
            lit(json.dumps(plan)), "map<string, struct<first: int, count: int>>"
        )[self._partition()]
        # Hashing the staged file name and row index distributes even duplicate rows and is stable across task retries.
        task_id = task_range["first"] + pmod(
            F.hash("_metadata.file_name", "_metadata.row_index"), task_range["count"]
        )
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return staged.repartitionById(
            max(min(sum(files.values()), shuffle_partitions), *files.values()), task_id
        )

    def _partition(self) -> Column:
        return coalesce(col(self.partition_by).cast("string"), lit(NULL_PARTITION))

    def _write_finished(self, df: DataFrame, mode: str) -> None:
        """Write rows and mark their partitions as committed, even if an interrupted load is still pending."""
        if not (pending_load := self._note(_PENDING_LOAD_MARKER)):
            return self._write(df, mode)
        added = set(self.partitions_of(df)) - self._finished_partitions()
        if mode == "append":
            self.empty(added)
        self._write(df, mode)
        self._set_note(
            _PENDING_LOAD_MARKER,
            {
                **pending_load,
                "added_since": sorted({*pending_load.get("added_since", ()), *added}),
            },
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        partition_columns = [self.partition_by] if self.partition_by else []
        if partition_columns and self._rebalance:
            # Write one file per small partition and split large partitions across multiple tasks and files.
            df = df.hint("rebalance", *partition_columns)
        options = {
            "partitionOverwriteMode": "dynamic",
            # A unique attempt id prevents committing task files left by an interrupted write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        # Per-file overhead makes it worth parallelizing even a few kilobytes if they span many partitions.
        settings = (
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
            if partition_columns
            else {}
        )
        with temporary_settings(df.sparkSession, settings):
            df.write.options(**options).partitionBy(partition_columns).parquet(
                self.path, mode
            )

    def _listed_partitions(self) -> set[str]:
        prefix = f"{self.partition_by}="
        names = self._folder.data_names()
        if self.partition_by and not all(name.startswith(prefix) for name in names):
            raise SchemaError(
                f"The table at {self.path} is not partitioned by {self.partition_by}"
            )
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _finished_partitions(self) -> set[str]:
        listed = self._listed_partitions()
        load = self._note(_PENDING_LOAD_MARKER)
        return (
            listed & {*load["finished_partitions"], *load.get("added_since", ())}
            if load
            else listed
        )

    def _emptied_partitions(self) -> set[str]:
        marker = self._note(_EMPTIED_MARKER)
        return set(marker["partitions"]) if marker else set()

    def _partition_path(self, value: str) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _note(self, name: str) -> dict | None:
        """Read a JSON marker. Markers are written strictly before or after their data, so a partial one counts as absent."""
        try:
            return json.loads(self._folder.read_note(name))
        except json.JSONDecodeError:
            return None

    def _set_note(self, name: str, content: dict | None) -> None:
        self._folder.write_note(name, json.dumps(content))


class BucketedTable(Table):
    """A table with no natural date partition, hash-partitioned by key so that merges rewrite only affected buckets.

    The bucket count is encoded in the partition column name, so using the table with a different count fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int
    ):
        super().__init__(spark, path, f"bucket_of_{buckets}")
        self._bucket: Column = pmod(xxhash64(*keys), lit(buckets)).cast("int")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, self._bucket)
