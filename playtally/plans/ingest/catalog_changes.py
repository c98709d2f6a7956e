"""Apply the change data capture (CDC) feed to a stored video catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from playtally.functions.columns import is_true
from playtally.operators.catalog import latest_catalog_entries
from playtally.operators.duplicates import latest_per_key
from playtally.sources.tables import MERGE_EVERY, BucketedTable, Table

_GUID_COLUMN = "src_video_guid"
_ATTRIBUTES = (
    "length_in_seconds",
    "primary_category_nm",
    "video_series_nm",
    "video_title",
)
_ORDER_COLUMNS = ("change_ts", "change_id")


def change_rejection_reason() -> Column:
    """Return the first validation failure for a change, or null if it is valid."""
    return (
        when(isnull(_GUID_COLUMN), "no_guid")
        .when(isnull("change_ts"), "no_time")
        .when(~is_true(col("change_type").isin("upsert", "delete")), "unknown_type")
    )


def get_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return valid changes with an `is_deleted` flag, setting attributes to null for deletes."""
    is_deleted = col("change_type") == "delete"
    attributes = [when(~is_deleted, col(name)).alias(name) for name in _ATTRIBUTES]
    valid_df = changes_df.filter(change_rejection_reason().isNull())
    return valid_df.select(
        _GUID_COLUMN, *attributes, *_ORDER_COLUMNS, is_deleted.alias("is_deleted")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, [_GUID_COLUMN], _ORDER_COLUMNS)


class StoredCatalog:
    """Video catalog that resolves each GUID to its latest change, tolerating out-of-order and duplicate changes.

    Deletes are stored as tombstones with null attributes, which prevents an older, late-arriving upsert
    from restoring a deleted video.

    The table is merge-on-read: each batch appends only its latest change per GUID, and `read` deduplicates across
    batches. A bucket is compacted to one row per GUID once it reaches `merge_every` times its target file count,
    so write cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        buckets: int = 16,
        merge_every: int = MERGE_EVERY,
    ):
        self.merge_every = merge_every
        self.table = BucketedTable(
            spark, f"{base_path}/catalog", [_GUID_COLUMN], buckets
        )
        self.quarantine = Table(spark, f"{base_path}/quarantine", "reason")

    def start(self, content_df: DataFrame) -> None:
        """Load the initial catalog entries, unless the table is already populated."""
        self.table.recover()
        if self.table.partitions():
            return
        entries_df = latest_catalog_entries(content_df).select(
            _GUID_COLUMN,
            *_ATTRIBUTES,
            lit(None).cast("timestamp_ntz").alias("change_ts"),
            lit(None).cast("bigint").alias("change_id"),
            lit(False).alias("is_deleted"),
        )
        self.table.load(self.table.with_bucket(entries_df))

    def merge(self, changes_df: DataFrame) -> None:
        """Apply a batch of upserts and deletes, quarantining invalid changes with a rejection reason."""
        invalid_df = changes_df.withColumn("reason", change_rejection_reason()).filter(
            isnotnull("reason")
        )
        self.quarantine.append_new(invalid_df.distinct(), ["change_id"])
        self.table.append(
            self.table.with_bucket(_get_latest_versions(get_valid_changes(changes_df)))
        )
        self.table.compact(slack=self.merge_every, combine=_get_latest_versions)

    def read(self) -> DataFrame:
        """Return the latest version of each video with its change timestamp, excluding deleted videos."""
        return (
            _get_latest_versions(self.table.read())
            .filter(~col("is_deleted"))
            .select(_GUID_COLUMN, *_ATTRIBUTES, "change_ts")
        )
