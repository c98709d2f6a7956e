"""Deduplicate, count and replicate rows. Hot keys are always aggregated before the shuffle to avoid skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playtally.functions.columns import (
    ColumnLike,
    all_not_null,
    unique_column_name,
    integer_divide,
)
from playtally.operators.joins import lookup_join, small_tasks, repartition_for_fanout
from playtally.session import temporary_settings
from playtally.sources.frames import create_small_df
from playtally.sources.scratch import materialize

_COPIES_PER_STEP = 10_000
_ROWS_PER_TASK = 300_000
# Keep tasks small: counting hashes holds an entry for nearly every row, however well rows compress in files or shuffles.
_HASH_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `order_by` columns, with nulls sorting lowest. Null keys form groups too."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def deduplicate_events(events: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return `event_id` and the given columns once per event. Redeliveries are identical, so any copy can be kept."""
    return events.select("event_id", *columns).distinct()


def count_duplicates(
    df: DataFrame, cluster_by: Sequence[str], hot_copies: int = _COPIES_PER_STEP
) -> DataFrame:
    """Return each distinct row with its `count`, in balanced partitions clustered by low-cardinality columns (e.g. day).

    A single shuffle both co-locates duplicates and clusters the rows. Rows with more than `hot_copies` copies would
    skew that shuffle, so they are detected first by counting row hashes and are pre-aggregated separately.
    The same hash counts give the size of each cluster.
    """
    hash_col = unique_column_name("digest", df)
    partition_col = unique_column_name("task", df)
    hashed_df = df.withColumn(hash_col, xxhash64(*df.columns))
    hash_counts = hashed_df.groupBy(*cluster_by, hash_col).count()
    hot_hash = when(col("count") > hot_copies, col(hash_col)).alias(hash_col)
    with small_tasks(df), temporary_settings(df.sparkSession, _HASH_SCAN_SETTINGS):
        sizes = materialize(
            hash_counts.groupBy(*cluster_by, hot_hash).agg(
                F.sum("count").alias("count")
            )
        )
    hot_hashes = sizes.filter(all_not_null(hash_col)).select(hash_col)
    regular_df, hot_df = (
        lookup_join(hashed_df, hot_hashes, [hash_col], how)
        for how in ("left_anti", "left_semi")
    )
    balanced_df = _repartition_evenly(
        regular_df, sizes.filter(isnull(hash_col)), cluster_by, hash_col, partition_col
    )
    regular_counts = (
        balanced_df.groupBy(partition_col, *df.columns).count().drop(partition_col)
    )
    return regular_counts.union(hot_df.groupBy(*df.columns).count())


def _repartition_evenly(
    df: DataFrame,
    sizes: DataFrame,
    cluster_by: Sequence[str],
    hash_col: str,
    partition_col: str,
) -> DataFrame:
    """Range-partition using each cluster's known `count`, avoiding Spark's sampling pass to find bounds.

    Clusters get consecutive offset ranges, which are split into equal partitions numbered in `partition_col`. A row's
    offset within its cluster comes from `hash_col`, so duplicates stay together and large clusters span partitions.
    """
    spark = df.sparkSession
    cluster_hash = xxhash64(*cluster_by)
    counts = sizes.groupBy(cluster_hash).agg(F.sum("count")).collect()
    offsets = list(accumulate((count for _, count in counts), initial=0))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-offsets[-1] // _ROWS_PER_TASK)
    )
    ranges = [(key, offset, count) for (key, count), offset in zip(counts, offsets)]
    ranges_df = create_small_df(
        spark, ranges, "_cluster bigint, _first bigint, _count bigint"
    )
    row_offset = coalesce(
        ranges_df["_first"] + pmod(hash_col, ranges_df["_count"]), lit(0)
    )
    partition_id = (
        integer_divide(row_offset, offsets[-1] // num_partitions + 1)
        .cast("int")
        .alias(partition_col)
    )
    assigned_df = df.join(
        broadcast(ranges_df), cluster_hash == ranges_df["_cluster"], "left"
    ).select(df["*"], partition_id)
    return assigned_df.repartitionById(num_partitions, partition_col)


def repeat_rows(
    df: DataFrame,
    num_copies: Column,
    cluster_by: Sequence[str] = (),
    copies_per_step: int = _COPIES_PER_STEP,
) -> DataFrame:
    """Repeat each row `num_copies` times, in balanced partitions clustered by `cluster_by` and ready to write.

    Large repeat counts are split into chunks that separate tasks explode after the last shuffle. If shuffled, the
    copies would compress to almost nothing and Spark would coalesce them into a single task.
    """
    remaining_copies = col("_times") - col("_offset")
    offsets = explode(sequence(lit(0), col("_times") - 1, lit(copies_per_step)))
    chunks = (
        df.withColumn("_times", num_copies)
        .filter(col("_times") > 0)
        .withColumn("_offset", offsets)
    )

    def explode_chunks(chunk_df: DataFrame) -> DataFrame:
        copies = explode(
            sequence(lit(1), least(remaining_copies, lit(copies_per_step)))
        )
        return chunk_df.withColumn("_copy", copies).select(*df.columns)

    is_large = col("_times") > copies_per_step
    small_df = explode_chunks(chunks.filter(~is_large)).hint("rebalance", *cluster_by)
    return small_df.union(
        explode_chunks(repartition_for_fanout(chunks.filter(is_large), *chunks.columns))
    )
