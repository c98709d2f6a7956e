"""Joins that handle data skew from hot keys.

Spark broadcasts a lookup within the session's broadcast threshold, which avoids a shuffle. For larger lookups,
adaptive query execution (AQE) measures the shuffle, splits each skewed partition across tasks, and replicates only
the matching lookup partition. This needs no extra pass over the data, and later filters are still pushed down to
the scan. Sessions with AQE skew handling disabled fall back to key salting.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playtally.functions.columns import unique_column_name
from playtally.session import use_small_splits, temporary_settings
from playtally.sources.scratch import materialize

# Column names shared by both sides, or a mapping from left-side columns to lookup columns.
JoinKeys = Sequence[str] | Mapping[str, str]

MAX_HOT_KEYS = 100
HOT_KEY_SALTS = 256
# Maximum on-disk bytes of a lookup that one task may load into a hash table. Matches Spark's default broadcast threshold.
HASHED_BYTES = 10 << 20
# Approximate ratio of shuffle size to the file-based size estimate.
_DECOMPRESSION_FACTOR = 10
# Target shuffle bytes per aggregation or sort task. The same rows take about a quarter of this on disk.
TASK_BYTES = 16 << 20
# An estimate that needs more partitions than this means Spark does not know the size.
_MAX_PARTITIONS = 1 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the broadcast threshold. Empty input always fits."""
    return broadcastable_fraction(rows) == 1


def broadcastable_fraction(rows: DataFrame) -> float:
    """Return the fraction of `rows`, from 0 to 1, that fits within the session's broadcast threshold."""
    size = _estimate_size_bytes(rows)
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return 1 if size <= threshold else threshold / size


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join with the lookup as the build side, so the probe side needs no sort.

    Join memory is then independent of the number of probe rows per task. Without a hint, Spark can replace even a
    planned broadcast with a sort-merge join once it sees the lookup's decompressed size. Hash tables cannot spill,
    so a lookup larger than `HASHED_BYTES` per shuffle partition is left to a sort-merge join, which can.
    """
    if _fits_broadcast_decompressed(lookup):
        return broadcast(lookup)
    spark = lookup.sparkSession
    size = _estimate_size_bytes(lookup)
    return (
        lookup.hint("shuffle_hash")
        if size <= HASHED_BYTES * get_shuffle_partitions(spark)
        else lookup
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join potentially skewed `rows` to a lookup of any size that has few rows per key."""
    if fits_broadcast(lookup):
        return _join(rows, lookup, on, how)
    return _skew_aware_join(rows, lookup, on, how)


def hash_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Like `lookup_join` using `with_hash_join_hint`, but add shuffle partitions if the lookup's would be too large.

    AQE does not split partitions when their count is set explicitly, so hot keys are salted in that case.
    If the lookup is the result of a join, materialize it first, since Spark greatly overestimates join output sizes.
    """
    if _fits_broadcast_decompressed(lookup):
        return _join(rows, broadcast(lookup), on, how)
    partitions = _estimate_num_partitions(lookup, HASHED_BYTES)
    if partitions > get_shuffle_partitions(rows.sparkSession):
        return hot_key_join(rows, lookup.hint("shuffle_hash"), on, how, partitions)
    return _skew_aware_join(rows, with_hash_join_hint(lookup), on, how)


def _skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    if not _is_skew_join_enabled(rows.sparkSession):
        return hot_key_join(rows, lookup, on, how)
    # AQE splits a skewed join only if no other operator relies on its shuffles, but lookups are usually aggregated on
    # the join keys. An extra key that is always 0, in a form the optimizer cannot fold, forces separate shuffles.
    dummy_keys = [F.hash(keys[0]).bitwiseAND(0) for keys in _split_join_keys(on)]
    return _join(rows, lookup, on, how, dummy_keys)


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Like `lookup_join` without AQE: scan `rows` to find hot keys with a top-k sketch, then salt those keys.

    The sketch affects only performance, never the result. Filter `rows` first, since salting blocks predicate pushdown.
    """
    keys, lookup_keys = _split_join_keys(on)
    # Equal keys produce the same hash only if they have the same type.
    key_schema = rows.select(*keys).union(lookup.select(*lookup_keys)).schema

    def hash_keys(columns: list[str]) -> Column:
        return xxhash64(
            *(
                col(column).cast(field.dataType)
                for column, field in zip(columns, key_schema, strict=True)
            )
        )

    sketch = call_function(
        "approx_top_k", hash_keys(keys), lit(MAX_HOT_KEYS), lit(20 * MAX_HOT_KEYS)
    )
    hot_hashes = rows.agg(sketch["item"]).first()[0] or []

    def get_salt_count(columns: list[str]) -> Column:
        return when(hash_keys(columns).isin(hot_hashes), HOT_KEY_SALTS).otherwise(1)

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    row_salt = pmod(spark_partition_id(), get_salt_count(keys))
    lookup_salt = explode(sequence(lit(0), get_salt_count(lookup_keys) - 1))
    return _join(rows, lookup, on, how, [row_salt, lookup_salt], partitions)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast_decompressed(rows: DataFrame) -> bool:
    return _estimate_size_bytes(
        rows
    ) * _DECOMPRESSION_FACTOR <= _get_broadcast_threshold(rows.sparkSession)


def _estimate_num_partitions(rows: DataFrame, target_bytes: int) -> int:
    """Return the session's shuffle partition count, raised if needed to fit `target_bytes` of on-disk data in each."""
    required = -(-_estimate_size_bytes(rows) // target_bytes)
    configured = get_shuffle_partitions(rows.sparkSession)
    return required if configured < required <= _MAX_PARTITIONS else configured


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(
        spark.conf.get(f"spark.sql.adaptive.{name}") == "true"
        for name in ("enabled", "skewJoin.enabled")
    )


def _split_join_keys(on: JoinKeys) -> tuple[list[str], list[str]]:
    return list(on), list(on.values() if isinstance(on, Mapping) else on)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str,
    salt_exprs: Sequence[Column] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Join on the keys plus an optional salt, given as one expression per side and dropped from the result."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup's copies")
    salt_cols = [unique_column_name("salt", rows, lookup)] if salt_exprs else []
    if salt_cols:
        rows, lookup = (
            side.withColumn(*salt_cols, expr)
            for side, expr in zip((rows, lookup), salt_exprs, strict=True)
        )
    if partitions:
        sides = zip((rows, lookup), _split_join_keys(on), strict=True)
        rows, lookup = (
            side.repartition(partitions, *keys, *salt_cols) for side, keys in sides
        )
    if isinstance(on, Mapping):
        condition = [
            rows[left] == lookup[right]
            for left, right in [*on.items(), *zip(salt_cols, salt_cols)]
        ]
    else:
        condition = [*on, *salt_cols]
    return rows.join(lookup, condition, how).drop(*salt_cols)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def enable_bloom_filters(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable runtime Bloom filters for joins to a `materialize_filtered_lookup` result, in jobs run inside the block.

    Spark drops most non-matching rows at scan time using a 1 MB Bloom filter, enough for a few million keys. By
    default it builds one only for a scan of at least 10 GB and a lookup of at most 10 MB. The join condition still
    applies, so the filter never changes the result.
    """
    settings = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    }
    return temporary_settings(spark, settings)


def materialize_filtered_lookup(lookup: DataFrame, condition: Column) -> DataFrame:
    """Materialize the lookup, then filter it, since Spark does not build Bloom filters from aggregation output."""
    return materialize(lookup).filter(condition)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input and would otherwise coalesce such a small input into very few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Keep tasks small by scaling their number with the size of `rows`, for a job built and run inside the block.

    By default, Spark sizes tasks by compressed bytes, never adds shuffle partitions, and splits a skewed partition
    only at hundreds of megabytes. By then, an aggregation or sort task would hold gigabytes in memory.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            _estimate_num_partitions(rows, TASK_BYTES // 4)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with use_small_splits(rows.sparkSession), temporary_settings(
        rows.sparkSession, settings
    ):
        yield
