"""Partition a corpus into shards of nearly equal byte size using histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by a hexadecimal key: the text hash followed by the id hash. This randomizes the corpus order
while keeping duplicates adjacent. Exact byte counts below probe keys are computed from a table of keys and sizes, and
probes are refined wherever a splitter is outside the tolerance. The documents themselves are shuffled once, at the end.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from playtally.functions.columns import unique_column_name
from playtally.llm.columns import text_or_empty
from playtally.sources.scratch import discard, materialize

_TEXT_HASH_DIGITS = 16
_PROBES_PER_SPLITTER = 8
_PROBES_PER_PASS = 4096
# Limits how many probe counts are collected per pass. Beyond this limit, partitions get larger instead.
_MAX_PARTITIONS = 1 << 16
_MAX_KEY_SENTINEL = "g"


@dataclass(frozen=True)
class ShardSettings:
    """Settings for size-balanced sharding.

    Splitters are refined until they are within `tolerance`, a fraction of the shard size, or their key range holds
    a single text. Duplicates of that text are separated only if the error would otherwise exceed both
    `copy_tolerance` of a shard and the size of the largest document. Each shard is sorted in partitions of about
    `part_bytes`, so a low shard count does not limit parallelism.
    """

    shards: int = 8
    tolerance: float = 0.001
    copy_tolerance: float = 0.02
    part_bytes: int = 64 << 20
    seed: int = 0


@dataclass(frozen=True, order=True)
class Splitter:
    """A boundary key, with the exact byte and row counts of all smaller keys."""

    key: str
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _KeyRange:
    """The range of keys between two splitters, all of which start with `prefix`."""

    prefix: str
    low: Splitter
    high: Splitter

    def nearer_end(self, target: float) -> Splitter:
        return min(
            self.low, self.high, key=lambda bound: abs(bound.bytes_below - target)
        )


def stored_size() -> Column:
    """Return a document's size in UTF-8 bytes, plus one byte for its separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def with_shards(docs: DataFrame, settings: ShardSettings | None = None) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based index within the shard.

    The result depends on the rows and the seed, not on the physical layout. Null text is treated as empty. Rows with
    the same id and text get consecutive slots. If there are too many for one shard or task they are split, and the
    split point may vary with the layout, within the tolerance. A shard may be empty if documents are very few or very
    long, and empty input gives empty output. Existing `shard` and `slot` columns are overwritten; others are preserved.
    """
    settings = settings or ShardSettings()
    if settings.shards < 1:
        raise ValueError("There must be at least one shard")
    key_col, dest_col, part_col = (
        unique_column_name(name, docs) for name in ("key", "destination", "part")
    )

    def hex_hash(value: Column) -> Column:
        return lpad(F.hex(xxhash64(lit(settings.seed), value)), _TEXT_HASH_DIGITS, "0")

    def compute_splitters(keyed_docs: DataFrame) -> list[Splitter] | None:
        sizes = materialize(
            keyed_docs.select(col(key_col).alias("key"), stored_size().alias("size"))
        )
        result = find_splitters(sizes, settings)
        discard(sizes)
        return result

    keyed = docs.withColumn(
        key_col, concat(hex_hash(text_or_empty()), hex_hash(col("doc_id")))
    )
    while not (splitters := compute_splitters(keyed)):
        # Salt the key with a unique id to separate duplicate rows. Materialize it so it is stable across passes and retries.
        keyed = materialize(
            keyed.withColumn(
                key_col, concat(key_col, hex_hash(monotonically_increasing_id()))
            )
        )

    num_parts = len(splitters) // settings.shards
    bounds = np.array([splitter.key for splitter in splitters], "S")
    rows_below = np.array([splitter.rows_below for splitter in splitters])
    first_slots = rows_below - np.repeat(rows_below[::num_parts], num_parts)

    @arrow_udf("part int, first_slot bigint")
    def assign_partitions(keys: pa.Array) -> pa.Array:
        part_ids = (
            np.searchsorted(bounds, np.array(keys.to_pylist(), "S"), "right").astype(
                np.int32
            )
            - 1
        )
        return pa.StructArray.from_arrays(
            [pa.array(part_ids), pa.array(first_slots[part_ids])],
            ["part", "first_slot"],
        )

    assigned = keyed.withColumn(dest_col, assign_partitions(key_col))
    df = assigned.withColumn(part_col, col(dest_col)["part"]).repartitionById(
        len(splitters), part_col
    )
    slot = (
        col(dest_col)["first_slot"]
        + row_number().over(Window.partitionBy(part_col).orderBy(key_col))
        - 1
    )
    return df.withColumns(
        {"shard": (col(part_col) / num_parts).cast("int"), "slot": slot}
    ).drop(key_col, dest_col, part_col)


def write_shards(
    docs: DataFrame, path: str, settings: ShardSettings | None = None
) -> None:
    """Write the output of `with_shards` to a new Parquet directory, partitioned by shard."""
    with_shards(docs, settings).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(sizes: DataFrame, settings: ShardSettings) -> list[Splitter] | None:
    """Return the splitter that starts each partition, given rows of `key` and `size`.

    All shards have the same number of partitions. Returns None if so many rows share a key that a splitter would
    have to fall between them.
    """
    aggregates = F.sum("size"), count("*"), F.max("size"), F.max(octet_length("key"))
    total_bytes, total_rows, max_doc_bytes, key_digits = sizes.agg(*aggregates).first()
    start = Splitter("", 0, 0)
    if not total_rows:
        return [start] * settings.shards
    shard_bytes = total_bytes / settings.shards
    num_parts = min(
        math.ceil(shard_bytes / settings.part_bytes),
        math.ceil(_MAX_PARTITIONS / settings.shards),
    )

    def has_converged(i: int, key_range: _KeyRange) -> bool:
        error_bytes = abs(key_range.nearer_end(targets[i]).bytes_below - targets[i])
        if len(key_range.prefix) == key_digits and error_bytes <= max_doc_bytes:
            return True
        if i % num_parts:
            return error_bytes <= shard_bytes / num_parts / 4
        if (
            len(key_range.prefix) >= _TEXT_HASH_DIGITS
            and len(key_range.low.key) <= _TEXT_HASH_DIGITS
        ):
            return error_bytes <= max(
                settings.copy_tolerance * shard_bytes, max_doc_bytes
            )
        return error_bytes <= settings.tolerance * shard_bytes

    targets = {
        i: i * shard_bytes / num_parts for i in range(1, settings.shards * num_parts)
    }
    key_ranges = dict.fromkeys(
        targets,
        _KeyRange("", start, Splitter(_MAX_KEY_SENTINEL, total_bytes, total_rows)),
    )
    while unconverged := [
        i for i, key_range in key_ranges.items() if not has_converged(i, key_range)
    ]:
        if any(len(key_ranges[i].prefix) == key_digits for i in unconverged):
            return None
        histograms = _compute_histograms(sizes, [key_ranges[i] for i in unconverged])
        for i in unconverged:
            buckets, cumulative_bytes = histograms[key_ranges[i]]
            key_ranges[i] = buckets[np.searchsorted(cumulative_bytes, targets[i])]
    bounds = [
        start,
        *(key_range.nearer_end(targets[i]) for i, key_range in key_ranges.items()),
    ]
    # Partition splitters are approximate, so clamp them to the more precise boundaries of their shard.
    shard_ends = [
        *bounds[num_parts::num_parts],
        Splitter(_MAX_KEY_SENTINEL, total_bytes, total_rows),
    ]
    return sorted(
        min(max(bound, bounds[i - i % num_parts]), shard_ends[i // num_parts])
        for i, bound in enumerate(bounds)
    )


def _compute_histograms(
    sizes: DataFrame, ranges: Sequence[_KeyRange]
) -> dict[_KeyRange, tuple[list[_KeyRange], np.ndarray]]:
    """Split each key range at evenly spaced probes in one pass, returning its non-empty buckets and cumulative bytes."""
    distinct_ranges = set(ranges)
    probes_per_range = max(_PROBES_PER_PASS, _PROBES_PER_SPLITTER * len(ranges)) / len(
        distinct_ranges
    )
    digits = max(round(math.log(probes_per_range, 16)), 1)

    def build_bucket_column(length: int) -> Column:
        # Probes extend into the id hash only once a range has narrowed to a single text.
        probe_length = (
            min(length + digits, _TEXT_HASH_DIGITS)
            if length < _TEXT_HASH_DIGITS
            else length + digits
        )
        prefix = left("key", lit(length))
        is_in_range = prefix.isin(
            [
                key_range.prefix
                for key_range in distinct_ranges
                if len(key_range.prefix) == length
            ]
        )
        return when(
            is_in_range,
            struct(
                prefix.alias("prefix"), left("key", lit(probe_length)).alias("probe")
            ),
        )

    bucket = coalesce(
        *map(
            build_bucket_column,
            {len(key_range.prefix) for key_range in distinct_ranges},
        )
    ).alias("step")
    counts = (
        sizes.select(bucket, "key", "size").filter(isnotnull("step")).groupBy("step")
    )
    counts = counts.agg(F.sum("size"), count("*"), F.min("key"), F.max("key"))
    last_bound = {key_range.prefix: key_range.low for key_range in distinct_ranges}
    buckets = {prefix: [] for prefix in last_bound}
    for (prefix, probe), num_bytes, num_rows, min_key, max_key in sorted(
        counts.collect()
    ):
        low = Splitter(
            probe, last_bound[prefix].bytes_below, last_bound[prefix].rows_below
        )
        last_bound[prefix] = Splitter(
            probe + _MAX_KEY_SENTINEL,
            low.bytes_below + num_bytes,
            low.rows_below + num_rows,
        )
        buckets[prefix].append(
            _KeyRange(commonprefix([min_key, max_key]), low, last_bound[prefix])
        )
    return {
        key_range: (
            buckets[key_range.prefix],
            np.array([bucket.high.bytes_below for bucket in buckets[key_range.prefix]]),
        )
        for key_range in distinct_ranges
    }
