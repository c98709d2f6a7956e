"""Batch training sequences by length, using the bucket boundaries that minimise padding."""

import math
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from playtally.functions.columns import integer_divide
from playtally.functions.measures import zero_if_null
from playtally.llm.columns import let
from playtally.llm.tokens import Vocabulary, token_ids
from playtally.operators.joins import lookup_join, get_shuffle_partitions
from playtally.sources.scratch import discard, materialize

_TOKENS_PER_SLICE = 1 << 22
_SERIAL_BITS_PER_SLICE = 16


@dataclass(frozen=True)
class PackingSettings:
    """Limits on tokens per sequence (`max_length`), length `buckets` and tokens per padded batch (`batch_tokens`)."""

    max_length: int = 2048
    buckets: int = 16
    batch_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.batch_tokens:
            raise ValueError(
                "There must be a bucket, and a batch must hold the longest sequence"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most `max_buckets` padded lengths that minimise the total token count for a length histogram.

    With `cum_counts[i]` sequences among the first i lengths, a final bucket from i through j costs
    `cost[i] + lengths[j] * (cum_counts[j + 1] - cum_counts[i])`. This is a line in `lengths[j]` for each i, so
    maintaining their lower envelope (the convex hull trick) finds each optimal i in amortised constant time.
    """
    lengths = sorted(length for length, count in histogram.items() if count)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [
        0,
        *(
            length * count
            for length, count in zip(lengths, cum_counts[1:], strict=True)
        ),
    ]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        cost, starts = _add_bucket(lengths, cum_counts, cost)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], cum_counts: list[int], cost: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum cost of each prefix of `lengths` with one more bucket, and that bucket's start index."""

    def evaluate_line(start: int, length: int) -> int:
        return cost[start] - length * cum_counts[start]

    def is_dominated(left: int, middle: int, right: int) -> bool:
        rise = cost[middle] - cost[left]
        next_rise = cost[right] - cost[middle]
        return rise * (cum_counts[right] - cum_counts[middle]) >= next_rise * (
            cum_counts[middle] - cum_counts[left]
        )

    envelope, new_cost, starts = deque(), [0], [0]
    for last, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], last):
            envelope.pop()
        envelope.append(last)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) <= evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        new_cost.append(
            evaluate_line(envelope[0], length) + length * cum_counts[last + 1]
        )
        starts.append(envelope[0])
    return new_cost, starts


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, settings: PackingSettings | None = None
) -> DataFrame:
    """Return one row per training sequence, with its batch assignment.

    Each document's tokens, which end in one `end_of_text`, are split into sequences of at most `max_length`, indexed
    by `piece`. No tokens are dropped, and a null or empty text yields a one-token sequence. Duplicate rows and rows
    with a null `doc_id` are packed like any other, and other columns are dropped. Each sequence has `n_tokens`,
    `token_ids` (see `tokens.token_ids`), its `bucket` and that bucket's `padded_length`, a `batch_id` (contiguous
    from 0) and its position `batch_row` in that batch. Each bucket's sequences are in a seeded random order, and all
    its batches but the last are full. Each copy of a duplicate row, such as a later epoch of a mixture, is placed
    independently in that order. Empty input returns no rows.
    """
    settings = settings or PackingSettings()
    sequences = materialize(
        _split_into_sequences(docs, vocabulary, settings).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, settings.buckets) or [
        settings.max_length
    ]
    batch_sizes = [settings.batch_tokens // length for length in boundaries]
    batch_counts = [
        math.ceil(
            sum(count for length, count in histogram.items() if lower < length <= upper)
            / batch_size
        )
        for lower, upper, batch_size in zip(
            [0, *boundaries], boundaries, batch_sizes, strict=False
        )
    ]

    # Split the sort key (`ticket`) into ranges (`lane`) numbered separately, so no single task sorts a whole bucket.
    total_tokens = sum(length * count for length, count in histogram.items())
    num_slices = max(
        total_tokens // _TOKENS_PER_SLICE, get_shuffle_partitions(docs.sparkSession)
    )
    bucketed = _salt_duplicates(sequences).withColumns(
        {
            "bucket": size(
                F.filter(lit(boundaries), lambda upper: upper < col("n_tokens"))
            ),
            "lane": shiftright("ticket", 63 - num_slices.bit_length()),
        }
    )
    indexed = _with_group_index(bucketed, "bucket", "ticket", "doc_id", "piece")
    bucket = col("bucket")
    batch_size = lit(batch_sizes)[bucket]
    first_batch_id = lit([0, *accumulate(batch_counts)])[bucket]
    return indexed.select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        lit(boundaries)[bucket].alias("padded_length"),
        (first_batch_id + integer_divide("turn", batch_size)).alias("batch_id"),
        (col("turn") % batch_size).cast("int").alias("batch_row"),
        "token_ids",
    )


def padded_batches(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate the output of `pack_sequences` into one training-ready row per `batch_id`.

    `token_ids` is a matrix with `padded_length` columns, right-padded with id 0. `lengths` holds the unpadded lengths.
    """
    padded = rpad(
        "token_ids", col("padded_length") * vocabulary.id_type.itemsize, lit(b"\0")
    ).alias("filled")
    rows = sort_array(
        collect_list(struct("batch_row", "doc_id", "n_tokens", padded))
    ).alias("rows")
    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(rows)
        .select(
            "batch_id",
            "padded_length",
            col("rows.doc_id").alias("doc_ids"),
            col("rows.n_tokens").alias("lengths"),
            array_join(col("rows.filled").cast("array<string>"), "")
            .cast("binary")
            .alias("token_ids"),
        )
    )


def _with_group_index(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add `turn`, each row's 0-based index in its group, ordered by `lane` and then `order_cols`.

    Each `lane` is sorted separately, so no task has to sort a whole group.
    """
    preceding_slices = (
        Window.partitionBy(group_col)
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(group_col, "lane")
        .count()
        .withColumn("offset", zero_if_null(F.sum("count").over(preceding_slices)))
    )
    slice_window = Window.partitionBy(group_col, "lane").orderBy(*order_cols)
    return df.join(offsets, [group_col, "lane"]).withColumn(
        "turn", col("offset") + row_number().over(slice_window) - 1
    )


def _salt_duplicates(sequences: DataFrame) -> DataFrame:
    """Salt the `ticket` of all but one copy of each sequence, so duplicates do not land in one task and batch.

    Copies are interchangeable, so the result does not depend on how `serial` is assigned to them.
    """
    sort_keys = sequences.select(
        "ticket", "serial", shiftright("serial", _SERIAL_BITS_PER_SLICE).alias("lane")
    )
    duplicates = _with_group_index(sort_keys, "ticket", "serial").filter(
        col("turn") > 0
    )
    salted_keys = materialize(
        duplicates.select("serial", xxhash64("ticket", "turn").alias("redrawn"))
    )
    if salted_keys.isEmpty():
        discard(salted_keys)
        return sequences
    return lookup_join(sequences, salted_keys, ["serial"], "left").withColumn(
        "ticket", coalesce("redrawn", "ticket")
    )


def _split_into_sequences(
    docs: DataFrame, vocabulary: Vocabulary, settings: PackingSettings
) -> DataFrame:
    id_bytes = vocabulary.id_type.itemsize
    chunk_bytes = lit(settings.max_length * id_bytes)

    def split_into_chunks(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), chunk_bytes),
            lambda pos: substr(ids, pos, chunk_bytes),
        )

    return (
        docs.select(
            "doc_id", token_ids(docs.sparkSession, "text", vocabulary).alias("ids")
        )
        .select(
            "doc_id",
            posexplode(let(col("ids"), split_into_chunks)).alias("piece", "token_ids"),
        )
        .withColumn("n_tokens", (F.length("token_ids") / id_bytes).cast("int"))
        .withColumn(
            "ticket", xxhash64(lit(settings.seed), "doc_id", "piece", "token_ids")
        )
    )
