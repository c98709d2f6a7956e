"""Exact substring deduplication across a corpus using suffix arrays (based on Lee et al., 2022).

A single suffix array would be eight times the size of the corpus, so the work is split into stages:

1. Split texts into segments by anchor, and shuffle their positions to find those whose anchor occurs more than once.
   No other segment can contain a duplicate.
2. Shuffle the bytes of these candidates by anchor, so all occurrences of a window reach the same task.
   Segments with a hot anchor are re-keyed by longer anchors, and split into single windows if those are hot too.
3. In each task, build suffix arrays over bounded blocks of segments and emit all but the first window of each bucket.
4. Join the duplicate windows back to their documents and remove them.

Hashes are used only for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    encode,
    get,
    ifnull,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from playtally.functions.columns import prevent_inlining, unique_column_name
from playtally.llm.anchors import iter_segments
from playtally.llm.arrays import (
    to_record_batch,
    chunk_ranges,
    expand_ranges,
    run_start_indices,
    run_starts,
)
from playtally.llm.columns import let, text_or_empty
from playtally.llm.suffix_buckets import sort_suffixes
from playtally.operators.joins import lookup_join, repartition_for_fanout
from playtally.session import temporary_settings
from playtally.sources.scratch import discard, materialize

MIN_LENGTH = 100
ANCHOR_BYTES = 2 << 20

_MAX_DOC_ID = 2**63 - 1
_KEY_COLUMNS = ["doc_id", "text_hash"]
_POSITION_COLUMNS = [*_KEY_COLUMNS, "start"]
_RUN_COLUMNS = [*_POSITION_COLUMNS, "windows"]
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, start int, windows int"
_ANCHORED_SCHEMA = f"{_RUN_SCHEMA}, anchor bigint, repeats boolean"
_SEGMENT_SCHEMA = f"{_ANCHORED_SCHEMA}, crowded boolean, data binary"
# With factor N, a long anchor is 1/N shorter than its window and counts as hot at 1/N of the usual byte threshold.
_NARROWING_FACTOR = 6
_BYTES_PER_CHUNK = 8 << 20
_BYTES_PER_SORT = 128 << 10
# Matches a truncated UTF-8 character at either end of a byte string decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"^[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
# Tasks combine rows within a batch. If a retried task receives them in a different order, downstream tasks must rerun.
_RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    anchor_bytes: int = ANCHOR_BYTES,
    column: str = "repeated_spans",
) -> DataFrame:
    """Add a column with the sorted, maximal [`start`, `end`) spans of duplicated UTF-8 bytes in each text.

    A byte is duplicated if it lies in a window of `min_length` bytes that also occurs in a document with a smaller
    `doc_id`, or earlier in the same document. Null, empty and shorter texts have no spans. Null ids sort last, and
    ties on id are broken by text hash. Rows with the same id and text count as one document and get the same spans.
    Texts are never truncated, columns other than `column` are preserved, and empty input gives empty output.
    An anchor with more than `anchor_bytes` of distinct segments is split, which does not affect the result.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long")
    key_col = unique_column_name("key", docs)
    runs_col = unique_column_name("runs", docs)
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    key_fields = doc_id.alias("doc_id"), xxhash64("text").alias("text_hash")
    texts = docs.filter(octet_length("text") >= min_length).select(
        *key_fields, col("text").cast("binary")
    )
    with temporary_settings(docs.sparkSession, _RETRY_SETTINGS):
        duplicates = _find_repeated_windows(texts, min_length, anchor_bytes)
    span = struct(
        "start", (col("start") + col("windows") + (min_length - 1)).alias("end")
    )
    spans_by_doc = duplicates.groupBy(struct(*_KEY_COLUMNS).alias(key_col)).agg(
        collect_set(span).alias(runs_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, struct(*key_fields)), spans_by_doc, [key_col], "left"
    )
    return joined.withColumn(column, _merge_ranges(coalesce(runs_col, array()))).drop(
        key_col, runs_col
    )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from `text`, and drop documents that become empty.

    Characters partially covered by a span are removed entirely. Texts without spans, including null and empty ones,
    are unchanged. `n_chars` is updated if the column exists.
    """
    spans_col = unique_column_name("spans", docs)
    has_spans = size(spans_col) > 0

    def trim_partial_utf8(fragment: Column) -> Column:
        trimmed = regexp_replace(
            decode(fragment, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        return encode(trimmed, "ISO-8859-1").cast("string")

    deduped_text = array_join(
        transform(
            _slices_outside_spans(col("text"), col(spans_col)), trim_partial_utf8
        ),
        "",
    )
    df = with_repeated_spans(docs, min_length, column=spans_col)
    df = df.withColumn(
        "text", prevent_inlining(when(has_spans, deduped_text).otherwise(col("text")))
    )
    df = df.filter(~has_spans | (col("text") != ""))
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", when(has_spans, F.length("text")).otherwise(col("n_chars"))
        )
    return df.drop(spans_col)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the exact bytes outside the spans. A span can end mid-character, so the result may be invalid UTF-8."""
    return array_join(
        _slices_outside_spans(text, spans).cast("array<string>"), ""
    ).cast("binary")


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    def slice_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(data))
        return zip_with(
            starts, ends, lambda start, end: substr(data, start + 1, end - start)
        )

    return let(text_or_empty(text).cast("binary"), slice_gaps)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges by sorting starts and ends independently and finding the gaps."""

    def merge_sorted(pairs: Column) -> Column:
        opening = F.filter(
            pairs, lambda pair, i: (i == 0) | (pair["start"] > get(pairs, i - 1)["end"])
        )
        closing = F.filter(
            pairs,
            lambda pair, i: ifnull(pair["end"] < get(pairs, i + 1)["start"], lit(True)),
        )
        return _zip_ranges(opening["start"], closing["end"])

    return let(
        _zip_ranges(sort_array(ranges["start"]), sort_array(ranges["end"])),
        merge_sorted,
    )


def _zip_ranges(starts: Column, ends: Column) -> Column:
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return runs of consecutive windows that duplicate earlier windows."""
    runs = texts.mapInArrow(
        partial(_anchored_runs, length), f"{_ANCHORED_SCHEMA}, digest int, lane int"
    )
    occurrence_count = count("*").over(Window.partitionBy("anchor", "lane"))
    is_candidate = (col("met") > 1) | (col("lane") > 0) | col("repeats")
    candidates = materialize(
        runs.withColumn("met", occurrence_count)
        .filter(is_candidate)
        .drop("met", "lane")
    )
    anchor_loads = (
        candidates.select("anchor", "digest", "windows").distinct().groupBy("anchor")
    )
    anchor_loads = anchor_loads.agg(
        (F.sum(col("windows") + (length - 1)) > anchor_bytes).alias("crowded")
    )
    hot_anchors = materialize(anchor_loads.filter("crowded"))
    flagged = lookup_join(candidates, hot_anchors, ["anchor"], "left")
    run_struct = struct(
        "start", "windows", "anchor", "repeats", isnotnull("crowded").alias("crowded")
    )
    runs_by_doc = flagged.groupBy(*_KEY_COLUMNS).agg(
        collect_set(run_struct).alias("runs")
    )
    segments = texts.join(runs_by_doc, _KEY_COLUMNS).mapInArrow(
        partial(_extract_segments, length), _SEGMENT_SCHEMA
    )
    shuffle_input = segments
    if not hot_anchors.isEmpty():
        segments = materialize(segments)
        discard(candidates)
        shuffle_input = _split_hot_anchors(
            segments, length, anchor_bytes // _NARROWING_FACTOR
        )
    sorted_segments = repartition_for_fanout(
        shuffle_input.drop("crowded"), "anchor"
    ).sortWithinPartitions("anchor")
    duplicates = materialize(
        sorted_segments.mapInArrow(partial(_find_repeats, length), _RUN_SCHEMA)
    )
    discard(candidates, segments)
    return duplicates


def _split_hot_anchors(
    segments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Split segments whose long anchor is still hot into single windows, leaving the others unchanged."""
    loads = (
        segments.filter("crowded")
        .groupBy("anchor", "crowded")
        .agg(F.sum(col("windows") + length - 1).alias("load"))
    )
    hot_keys = materialize(loads.filter(col("load") > anchor_bytes).drop("load"))
    unchanged, to_split = (
        lookup_join(segments, hot_keys, hot_keys.columns, how).select(*segments.columns)
        for how in ("left_anti", "left_semi")
    )
    return unchanged.union(
        to_split.mapInArrow(partial(_split_segments, length), _SEGMENT_SCHEMA)
    )


def _anchored_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segment positions. `lane` salts hot anchors: each batch assigns two occurrences of an anchor per lane."""
    for batch in batches:
        runs = pa.concat_batches(
            [
                to_record_batch(**chunk)
                for chunk in iter_segments(*_flatten_binary(batch["text"]), length)
            ]
        )
        runs = runs.take(np.argsort(runs["anchor"].to_numpy(), kind="stable"))
        occurrence = np.arange(len(runs)) - run_start_indices(
            run_starts(runs["anchor"].to_numpy())
        )
        yield to_record_batch(
            **{name: batch[name].take(runs["row"]) for name in _KEY_COLUMNS},
            **{
                name: runs[name]
                for name in ("start", "windows", "anchor", "repeats", "digest")
            },
            lane=(occurrence // 2).astype(np.int32),
        )


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments with their bytes. Exact duplicates found within a batch are emitted with null `data`."""
    for batch in batches:
        data, ends = _flatten_binary(batch["text"])
        row_indices, flat_runs = (
            pc.list_parent_indices(batch["runs"]).to_numpy(),
            batch["runs"].flatten(),
        )
        runs = to_record_batch(
            **{name: batch[name].take(row_indices) for name in _KEY_COLUMNS},
            **{field.name: flat_runs.field(field.name) for field in flat_runs.type},
            offset=np.append(0, ends)[row_indices]
            + flat_runs.field("start").to_numpy(),
        )
        for start, end in chunk_ranges(
            runs["windows"].to_numpy() + length, _BYTES_PER_CHUNK
        ):
            distinct, duplicates = _split_off_duplicates(
                _with_bytes(runs[start:end], data, length)
            )
            yield _build_shuffle_batch(
                distinct.filter(pc.invert(distinct["crowded"])), duplicates
            )
            for hot_segments in _chunk_runs(
                distinct.filter(distinct["crowded"]), length
            ):
                yield _build_shuffle_batch(
                    *_split_off_duplicates(
                        _resegment_by_long_anchors(hot_segments, data, length)
                    )
                )


def _split_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = _flatten_binary(batch["data"])
        runs = batch.drop_columns("data").append_column(
            "offset", pa.array(np.append(0, ends[:-1]))
        )
        for chunk in _chunk_runs(runs, length):
            yield _build_shuffle_batch(
                *_split_off_duplicates(_explode_windows(chunk, data, length))
            )


def _chunk_runs(runs: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks of runs small enough that every window's bytes can be held in memory separately."""
    for start, end in chunk_ranges(
        runs["windows"].to_numpy().astype(np.int64) * length, _BYTES_PER_CHUNK
    ):
        yield runs[start:end]


def _resegment_by_long_anchors(
    segments: pa.RecordBatch, data: memoryview, length: int
) -> pa.RecordBatch:
    """Split segments again, using anchors long enough to include the context around a common phrase."""
    chunks = iter_segments(
        *_flatten_binary(segments["data"]), length, length - length // _NARROWING_FACTOR
    )
    runs = pa.concat_batches([to_record_batch(**chunk) for chunk in chunks])
    parents = segments.drop_columns("data").take(runs["row"])
    subsegments = _replace_columns(
        parents,
        **{name: pc.add(parents[name], runs["start"]) for name in ("start", "offset")},
        **{name: runs[name] for name in ("windows", "anchor", "repeats")},
    )
    return _with_bytes(subsegments, data, length)


def _explode_windows(
    runs: pa.RecordBatch, data: memoryview, length: int
) -> pa.RecordBatch:
    """Return one segment per window, keyed by the window's hash to distribute a hot anchor across all tasks."""
    counts = runs["windows"].to_numpy()
    exploded = _replace_columns(
        runs.take(np.repeat(np.arange(len(runs)), counts)),
        **{
            name: expand_ranges(runs[name].to_numpy(), counts)
            for name in ("start", "offset")
        },
        windows=np.ones(counts.sum(), np.int32),
    )
    exploded = _with_bytes(exploded, data, length)
    hashes = np.fromiter(map(xxh64_intdigest, exploded["data"].to_pylist()), np.uint64)
    return _replace_columns(exploded, anchor=hashes.view(np.int64))


def _build_shuffle_batch(
    distinct: pa.RecordBatch, duplicates: pa.RecordBatch
) -> pa.RecordBatch:
    duplicates = _merge_adjacent_runs(duplicates)
    doc_keys = pc.bit_wise_xor(duplicates["doc_id"], duplicates["text_hash"])
    null_data = pa.nulls(len(duplicates), pa.binary())
    resolved = _replace_columns(
        duplicates,
        anchor=doc_keys,
        crowded=np.zeros(len(duplicates), bool),
        data=null_data,
    )
    return pa.concat_batches([distinct, resolved]).drop_columns("offset")


def _merge_adjacent_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent runs within each document, taking the remaining columns from the first run."""
    order = np.lexsort([runs[name].to_numpy() for name in reversed(_POSITION_COLUMNS)])
    doc_ids, text_hashes, starts, counts = (
        runs[name].to_numpy()[order] for name in _RUN_COLUMNS
    )
    offsets = np.cumsum(counts) - counts
    heads = np.flatnonzero(run_starts(doc_ids, text_hashes, starts - offsets))
    return _replace_columns(
        runs.take(order[heads]),
        windows=np.diff(offsets[heads], append=counts.sum()).astype(np.int32),
    )


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate runs from segments sorted by anchor.

    Only the distinct segments of the last anchor are buffered, since that anchor may continue in the next batch.
    """
    pending = []
    for batch in batches:
        yield batch.filter(pc.is_null(batch["data"])).select(_RUN_COLUMNS)
        distinct, duplicates = _split_off_duplicates(
            pa.concat_batches([*pending, batch.filter(pc.is_valid(batch["data"]))])
        )
        yield duplicates.select(_RUN_COLUMNS)
        num_complete = np.searchsorted(
            distinct["anchor"].to_numpy(), batch["anchor"][-1].as_py()
        )
        yield from _find_duplicate_windows(distinct[:num_complete], length)
        pending = [distinct[num_complete:]]
    for distinct in pending:
        yield from _find_duplicate_windows(distinct, length)


def _find_duplicate_windows(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in blocks of complete anchor groups, and yield all but the earliest window of each bucket."""
    boundaries = np.append(
        np.flatnonzero(run_starts(segments["anchor"].to_numpy())), len(segments)
    )
    sizes = np.diff(
        np.append(0, np.cumsum(pc.binary_length(segments["data"]).to_numpy()))[
            boundaries
        ]
    )
    for start, end in chunk_ranges(sizes, _BYTES_PER_SORT):
        block = segments[boundaries[start] : boundaries[end]].sort_by(
            [(name, "ascending") for name in _KEY_COLUMNS]
        )
        doc_ids, text_hashes, starts, counts = (
            block[name].to_numpy() for name in _RUN_COLUMNS
        )
        data, ends = _flatten_binary(block["data"])
        _, pointers = sort_suffixes(bytes(data), length)
        buckets = pointers[expand_ranges(np.append(0, ends[:-1]), counts)]
        # Pack the document's first row in the block and the text offset into one integer, so smaller means earlier.
        positions = expand_ranges(
            (run_start_indices(run_starts(doc_ids, text_hashes)) << 32) + starts, counts
        )
        min_positions = np.full(len(data), _MAX_DOC_ID)
        np.minimum.at(min_positions, buckets, positions)
        duplicate_positions = np.sort(positions[positions > min_positions[buckets]])
        heads = np.flatnonzero(
            run_starts(duplicate_positions - np.arange(len(duplicate_positions)))
        )
        row_indices = duplicate_positions[heads] >> 32
        yield to_record_batch(
            doc_id=doc_ids[row_indices],
            text_hash=text_hashes[row_indices],
            start=duplicate_positions[heads].astype(np.int32),
            windows=np.diff(heads, append=len(duplicate_positions)).astype(np.int32),
        )


def _split_off_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences and duplicates at later positions, both sorted by anchor."""
    content_ids = pc.dictionary_encode(segments["data"]).indices.to_numpy()
    keys = [
        segments["anchor"].to_numpy(),
        content_ids,
        *(segments[name].to_numpy() for name in _POSITION_COLUMNS),
    ]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    is_first = run_starts(*keys[:2])
    return segments.take(order[is_first]), segments.take(
        order[run_starts(*keys) & ~is_first]
    )


def _with_bytes(runs: pa.RecordBatch, data: memoryview, length: int) -> pa.RecordBatch:
    starts = runs["offset"].to_numpy()
    ends = starts + runs["windows"].to_numpy() + (length - 1)
    slices = [
        bytes(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return runs.append_column("data", pa.array(slices, pa.binary()))


def _replace_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, batch[name]) for name in batch.schema.names],
        schema=batch.schema,
    )


def _flatten_binary(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of a binary array and the end offset of each value."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return memoryview(data)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]
