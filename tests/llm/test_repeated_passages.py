import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    xxhash64,
)

from playtally.llm.queries import read_table, repeated_passages
from playtally.llm.repeated_passages import (
    _find_repeated_windows,
    bytes_outside_spans,
    remove_repeated_passages,
    with_repeated_spans,
)
from playtally.llm.suffix_buckets import sort_suffixes
from playtally.session import temporary_settings
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir


def reference_spans(texts, length):
    """Yield each text's repeated spans and retained bytes, in order, by tracking every window seen so far."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (window := data[offset : offset + length]) in seen:
                repeat_mask[offset : offset + length] = b"x" * length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield [run.span() for run in re.finditer(b"x+", repeat_mask)], retained_bytes


def assert_matches_reference(docs, length, **options):
    spans_df = with_repeated_spans(docs, length, **options)
    retained_bytes = bytes_outside_spans(col("text"), col("repeated_spans"))
    rows = spans_df.select(
        "doc_id", xxhash64("text"), "text", "repeated_spans", retained_bytes
    ).collect()
    sorted_keys = sorted(
        {tuple(row[:3]) for row in rows},
        key=lambda key: (key[0] is None, key[0] or 0, key[1]),
    )
    expected = dict(
        zip(sorted_keys, reference_spans([key[2] for key in sorted_keys], length))
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert ([tuple(span) for span in row[3]], bytes(row[4])) == expected[
            tuple(row[:3])
        ], row[0]


def make_repetitive_corpus():
    passage = random_text(60, 1)
    line = random_text(30, 2)[:110]
    rng = random.Random(0)
    texts = [
        f"{random_text(rng.randint(0, 40), seed)} {line} {random_text(30, -seed)}"
        for seed in range(10, 70)
    ]
    texts += [random_text(120, 3)] * 40 + [
        f"{random_text(20, seed)} {passage}" for seed in range(100, 105)
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 40_000,
        passage[:100],
        passage[5:104],
        passage[:50],
        passage[50:],
    ]
    texts += [
        f"{random_text(30, 4)} {random_text(9_000, 5)} {random_text(30, 4)}",
        "\0" * 130,
        "é" + passage + "é",
        "è" + passage + "è",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"abaabaab" * 3])).map(b"".join),
    st.integers(1, 40),
)
def test_suffixes_are_sorted_and_share_pointers_iff_prefixes_match(data, depth):
    suffixes, pointers = sort_suffixes(data, depth)
    full_windows = [
        (data[offset : offset + depth], pointers[offset])
        for offset in suffixes
        if offset + depth <= len(data)
    ]
    assert sorted(suffixes) == list(range(len(data)))
    assert full_windows == sorted(full_windows)
    assert (
        len(set(full_windows))
        == len({window for window, _ in full_windows})
        == len({pointer for _, pointer in full_windows})
    )


def test_spans_match_brute_force_on_edge_cases(spark):
    assert_matches_reference(
        with_clashing_columns(
            make_documents(spark, make_repetitive_corpus() + make_edge_case_documents())
        ),
        100,
    )


def test_spans_unchanged_by_hot_anchor_splitting_and_small_arrow_batches(
    spark, no_broadcast
):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_matches_reference(
            make_documents(
                spark, make_repetitive_corpus() + make_edge_case_documents()
            ),
            100,
            anchor_bytes=400,
        )


def test_common_passage_windows_are_merged_into_runs(spark):
    passage = random_text(60, 1)[:250]
    rows = [
        (
            doc_id,
            f"{random_text(25, doc_id)} {passage} {random_text(25, doc_id + 1000)}",
        )
        for doc_id in range(10, 310)
    ]
    docs = make_documents(spark, rows)
    texts_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), col("text").cast("binary")
    )
    run_count, window_count = (
        _find_repeated_windows(texts_df, 100, anchor_bytes=10_000)
        .agg(count("*"), F.sum("windows"))
        .first()
    )
    assert window_count >= 150 * (len(rows) - 1) and run_count < 15 * len(rows)
    assert_matches_reference(docs, 100, anchor_bytes=10_000)


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_match_brute_force_when_all_anchors_are_hot(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_reference(
        make_documents(spark, enumerate(texts)), length, anchor_bytes=0
    )


def test_skewed_key_is_split_across_partitions(spark, no_broadcast):
    rows = [(doc_id, random_text(30, doc_id)) for doc_id in range(2000)] + [
        (None, random_text(30, 0))
    ] * 1000
    # Add noise because duplicate rows compress to almost nothing and Spark measures skew in compressed bytes.
    noise = concat(
        *(
            sha2((monotonically_increasing_id() * 4 + i).cast("string"), 512)
            for i in range(4)
        )
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, skew_conf):
        spans_df = with_repeated_spans(
            make_documents(spark, rows, parts=8).withColumn("noise", noise)
        )
        result = spans_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in result).values()) < 500
    assert Counter(row.doc_id for row in result if row.repeated_spans) == {None: 1000}


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_match_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_reference(make_documents(spark, enumerate(texts)), length)


def test_removal_preserves_first_occurrence_and_valid_utf8(spark):
    passage = random_text(40, 1)
    rows = [
        (1, f"é{passage}é"),
        (2, f"start ©{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean \ufffd"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
    )
    deduplicated_df = remove_repeated_passages(docs).cache()
    assert {
        row.doc_id: (row.text, row.n_chars) for row in deduplicated_df.collect()
    } == {
        1: (rows[0][1], len(passage) + 2),
        2: ("start  end", 10),
        4: (None, None),
        5: ("", 0),
        6: ("clean \ufffd", 7),
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert_clashing_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert (
        list(
            map(tuple, remove_repeated_passages(make_documents(spark, rows)).collect())
        )
        == rows
    )


def test_repeated_passages_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    docs = sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            docs, reference_spans([text for _, text in docs], 100)
        )
    ]
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == expected
