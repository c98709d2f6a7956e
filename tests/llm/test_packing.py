import base64
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, struct

from playtally.llm.packing import (
    PackingSettings,
    optimal_boundaries,
    pack_sequences,
    padded_batches,
)
from playtally.llm.queries import length_batches, read_table, load_default_vocabulary
from playtally.llm.tokens import Vocabulary, token_ids
from playtally.session import temporary_settings
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir

# Every byte is its own token.
BYTE_VOCABULARY = Vocabulary(
    b"".join(
        b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
)
SMALL_SETTINGS = PackingSettings(max_length=128, buckets=4, batch_tokens=512)


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def decode_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u2").tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=10
    ),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_per_word_encoding_matches_full_text_encoding(spark):
    vocabulary = load_default_vocabulary()
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "the",
        "12",
        ",",
        "é漢🙂",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    docs = make_documents(spark, [*enumerate(texts), *make_edge_case_documents()])
    encoding = vocabulary.encoding()
    for text, token_bytes in docs.select(
        "text", token_ids(spark, "text", vocabulary)
    ).collect():
        assert decode_token_ids(token_bytes) == [
            *encoding.encode_ordinary(text or ""),
            vocabulary.end_of_text,
        ], text


def test_very_long_words_and_whitespace_round_trip(spark):
    vocabulary = load_default_vocabulary()
    docs = make_documents(
        spark, enumerate(["a" * 1_000_000, " " * 1_200_000, "漢" * 100_000])
    )
    for text, token_bytes in docs.select(
        "text", token_ids(spark, "text", vocabulary)
    ).collect():
        assert vocabulary.encoding().decode(decode_token_ids(token_bytes)[:-1]) == text


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [random_text(rng.randint(1, 50), seed) for seed in range(400)] + [
        "a copy"
    ] * 200
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def packed(spark, corpus):
    return pack_sequences(
        with_clashing_columns(make_documents(spark, corpus)),
        BYTE_VOCABULARY,
        SMALL_SETTINGS,
    ).cache()


def test_packs_every_token_exactly_once(corpus, packed):
    expected = Counter()
    for doc_id, text in corpus:
        tokens = [*(text or "").encode(), 256]
        expected.update(
            (doc_id, offset // 128, *tokens[offset : offset + 128])
            for offset in range(0, len(tokens), 128)
        )
    assert (
        Counter(
            (row.doc_id, row.piece, *decode_token_ids(row.token_ids))
            for row in packed.collect()
        )
        == expected
    )


def test_batches_fit_token_budget_with_at_most_one_partial_batch_per_bucket(packed):
    rows = packed.collect()
    batches = defaultdict(list)
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (_, length), row_indices in batches.items():
        assert (
            sorted(row_indices) == list(range(len(row_indices)))
            and len(row_indices) * length <= 512
        )
    partial_batch_lengths = [
        length
        for (_, length), row_indices in batches.items()
        if len(row_indices) < 512 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_batches_do_not_depend_on_partitioning(spark, corpus, packed, no_broadcast):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repacked_rows = pack_sequences(
            make_documents(spark, corpus[::-1], parts=5),
            BYTE_VOCABULARY,
            SMALL_SETTINGS,
        ).collect()
    assert Counter(repacked_rows) == Counter(packed.collect())


def test_document_repeated_across_epochs_rarely_shares_a_batch(spark):
    epoch = [(doc_id, f"text {doc_id:04}") for doc_id in range(1000)]
    assignments = (
        pack_sequences(
            make_documents(spark, epoch * 2), BYTE_VOCABULARY, SMALL_SETTINGS
        )
        .select("doc_id", "batch_id")
        .collect()
    )
    assert len(assignments) == 2000 and len(set(assignments)) > 1900


def test_skewed_input_is_distributed_evenly_and_deterministically(spark, no_broadcast):
    rows = [(doc_id, f"text {doc_id:04}") for doc_id in range(2000)] + [
        (None, "same text")
    ] * 1000
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        assignments = (
            pack_sequences(make_documents(spark, rows), BYTE_VOCABULARY, SMALL_SETTINGS)
            .select(struct("*"), spark_partition_id())
            .collect()
        )
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 500
    repacked_rows = pack_sequences(
        make_documents(spark, rows[::-1], parts=7), BYTE_VOCABULARY, SMALL_SETTINGS
    ).collect()
    assert Counter(repacked_rows) == Counter(sequence for sequence, _ in assignments)


def test_padded_batches_are_zero_padded_sequence_matrices(packed):
    sequences = {
        (row.batch_id, row.batch_row): decode_token_ids(row.token_ids)
        for row in packed.collect()
    }
    for batch in padded_batches(packed, BYTE_VOCABULARY).collect():
        matrix = np.reshape(
            decode_token_ids(batch.token_ids), (len(batch.lengths), batch.padded_length)
        )
        for row_index, (row, length) in enumerate(zip(matrix, batch.lengths)):
            assert (
                row[:length].tolist() == sequences.pop((batch.batch_id, row_index))
                and not row[length:].any()
            )
    assert not sequences


def test_empty_input_returns_no_batches(spark):
    assert pack_sequences(make_documents(spark, []), BYTE_VOCABULARY).isEmpty()


def test_length_batches_query_decodes_to_original_documents(spark):
    data_dir = get_data_dir("sf0.001")
    tokens_by_doc = defaultdict(list)
    for row in sorted(length_batches(spark, data_dir).collect()):
        tokens_by_doc[row.doc_id] += decode_token_ids(row.token_ids)
    encoding = load_default_vocabulary().encoding()
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert {
        doc_id: encoding.decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == texts
