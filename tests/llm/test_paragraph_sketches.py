import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from playtally.llm.__main__ import main
from playtally.llm.paragraph_sketches import (
    SKETCH_WIDTH,
    compare_versions,
    decode,
    fingerprint,
    decode_sketch,
    subtract,
)
from playtally.llm.queries import read_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_physical_plan

SCHEMA = "doc_id bigint, old string, new string"


def hash_paragraphs(text):
    lines = {line.strip(" \t\r\n") for line in (text or "").split("\n")} - {""}
    return set(
        np.array([xxh64_intdigest(line.encode(), 42) for line in lines], np.uint64)
        .view(np.int64)
        .tolist()
    )


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(0)
    random_pairs = [
        [make_paragraphs(rng.choices(range(size), k=size)) for _ in "ab"]
        for size in range(1, 200, 3)
    ]
    rows = [
        (1, make_paragraphs(range(5000)), make_paragraphs([*range(2, 5000), 7000])),
        (2, make_paragraphs(range(20_000)), make_paragraphs(range(10_000, 30_000))),
        (3, None, ""),
        (4, None, "漢字 🙂"),
        (5, "a\r\n\r\n  b\na", "b\na"),
        (6, "x" * 500_000, "x" * 500_001),
        *[(None, "same", "same")] * 2,
        *[(100 + index, *pair) for index, pair in enumerate(random_pairs)],
    ]
    result = compare_versions(
        make_documents(spark, rows, SCHEMA), "old", "new"
    ).collect()
    assert len(result) == len(rows)
    return {row.doc_id: row for row in result}


def test_sketch_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared.values():
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    assert compared[1].sketch_width == SKETCH_WIDTH
    assert 20_000 / 3 < compared[2].sketch_width < 20_000 * 8
    assert len(compared[2].old_fingerprint.split()) <= 3 * SKETCH_WIDTH


def test_stored_fingerprints_can_be_subtracted_without_source_text(spark):
    rows = [
        (1, make_paragraphs(range(300)), make_paragraphs(range(1, 302))),
        (2, make_paragraphs(range(300)), None),
    ]
    fingerprint_rows = (
        make_documents(spark, rows, SCHEMA)
        .select("doc_id", fingerprint("old"), fingerprint("new"))
        .collect()
    )
    diff_df = make_documents(spark, fingerprint_rows, SCHEMA).select(
        "doc_id", decode_sketch(subtract(decode("old"), decode("new")))
    )
    diffs = dict(diff_df.collect())
    assert tuple(diffs[1]) == (
        sorted(hash_paragraphs(make_paragraphs([0]))),
        sorted(hash_paragraphs(make_paragraphs([300, 301]))),
        True,
    )
    assert not diffs[2].complete


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a", "a\nb")], SCHEMA)
    ).withColumn("likeness", lit("stale"))
    result = compare_versions(docs, "old", "new")
    assert_clashing_columns_preserved(result)
    assert result.first().likeness == 0.5


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    result = compare_versions(
        spark.range(3).select(col("id").cast("string").alias("text")), "text", "text"
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    assert compare_versions(make_documents(spark, [], SCHEMA), "old", "new").isEmpty()


def test_cli_writes_one_distinct_fingerprint_per_paragraph_set(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    output_path = str(tmp_path / "fingerprints")
    main(["document_fingerprints", "--tables", data_dir, "--target", output_path])
    rows = (
        spark.read.parquet(output_path)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    pairs = {(row.fingerprint, frozenset(hash_paragraphs(row.text))) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) < len(rows)
