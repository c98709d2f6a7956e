from collections import Counter

import pytest

import corpus_pipeline
from playtally.llm.queries import read_table
from playtally.sources.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import get_data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
JUNK, COPY, BORROWER = 10_001, 10_002, 10_003


@pytest.fixture(scope="module")
def originals(spark):
    """Return two long documents labelled as high quality."""
    data_dir = get_data_dir("sf0.001")
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    return (
        labelled_df.filter("quality = 1 and n_chars > 2000").orderBy("doc_id").take(2)
    )


@pytest.fixture(scope="module")
def outputs(spark, originals):
    """Return the input (sample data, edge cases and three synthetic documents) and each stage's output, by name."""
    first_text, second_text = (row.text for row in originals)
    synthetic_rows = [
        (JUNK, "BUY!! NOW$$$ " * 80),
        (COPY, first_text),
        (BORROWER, f"{first_text[200:800]} {second_text.replace('e', 'a')}"),
    ]
    edge_case_rows = [
        (doc_id and doc_id + 20_000, text)
        for doc_id, text in make_edge_case_documents()
    ]
    extra_df = make_documents(
        spark,
        [(*row, None, None, None) for row in synthetic_rows + edge_case_rows],
        SCHEMA,
    )
    data_dir = get_data_dir("sf0.001")
    stage_dfs = {
        "input": (
            docs := with_clashing_columns(
                read_table(spark, data_dir, "documents").union(extra_df)
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = docs = materialize(stage(spark, docs, data_dir))
    return stage_dfs


def collect_texts_by_id(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["input"].dtypes
        assert_clashing_columns_preserved(df)


def test_stages_remove_low_quality_docs_duplicates_and_repeated_passages(
    outputs, originals
):
    original = originals[0]
    filtered, deduplicated, trimmed = (
        collect_texts_by_id(outputs[name]) for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert JUNK not in filtered and COPY in filtered and all(filtered.values())
    assert COPY not in deduplicated and original.text[200:800] in deduplicated[BORROWER]
    assert (
        original.text[200:300] not in trimmed[BORROWER]
        and original.text[200:300] in trimmed[original.doc_id]
    )


def test_packed_documents_match_source_mixing_output(outputs):
    input_counts, mixed_counts = (
        Counter(row[:2] for row in outputs[name].collect())
        for name, _ in corpus_pipeline.STAGES[2:4]
    )
    assert set(mixed_counts) < set(input_counts) and set(mixed_counts.values()) == {
        1,
        2,
    }
    packed_counts = Counter(
        row.doc_id for row in outputs["packing"].filter("piece = 0").collect()
    )
    assert packed_counts == Counter(doc_id for doc_id, _ in mixed_counts.elements())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_all_null_rows(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = get_data_dir("sf0.001")
    assert stage(spark, make_documents(spark, [], SCHEMA), data_dir).isEmpty()
    expected_counts = {
        "quality_filter": 0,
        "simhash_dedup": 1,
        "suffix_array_dedup": 2,
        "source_mixing": 0,
        "packing": 2,
    }
    assert (
        stage(spark, make_documents(spark, [(None,) * 5] * 2, SCHEMA), data_dir).count()
        == expected_counts[name]
    )


def test_pipeline_run_packs_subset_of_input_documents(spark):
    data_dir = get_data_dir("sf0.001")
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert len(packed_ids) > 100 and packed_ids < set(
        collect_texts_by_id(read_table(spark, data_dir, "documents"))
    )
