import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playtally.llm.columns import evaluation_fold
from playtally.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from playtally.llm.queries import quality_scores, read_table, train_quality_model
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import get_data_dir


def make_synthetic_corpus(good_share):
    """Generate synthetic prose and three kinds of low-quality text. Return the rows and the prose document IDs."""
    rng, rows, good_ids = random.Random(0), [], set()
    for doc_id in range(3000):
        words = random_words(rng.randint(30, 200), doc_id)
        low_quality_texts = [
            " ".join(words[:2] * 40),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
        ]
        if rng.random() < good_share:
            good_ids.add(doc_id)
        rows.append(
            (
                doc_id,
                (
                    " ".join(words)
                    if doc_id in good_ids
                    else rng.choice(low_quality_texts)
                ),
            )
        )
    return rows, good_ids


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_learns_prior_and_classifier_from_positive_labels_only(spark, good_share):
    rows, good_ids = make_synthetic_corpus(good_share)
    docs = make_documents(spark, rows)
    trusted_df = make_documents(
        spark, [(doc_id,) for doc_id in good_ids if doc_id % 3 == 0], "doc_id bigint"
    )
    model = fit_quality_model(docs, trusted_df, max_examples=1200)
    assert model.prior == pytest.approx(good_share, abs=0.05)
    retained_ids = {row.doc_id for row in drop_low_quality(docs, model).collect()}
    assert len(retained_ids ^ good_ids) <= 0.01 * len(rows)


def test_clean_corpus_is_fully_retained(spark):
    docs = make_documents(spark, make_synthetic_corpus(1)[0])
    assert (
        drop_low_quality(
            docs, fit_quality_model(docs, docs.filter("doc_id % 10 = 0"))
        ).count()
        == 3000
    )


def test_training_and_scoring_handle_edge_cases(spark, no_broadcast):
    rows = [
        (doc_id, random_text(50, doc_id)) for doc_id in range(40)
    ] + make_edge_case_documents()
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "score", lit("stale")
    )
    scored_df = with_quality(docs, fit_quality_model(docs, docs.union(docs))).cache()
    assert scored_df.count() == len(rows)
    for row in scored_df.collect():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert (row.text or "").strip() or row.score == 0
    assert_clashing_columns_preserved(scored_df)


def test_drops_only_blank_text_without_trusted_documents(spark):
    docs = make_documents(spark, [(1, "$$$"), (2, "")])
    empty_df = make_documents(spark, [])
    assert (
        fit_quality_model(docs, empty_df)
        == fit_quality_model(empty_df, docs)
        == QualityModel()
    )
    assert [row.doc_id for row in drop_low_quality(docs, QualityModel()).collect()] == [
        1
    ]
    assert with_quality(empty_df, QualityModel()).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifies_held_out_documents_accurately(spark, scale):
    data_dir = get_data_dir(scale)
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    y_true, y_pred = np.array(held_out_df.select("quality", "predicted").collect()).T
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.1


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels_df = (
        read_table(spark, get_data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality",
        when(evaluation_fold(5) == 0, 1 - col("quality")).otherwise(col("quality")),
    )
    assert train_quality_model(docs, labels_df) == train_quality_model(
        docs, flipped_labels_df
    )
