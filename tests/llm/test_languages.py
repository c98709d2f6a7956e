import numpy as np
import pytest
from pyspark.sql.functions import lit

from playtally.llm.languages import TrigramEncoder, fit_language_profiles, with_language
from playtally.llm.queries import document_languages, read_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
    random_words,
)
from tests.support import get_data_dir

SCHEMA = "doc_id bigint, text string, lang string"
# Alphabets used to generate words for the synthetic languages.
ALPHABETS = {
    "latin": "aeiklmnost",
    "greek": "αεικλμνοστ",
    "hanzi": "的一是不了人我在有他",
}


def make_text(lang, seed, count=30):
    return " ".join(random_words(count, seed, ALPHABETS[lang]))


def encode_text(text):
    encoder = TrigramEncoder()
    return encoder.bundle(*encoder.grams(text))


@pytest.fixture(scope="module")
def training():
    rows = [
        (seed, make_text(lang, seed), lang) for lang in ALPHABETS for seed in range(40)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "silent"),
        (1, "123", "silent"),
        (2, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return fit_language_profiles(
        with_clashing_columns(make_documents(spark, training, SCHEMA))
    )


def test_trigram_encoding_is_bipolar_and_order_sensitive():
    assert set(encode_text("a")) == {-1, 1}
    assert abs(encode_text("ab") @ encode_text("ba")) < 0.1 * encode_text(
        "ab"
    ) @ encode_text("ab")


def test_encoding_ignores_case_unicode_composition_and_separators():
    assert (encode_text("Café,  12 NOIR!") == encode_text("cafe\u0301 noir")).all()


def test_prototype_is_normalized_sum_of_training_vectors(training, profiles):
    assert profiles.languages == sorted(ALPHABETS)
    total = sum(encode_text(text) for _, text, lang in training if lang == "greek")
    assert profiles.prototypes[0] == pytest.approx(total / np.linalg.norm(total))


def test_classifies_unseen_documents_using_full_text(spark, profiles):
    rows = [
        (seed, make_text(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(100, 110)
    ]
    rows.append(
        (0, f"{make_text('latin', 1, 300)} {make_text('greek', 2, 50_000)}", "greek")
    )
    assert all(
        row.lang_pred == row.lang
        for row in with_language(
            make_documents(spark, rows, SCHEMA), profiles
        ).collect()
    )


def test_handles_edge_case_documents(spark, profiles):
    rows = [*make_edge_case_documents(), (1, "12 - 3 🙂 \u0301"), (2, "ß")]
    result = with_language(
        with_clashing_columns(make_documents(spark, rows)).withColumn(
            "score", lit("stale")
        ),
        profiles,
    )
    assert result.count() == len(rows)
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_clashing_columns_preserved(result)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    profiles = fit_language_profiles(empty_df)
    assert (
        with_language(make_documents(spark, [(1, "words")]), profiles).first().lang_pred
        == "und"
    )
    assert with_language(empty_df, profiles).isEmpty()


def test_rejects_too_many_language_labels(spark, training):
    with pytest.raises(ValueError, match="language labels"):
        fit_language_profiles(make_documents(spark, training, SCHEMA), max_languages=2)


def test_held_out_accuracy_meets_threshold(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions.filter("held_out").collect()
            ]
        )
        >= 0.97
    )
