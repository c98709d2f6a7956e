"""Predefined corpus jobs. Each takes `(spark, data_dir)` and processes full tables.

The data directory contains the `documents`, `labels`, `embeddings` and `pages` tables in Parquet format.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from playtally.functions.columns import is_true
from playtally.llm.columns import evaluation_fold, text_or_empty
from playtally.llm.languages import fit_language_profiles, with_language
from playtally.llm.main_text import with_main_text
from playtally.llm.mixing import MixtureLevel, MixtureSpec, sample_mixture, word_count
from playtally.llm.neighbours import nearest_neighbours
from playtally.llm.packing import pack_sequences
from playtally.llm.paragraph_sketches import fingerprint
from playtally.llm.quality import QualityModel, fit_quality_model, with_quality
from playtally.llm.repeated_passages import bytes_outside_spans, with_repeated_spans
from playtally.llm.sharding import stored_size, with_shards
from playtally.llm.simhash import near_duplicate_groups
from playtally.llm.tokens import Vocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Sources in each curated domain. All other sources belong to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.25, "news": 0.25}
# Unlisted languages default to a weight of 1.
LANGUAGE_WEIGHTS = {"en": 3.0}

_QUALITY_FOLDS, _QUALITY_TEST_FOLD = 5, 0
_LANGUAGE_FOLDS, _LANGUAGE_TEST_FOLD = 4, 2
_QUERY_ID_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for sequence packing from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.read(Path(tokenizer_dir, VOCABULARY_FILE))


def default_mixture_spec() -> MixtureSpec:
    """Allocate a corpus-sized token budget by domain, then language, then evenly by source, over at most two epochs."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    domain_level = MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS)
    return MixtureSpec(
        [domain_level, MixtureLevel("lang", LANGUAGE_WEIGHTS), MixtureLevel("source")],
        max_epochs=2,
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model using only the positive labels, excluding the held-out fold."""
    is_training = ~is_true(evaluation_fold(_QUALITY_FOLDS) == _QUALITY_TEST_FOLD)
    return fit_quality_model(
        docs.filter(is_training), labels.filter(is_training & (col("quality") == 1))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's paragraph sketch, which can be stored and subtracted from a later version's sketch."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % _QUERY_ID_STRIDE == 0)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture, returning one row per document for each epoch in which it is sampled."""
    spec = default_mixture_spec()
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumns({"domain": spec.levels[0].name, "n_tokens": word_count()})
    return sample_mixture(docs, spec, col("n_tokens")).select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and return each one's shard, slot, size and checksum."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": stored_size(), "text_crc32": checksum}
    )
    return with_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated passages of 100 bytes or more, and a hash of the remaining bytes."""
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans(col("text"), spans), 256).alias("kept_sha256"),
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and batch the sequences by similar length."""
    return pack_sequences(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    is_held_out = is_true(evaluation_fold(_QUALITY_FOLDS) == _QUALITY_TEST_FOLD)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_true(evaluation_fold(_LANGUAGE_FOLDS) == _LANGUAGE_TEST_FOLD)
    predictions = with_language(docs, fit_language_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
