"""Prepare training batches from raw documents: filter, deduplicate documents and passages, mix sources, and pack.

Every stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input columns. Each stage's output is
materialized as Parquet, so losing an executor only recomputes part of one stage. Every stage processes the full
text, accepts extra columns with any names, and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.mixing import sample_mixture
from playtally.llm.packing import pack_sequences
from playtally.llm.quality import drop_low_quality
from playtally.llm.queries import (
    read_table,
    default_mixture_spec,
    load_default_vocabulary,
    train_quality_model,
)
from playtally.llm.repeated_passages import remove_repeated_passages
from playtally.llm.simhash import drop_near_duplicates
from playtally.session import build_session
from playtally.sources.scratch import discard, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text or are rejected by a classifier trained on the `labels` table.

    Only the text is scored, so nulls in other columns are ignored and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null ids sort last, duplicate rows are kept once, and null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages after their first occurrence, and drop documents with no other content.

    Null ids sort last, duplicate rows are trimmed identically, and null and empty texts pass through unchanged.
    """
    return remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the default mixture weights.

    Null languages and sources form their own groups, null and empty texts use none of the budget,
    and duplicate rows are sampled together.
    """
    return sample_mixture(docs, default_mixture_spec(), epoch_column=None)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences, batched by similar length.

    Duplicate rows and null ids get no special handling, and a null or empty text yields only the end token.
    """
    return pack_sequences(docs, load_default_vocabulary())


STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequences, backed by scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare training batches from a table of documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
