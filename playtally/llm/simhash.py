"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from playtally.functions.columns import ColumnLike, unique_column_name
from playtally.llm.bk_trees import BITS, find_hamming_edges
from playtally.llm.columns import document_key, text_or_empty
from playtally.operators.graphs import connected_components
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import discard, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def simhash(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a signed 64-bit integer, with each bit set if over half the shingle hashes set it.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Shingles are hashed with XXH64 and weighted by
    frequency. A text with too few words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    `doc_id` in the connected component. Null and empty texts share fingerprint 0 and are matched like any other.
    Duplicate rows get the same result. Null ids sort last, so `component_id` is null only if all ids in the component
    are null. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    labelled = _label_components(docs, shingle_words, max_distance)
    return labelled.select(
        "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest `doc_id`, breaking ties by text hash. Exact duplicates collapse to one row, as do
    all null and empty texts. Other columns may have any name, and empty input gives empty output.
    """
    key_col = unique_column_name("key", docs)
    labelled = _label_components(docs, shingle_words, max_distance)
    canonical = (
        labelled.filter(col("key") == col("first.key"))
        .select(col("key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical, key_col, "left_semi")
        .drop(key_col)
    )


def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the canonical document of its component in `first`."""
    hashed = materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that later steps see each text once, however often it occurs.
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    edges = find_hamming_edges(distinct, max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_groups = materialize(
        distinct.join(components, "fingerprint", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical = duplicate_groups.groupBy("component").agg(F.min("first").alias("first"))
    labels = materialize(
        lookup_join(duplicate_groups.drop("first"), canonical, ["component"]).drop(
            "component"
        )
    )
    discard(distinct, edges, duplicate_groups)
    return lookup_join(hashed, labels, ["fingerprint"], "left").withColumn(
        "first", coalesce("first", sort_key)
    )
