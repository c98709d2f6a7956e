"""Exact similarity join for strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    levenshtein,
    lit,
    sequence,
    sqrt,
    xxhash64,
)

from playtally.sources.scratch import materialize


def find_one_edit_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return all (`text`, `other_text`) pairs that differ by one insertion, deletion or substitution.

    Both inputs must have distinct values in a `text` column. Strings one edit apart share the prefix and suffix
    left after masking one position of the longer string. Each string therefore gets a blocking key per mask, and
    the keys are equi-joined, so strings that share only a prefix or only a suffix are never compared.

    To generate fewer keys, whole segments are masked first, and only matching segments are expanded into single
    positions. A string of n characters thus needs about sqrt(n) keys.
    """
    left = materialize(_mask_segments(left_df))
    right = _mask_segments(right_df)
    right = materialize(right.join(left.select("key").distinct(), "key", "left_semi"))
    left = left.join(right.select("key").distinct(), "key", "left_semi")
    candidates = _mask_positions(left).join(
        _mask_positions(right).withColumnRenamed("text", "other_text"), "key"
    )
    # The keys are hashes and can collide, so verify the edit distance.
    return (
        candidates.select("text", "other_text")
        .distinct()
        .filter(levenshtein("text", "other_text", 1) == 1)
    )


def _blocking_key(start: Column, end: Column) -> Column:
    """Hash the prefix and suffix around [start, end), indexed in the pair's longer string of length `span`."""
    return xxhash64(
        "span", start, F.left("text", start), F.right("text", col("span") - end)
    )


def _mask_segments(df: DataFrame) -> DataFrame:
    length = F.length("text")
    span = col("span")
    start = col("start")
    width = ceil(sqrt(span)).cast("int")
    return (
        df.withColumn("span", explode(array(length, length + 1)))
        .filter(span > 0)
        .withColumn("start", explode(sequence(lit(0), span - 1, width)))
        .withColumn("end", least(start + width, span))
        .withColumn("key", _blocking_key(start, col("end")))
    )


def _mask_positions(segments: DataFrame) -> DataFrame:
    positions = segments.withColumn(
        "position", explode(sequence("start", col("end") - 1))
    )
    return positions.select(
        "text", _blocking_key(col("position"), col("position") + 1).alias("key")
    )
