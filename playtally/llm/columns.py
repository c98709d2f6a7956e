"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, as_column, unique_column_name


def text_or_empty(text: ColumnLike = "text") -> Column:
    return coalesce(as_column(text), lit(""))


def to_valid_utf8(text: ColumnLike = "text") -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def document_key() -> Column:
    """Build a document key that tolerates a null or duplicate `doc_id`. Rows share a key only if id and text match."""
    # Match the type of a key read back from storage. A type mismatch would add a shuffle when joining the two.
    return F.struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def evaluation_fold(num_folds: int) -> Column:
    """Return a document's zero-based evaluation fold. It depends only on `doc_id` and is null if `doc_id` is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once."""
    tmp_col = unique_column_name("record", df)
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in fields})
        .drop(tmp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside array functions Spark would re-evaluate it at every use."""
    return transform(array(value), lambda x: body(x))[0]
