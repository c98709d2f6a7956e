"""Skew-resistant window operations that avoid sorting all rows of a key in one task.

The caller splits the sort order into blocks, such as hours. Rows are processed within their block, and only a
constant number of rows per block are combined with the key's other blocks. The block expression must be
monotonically non-decreasing in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from playtally.functions.columns import floor_to_multiple, is_true
from playtally.functions.measures import zero_if_null
from playtally.operators.joins import null_safe_join
from playtally.sources.scratch import materialize


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous` and `next` structs with the `value_cols` of the key's adjacent rows, or null if there is none.

    `order_by` must be unique within each key.
    """
    values = struct(*value_cols)
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    local_df = df.withColumns(
        {
            "previous": lag(values).over(block_window),
            "next": lead(values).over(block_window),
        }
    )
    is_interior = isnotnull("previous") & isnotnull("next")
    # Block boundary rows share one window partition; interior rows are already resolved and stay in their block.
    partitioned_df = local_df.withColumn("_lane", when(is_interior, block))
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return partitioned_df.select(
        *df.columns,
        coalesce("previous", lag(values).over(boundary_window)).alias("previous"),
        coalesce("next", lead(values).over(boundary_window)).alias("next"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Add `running`, the key's cumulative sum through the current row, and `overall`, the key's total.

    `order_by` must be unique within each key. Null keys are grouped like any other value.
    """
    blocked_df = df.withColumn("_block", block)
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *keys,
            "_block",
            zero_if_null(F.sum("_subtotal").over(preceding_window)).alias("_offset"),
            F.sum("_subtotal").over(key_window).alias("overall"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(value_col).over(block_window)
    joined_df = null_safe_join(blocked_df, offsets, [*keys, "_block"])
    return joined_df.select(*df.columns, running_total.alias("running"), "overall")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: int = 4096
) -> DataFrame:
    """Rank the distinct integer values within each key, for exact medians and quantiles.

    Returns one row per key and value with three row counts: `ties` (equal value), `below` (smaller value) and
    `overall` (all rows of the key).
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("ties")))
    ranked_df = with_running_total(
        counts, keys, [value_col], floor_to_multiple(value_col, block_width), "ties"
    )
    return ranked_df.select(
        *keys,
        value_col,
        "ties",
        (col("running") - col("ties")).alias("below"),
        "overall",
    )


def split_ranges(ranges: DataFrame, block_width: int) -> DataFrame:
    """Split non-empty integer ranges [`start`, `end`) at multiples of `block_width`; `block` is the block's start."""
    first = floor_to_multiple("start", block_width)
    last = floor_to_multiple(col("end") - 1, block_width)
    segments = ranges.withColumn(
        "block", explode(sequence(first, last, lit(block_width)))
    )
    block_end = try_add("block", lit(block_width))
    return segments.withColumns(
        {"start": greatest("start", "block"), "end": least("end", block_end)}
    )


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges [`start`, `end`), computing `aggregations` per merged range.

    All rows of a key are sorted in one task.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_after_gap = when(~is_true(col("start") <= previous_max_end), col("start"))
    merged_start = F.max("_opening").over(window)
    return (
        ranges.withColumn("_opening", start_after_gap)
        .withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *aggregations)
    )


def merge_ranges_by_block(
    ranges: DataFrame, keys: Sequence[str], block_width: int
) -> DataFrame:
    """Merge each key's ranges [`start`, `end`) into disjoint ranges, block by block to handle skewed keys."""
    segments = (
        split_ranges(ranges, block_width)
        .groupBy(*keys, "block", "start")
        .agg(F.max("end").alias("end"))
    )
    local_df = merge_ranges(segments, [*keys, "block"])
    is_interior = (col("start") > col("block")) & (
        col("end") - col("block") < block_width
    )
    return merge_ranges(
        local_df.withColumn("_lane", when(is_interior, col("block"))), [*keys, "_lane"]
    ).drop("_lane")
