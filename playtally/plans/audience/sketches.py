"""Sketch-based estimates of reach, audience overlap and watch time percentiles."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import iso_date, month_id
from playtally.operators.filters import arrived_between, filter_days
from playtally.operators.joins import get_shuffle_partitions, repartition_for_fanout
from playtally.operators.loads import get_loaded_months
from playtally.sources.scratch import materialize
from playtally.sources.tables import Table

# k = 2^14 gives a standard error of about 0.8%, using at most 16 kB (HyperLogLog) or 256 kB (theta) per sketch.
HLL_LG_CONFIG_K = 14


def build_daily_sketches(detail_df: DataFrame) -> DataFrame:
    """Compute the exact row count, a HyperLogLog visitor sketch and the latest load time per day and device type."""
    grouped = detail_df.filter(all_not_null("day_dt", "visitor_id")).groupBy(
        "day_dt", "device_type_nm"
    )
    visitor_sketch = hll_sketch_agg("visitor_id", HLL_LG_CONFIG_K).alias("visitors")
    return grouped.agg(
        count("*").alias("row_cnt"), visitor_sketch, F.max("load_ts").alias("load_ts")
    )


def refresh_sketches(detail_df: DataFrame, target: Table) -> None:
    """Incrementally refresh a table of daily sketches partitioned by `month_id`.

    Recomputes the latest loaded month and any earlier month with late-arriving rows, and adds newer months.
    """
    month = month_id("day_dt")
    target.recover()
    if latest_month := max(get_loaded_months(target), default=None):
        (watermark,) = target.read().agg(F.max("load_ts")).first()
        late_df = filter_days(
            arrived_between(detail_df, watermark, None), last=latest_month
        ).withColumn("month_id", month)
        affected_months = [int(value) for value in target.partitions_of(late_df)]
        start_date = min(
            [latest_month, *(date(*divmod(value, 100), 1) for value in affected_months)]
        )
        detail_df = filter_days(detail_df, start_date).filter(
            month.isin(affected_months) | (col("day_dt") >= latest_month)
        )
    target.replace(build_daily_sketches(detail_df).withColumn("month_id", month))


def estimate_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate unique visitors per device type for each day, each month and overall (`all`)."""
    day = iso_date("day_dt")
    periods_df = sketches_df.withColumn(
        "period", explode(array(day, substring_index(day, "-", 2), lit("all")))
    )
    return periods_df.groupBy("period", "device_type_nm").agg(
        F.sum("row_cnt").alias("row_cnt"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors_est"),
    )


def build_brand_sketches(detail_df: DataFrame) -> DataFrame:
    """Build a theta sketch of visitors per site brand. Unlike HyperLogLog, theta sketches support intersection."""
    grouped = detail_df.filter(all_not_null("v1_brand_nm", "visitor_id")).groupBy(
        col("v1_brand_nm").alias("brand")
    )
    return grouped.agg(
        theta_sketch_agg("visitor_id", HLL_LG_CONFIG_K).alias("visitors")
    )


def estimate_brand_overlaps(sketches_df: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of brands.

    Uses a blocked self-join: brands are hashed into buckets, and each pair of buckets forms one block. This spreads
    the pairs across all tasks and shuffles each sketch once per bucket instead of once per pair.
    """
    sketches_df = materialize(sketches_df)
    num_buckets = math.isqrt(get_shuffle_partitions(sketches_df.sparkSession)) + 1

    def replicate_to_blocks(side: str, bucket_col: str, fanout_col: str) -> DataFrame:
        renamed_df = sketches_df.toDF(f"brand_{side}", f"audience_{side}")
        bucketed_df = renamed_df.withColumn(
            bucket_col, pmod(F.hash(f"brand_{side}"), lit(num_buckets))
        )
        return repartition_for_fanout(
            bucketed_df.withColumn(fanout_col, explode(lit(list(range(num_buckets))))),
            "row",
            "column",
        )

    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it would broadcast them.
    blocks_df = replicate_to_blocks("a", "row", "column").join(
        replicate_to_blocks("b", "column", "row").hint("merge"), ["row", "column"]
    )
    pairs_df = blocks_df.filter(col("brand_a") < col("brand_b"))
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", HLL_LG_CONFIG_K)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("audience_a", "audience_b")),
        union_size,
    )
    return pairs_df.select(
        "brand_a",
        "brand_b",
        union_size.alias("either_est"),
        intersection_size.alias("both_est"),
    )


def estimate_watch_percentiles(
    detail_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 of seconds watched per month and device type, with rank error up to 1 / `accuracy`."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "duration_sec_qty", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        detail_df.filter(all_not_null("day_dt") & (col("duration_sec_qty") >= 0))
        .groupBy(month_id("day_dt").alias("month_id"), "device_type_nm")
        .agg(
            count("*").alias("row_cnt"),
            F.max("duration_sec_qty").alias("max_sec"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {
                f"p{pct}_sec": col("quantiles")[index]
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
