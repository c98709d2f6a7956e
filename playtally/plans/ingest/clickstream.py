"""Clickstream validation, and visitor panel sampling for low-cost test runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from playtally.functions.dates import utc_date
from playtally.functions.measures import sum_or_zero
from playtally.operators.duplicates import count_duplicates, repeat_rows
from playtally.session import use_small_splits
from playtally.sources.schemas import enforce_schema
from playtally.sources.scratch import discard, stash_partitioned
from playtally.sources.tables import Table

CLEAN = "clean"
SECONDS_PER_DAY = 86_400

_MEASURES = (
    "media_start_cnt",
    "hb_video_init_cnt",
    "duration_sec_qty",
    "ad_duration_sec_qty",
)


def row_rejection_reason() -> Column:
    """Return the first validation failure for a clickstream row, or null if it is valid. Null measures are allowed."""
    return (
        when(isnull("day_dt"), "no_day")
        .when(col("day_dt") > utc_date("load_ts"), "future_day")
        .when(least(*_MEASURES) < 0, "negative")
        .when(col("duration_sec_qty") > SECONDS_PER_DAY, "too_long")
    )


class ValidatedClickstream:
    """A deduplicated clean table and a quarantine table of invalid and duplicate rows, both partitioned by day."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.clean = Table(spark, f"{base_path}/clean", "day_dt", rebalance=False)
        self.quarantine = Table(
            spark, f"{base_path}/quarantine", "day_dt", rebalance=False
        )

    def validate(self, detail_df: DataFrame) -> None:
        """Validate complete days of the feed and overwrite the corresponding partitions.

        Fails before writing if a declared column is missing or has the wrong type.
        """
        input_df = enforce_schema(detail_df, "video_detail")
        is_valid = isnull("fault")
        rejected_count = col("count") - is_valid.cast("int")
        is_first_run = not (self.clean.exists() or self.quarantine.exists())
        counted_df = count_duplicates(input_df, ["day_dt"]).withColumn(
            "fault", row_rejection_reason()
        )
        # A valid row with duplicates must be routed to both tables.
        rejection_flags = (
            when(~is_valid, lit([True]))
            .when(rejected_count > 0, lit([False, True]))
            .otherwise(lit([False]))
        )
        staged_df = stash_partitioned(
            counted_df.withColumn("is_rejected", explode(rejection_flags)),
            "is_rejected",
        )
        valid_df = staged_df.filter(is_valid & ~col("is_rejected"))
        rejected_df = staged_df.filter("is_rejected")
        with use_small_splits(input_df.sparkSession):
            self.clean.overwrite(valid_df.select(*input_df.columns))
        reason = coalesce("fault", lit("duplicate")).alias("verdict")
        self.quarantine.overwrite(
            repeat_rows(rejected_df, rejected_count, ["day_dt"]).select(
                *input_df.columns, reason
            )
        )
        if not is_first_run:
            # A day written to only one table may still have stale rows from an earlier run in the other.
            clean_days = set(self.clean.partitions_of(valid_df))
            rejected_days = set(self.quarantine.partitions_of(rejected_df))
            self.clean.empty(rejected_days - clean_days)
            self.quarantine.empty(clean_days - rejected_days)
        discard(staged_df)

    def report(self) -> DataFrame:
        """Return stored row and stream counts per load date and validation result."""
        combined_df = (
            self.clean.read()
            .withColumn("verdict", lit(CLEAN))
            .unionByName(self.quarantine.read())
        )
        return combined_df.groupBy(utc_date("load_ts").alias("load_dt"), "verdict").agg(
            *row_totals()
        )


def row_totals() -> list[Column]:
    return [count("*").alias("row_cnt"), sum_or_zero("media_start_cnt").alias("strms")]


def sample_visitor_panel(
    detail_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a deterministic, hash-based sample of visitors.

    Selection depends only on the visitor ID and the seed, so every load picks the same visitors
    and a larger sample is a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "visitor_id"), 11) / 2**53
    )
    return detail_df.filter(isnotnull("visitor_id") & (normalized_hash < fraction))


def write_panel(
    detail_df: DataFrame, target: Table, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write the visitor panel with the feed's full schema, so any job can use it as a drop-in replacement."""
    target.overwrite(sample_visitor_panel(detail_df, fraction, seed))
