"""Reconciliation of the clickstream against other sources of the same viewing data.

The two sources are unioned and aggregated, which acts as a full outer join with a single shuffle of partial sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from playtally.functions.columns import all_not_null
from playtally.functions.dates import month_id
from playtally.functions.measures import zero_if_null, sum_positive, sum_or_zero
from playtally.operators.catalog import rename_video_guid
from playtally.operators.duplicates import deduplicate_events
from playtally.operators.filters import filter_event_days
from playtally.operators.joins import lookup_join
from playtally.plans.ingest.statements import ACCEPTED, validate_lines
from playtally.sources.scratch import materialize


def _sum_by_source(keys: Sequence[str], **sources: tuple[DataFrame, str]) -> DataFrame:
    """Sum each source's positive values per fully non-null key. The sum is null if the source has no row for the key."""
    left_df, right_df = (
        df.filter(all_not_null(*keys)).select(
            *keys, greatest(measure_col, lit(0)).alias(name)
        )
        for name, (df, measure_col) in sources.items()
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sources]
    )


def reconcile_feeds(
    detail_df: DataFrame, events_df: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count the viewings per day that match, differ or appear in only one of the two feeds.

    A viewing is keyed by day, visitor and video. Only visitors present in the event feed can be compared.
    """
    keys = ("day_dt", "visitor_id", "video_guid")
    event_visitors_df = events_df.select("visitor_id").distinct()
    viewings_df = _sum_by_source(
        keys,
        detail_seconds=(rename_video_guid(detail_df), "duration_sec_qty"),
        event_seconds=(
            deduplicate_events(filter_event_days(events_df), *keys, "watched_sec"),
            "watched_sec",
        ),
    )
    viewings_df = lookup_join(
        viewings_df, event_visitors_df, ["visitor_id"], "left_semi"
    )
    outcome = (
        when(isnull("event_seconds"), "detail_only")
        .when(isnull("detail_seconds"), "events_only")
        .when(
            F.abs(col("detail_seconds") - col("event_seconds")) <= tolerance_seconds,
            "agree",
        )
        .otherwise("differ")
    )
    return viewings_df.groupBy("day_dt", outcome.alias("outcome")).agg(
        count("*").alias("viewings"),
        *[sum_or_zero(name).alias(name) for name in ("detail_seconds", "event_seconds")]
    )


def reconcile_statements(lines_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Compare partner-reported streams with internal counts by day and video, summarized per partner and month."""
    internal_df = rename_video_guid(detail_df).withColumnRenamed(
        "v32_video_partner_cd", "partner_cd"
    )
    # Materialize the partner list so its small size is known and the join can avoid shuffling the clickstream.
    partners_df = materialize(lines_df.select("partner_cd").distinct())
    items_df = _sum_by_source(
        ("partner_cd", "day_dt", "video_guid"),
        claimed=(validate_lines(lines_df).filter(col("status") == ACCEPTED), "strms"),
        own=(
            lookup_join(internal_df, partners_df, ["partner_cd"], "left_semi"),
            "media_start_cnt",
        ),
    )
    difference = zero_if_null("claimed") - zero_if_null("own")
    return items_df.groupBy("partner_cd", month_id("day_dt").alias("month_id")).agg(
        count("*").alias("item_cnt"),
        count_if(difference != 0).alias("disputed"),
        sum_or_zero("claimed").alias("claimed_strms"),
        sum_or_zero("own").alias("own_strms"),
        sum_positive(difference).alias("over_strms"),
        sum_positive(-difference).alias("under_strms"),
    )
