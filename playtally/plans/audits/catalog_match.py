"""Audits for clickstream-to-catalog match quality and the impact of catalog changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    last,
    lit,
    struct,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import local_date, month_id
from playtally.functions.measures import zero_if_null, sum_or_zero
from playtally.functions.text import normalize_title
from playtally.operators.catalog import (
    rename_video_guid,
    get_videos,
    with_video_metadata,
)
from playtally.operators.duplicates import latest_per_key
from playtally.operators.filters import filter_days
from playtally.operators.near_matches import find_one_edit_pairs
from playtally.plans.ingest.catalog_changes import get_valid_changes
from playtally.sources.scratch import materialize


def compute_match_quality(detail_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Summarize monthly traffic by catalog match status, including the extra streams caused by join fan-out."""
    video_totals_df = (
        rename_video_guid(detail_df)
        .groupBy(month_id("day_dt").alias("month_id"), "video_guid")
        .agg(
            count("*").alias("fact_rows"), sum_or_zero("media_start_cnt").alias("strms")
        )
    )
    match_counts_df = content_df.groupBy(col("src_video_guid").alias("video_guid")).agg(
        count("*").alias("matches")
    )
    status = (
        when(isnull("video_guid"), "no_guid")
        .when(isnull("matches"), "unmatched")
        .when(col("matches") == 1, "single")
        .otherwise("multiple")
    )
    fanout = coalesce("matches", lit(1))
    return (
        video_totals_df.join(match_counts_df, "video_guid", "left")
        .groupBy("month_id", status.alias("match_status"))
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("video_guid").alias("guids"),
            F.sum(col("fact_rows") * fanout).alias("joined_rows"),
            F.sum("strms").alias("strms"),
            F.sum(col("strms") * (fanout - 1)).alias("extra_strms"),
        )
    )


def fuzzy_match_by_title(detail_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Match titles without a known GUID to the catalog by normalized title, falling back to an edit distance of one.

    `candidates` counts all matching videos, and `video_guid` identifies the latest one.
    """
    videos_df = get_videos(content_df)
    # Filter blank titles after aggregating, or predicate pushdown would normalize the title of every scanned row.
    unmatched_df = materialize(
        with_video_metadata(detail_df, videos_df, how="left_anti")
        .groupBy(col("v25_video_title_nm").alias("title"))
        .agg(count("*").alias("row_cnt"))
        .withColumn("text", normalize_title("title"))
    ).filter(all_not_null("text"))
    catalog_titles_df = materialize(
        videos_df.groupBy(normalize_title("title").alias("text")).agg(
            count("*").alias("candidates"),
            F.max(struct("content_id", "video_guid")).alias("newest"),
        )
    ).filter(all_not_null("text"))
    no_exact_match_df = (
        unmatched_df.select("text")
        .distinct()
        .join(catalog_titles_df, "text", "left_anti")
    )
    fuzzy_matches_df = (
        find_one_edit_pairs(no_exact_match_df, catalog_titles_df.select("text"))
        .join(catalog_titles_df.withColumnRenamed("text", "other_text"), "other_text")
        .groupBy("text")
        .agg(F.sum("candidates").alias("candidates"), F.max("newest").alias("newest"))
    )
    matches_df = catalog_titles_df.withColumn("distance", lit(0)).unionByName(
        fuzzy_matches_df.withColumn("distance", lit(1))
    )
    return unmatched_df.join(matches_df, "text", "left").select(
        "title",
        "row_cnt",
        zero_if_null("candidates").alias("candidates"),
        "distance",
        "newest.video_guid",
    )


def count_reclassified_streams(
    detail_df: DataFrame, content_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Count the streams per month that would change category in a rebuild with all catalog changes applied.

    A video's initial state is its catalog entry, and each change is effective from its local date. Deleted and
    unknown videos have a null category. Streams and changes are each reduced to one row per video and day, then
    unioned and forward-filled. This avoids a range join and bounds the rows per video by the number of days.
    """
    state = struct("category").alias("state")
    dated_changes_df = get_valid_changes(changes_df).withColumn(
        "day_dt", local_date("change_ts")
    )
    daily_changes_df = latest_per_key(
        dated_changes_df, ["src_video_guid", "day_dt"], ["change_ts", "change_id"]
    )
    daily_changes_df = daily_changes_df.withColumnsRenamed(
        {"src_video_guid": "video_guid", "primary_category_nm": "category"}
    )
    daily_streams_df = (
        rename_video_guid(filter_days(detail_df))
        .groupBy("video_guid", "day_dt")
        .agg(sum_or_zero("media_start_cnt").alias("strms"))
    )
    timeline_df = daily_streams_df.unionByName(
        get_videos(content_df).select("video_guid", state), allowMissingColumns=True
    ).unionByName(
        daily_changes_df.select("video_guid", "day_dt", state), allowMissingColumns=True
    )
    video_window = Window.partitionBy("video_guid").orderBy(
        asc_nulls_first("day_dt"), isnull("state")
    )
    last_state = last("state", ignorenulls=True)
    category_cols = {
        name: last_state.over(
            video_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )["category"]
        for name, frame_end in (
            ("category_then", Window.currentRow),
            ("category_now", Window.unboundedFollowing),
        )
    }
    return (
        timeline_df.withColumns(category_cols)
        .filter(isnull("state") & ~col("category_then").eqNullSafe(col("category_now")))
        .groupBy(month_id("day_dt").alias("month_id"), *category_cols)
        .agg(
            count_distinct("video_guid").alias("videos"), F.sum("strms").alias("strms")
        )
    )
