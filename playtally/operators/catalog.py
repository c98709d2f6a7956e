"""The video catalog as a lookup with one entry per GUID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from playtally.functions.columns import all_not_null
from playtally.functions.dates import local_date
from playtally.functions.viewing import FULL_EPISODES
from playtally.operators.joins import hash_lookup_join

DETAIL_GUID = "v31_mpx_reference_guid"

_REPORT_COLUMN_NAMES = {
    "src_video_guid": "video_guid",
    "video_series_nm": "series",
    "video_title": "title",
    "primary_category_nm": "category",
    "category_level1_nm": "daypart",
}


def latest_catalog_entries(content: DataFrame) -> DataFrame:
    """Each GUID's entry: its catalog row with the greatest `content_id`.

    Columns are picked one by one, so that those a job does not use are never read.
    """
    others = [column for column in content.columns if column != "src_video_guid"]
    newest = [max_by(column, "content_id").alias(column) for column in others]
    return (
        content.filter(all_not_null("src_video_guid"))
        .groupBy("src_video_guid")
        .agg(*newest)
    )


def get_videos(content: DataFrame) -> DataFrame:
    """The entries under the names that reports use, with `air_dt`, the local date of the first airing."""
    entries = latest_catalog_entries(content).withColumnsRenamed(_REPORT_COLUMN_NAMES)
    return entries.withColumn("air_dt", local_date("video_air_dt_ut"))


def get_full_episodes(content: DataFrame) -> DataFrame:
    return get_videos(content).filter(col("category") == FULL_EPISODES)


def rename_video_guid(rows: DataFrame) -> DataFrame:
    """Clickstream rows with their GUID under the name that events and `videos` use."""
    return rows.withColumnRenamed(DETAIL_GUID, "video_guid")


def with_video_metadata(
    rows: DataFrame, entries: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Attach columns of the video's entry to clickstream rows or events, however popular the video."""
    return hash_lookup_join(
        rename_video_guid(rows),
        entries.select("video_guid", *columns),
        ["video_guid"],
        how,
    )


def with_series(rows: DataFrame, content: DataFrame) -> DataFrame:
    """The rows whose video belongs to a series, with its name as `series`."""
    return with_video_metadata(
        rows, get_videos(content).filter(all_not_null("series")), "series"
    )


def series_audiences(detail: DataFrame, content: DataFrame) -> DataFrame:
    """One row per `series` and `visitor_id` that watched it."""
    return (
        with_series(detail.filter(all_not_null("visitor_id")), content)
        .select("series", "visitor_id")
        .distinct()
    )
