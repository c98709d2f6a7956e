"""Video metrics: qualified views, heavy hitters and clip lineage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, inline, lit

from playtally.functions.columns import all_not_null
from playtally.functions.dates import month_id
from playtally.functions.measures import zero_if_null
from playtally.functions.viewing import is_live, qualified_view
from playtally.operators.catalog import (
    DETAIL_GUID,
    rename_video_guid,
    get_videos,
    with_video_metadata,
)
from playtally.operators.filters import filter_days
from playtally.operators.graphs import find_roots
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import materialize


def get_started_views(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Return dated rows that start a catalogued video, enriched with video metadata, `is_live` and `qualified`."""
    starts = filter_days(detail).filter(col("media_start_cnt") > 0)
    views = with_video_metadata(
        starts,
        get_videos(content),
        "series",
        "category",
        "daypart",
        "length_in_seconds",
    )
    is_qualified = qualified_view("is_live", "duration_sec_qty", "length_in_seconds")
    return views.withColumn("is_live", is_live("category")).withColumn(
        "qualified", is_qualified
    )


def compute_qualified_view_rates(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Compute the share of views long enough to qualify, per month and series, split by live and on demand."""
    return (
        get_started_views(detail, content)
        .groupBy(month_id("day_dt").alias("month_id"), "series", "is_live")
        .agg(count("*").alias("views"), count_if("qualified").alias("qualified"))
        .withColumn("qualified_rate", col("qualified") / col("views"))
    )


def find_heavy_hitter_videos(detail: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every video with at least `min_share` of a month's rows, and none with less than half that share.

    A frequent-items sketch with m counters has an error below 3.5 / m of the rows, regardless of row order. It is sized
    for an error below `min_share` / 8, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(28 / min_share)
    sketch = call_function(
        "approx_top_k", col(DETAIL_GUID), lit(top_k), lit(num_counters)
    )
    return (
        detail.filter(all_not_null("day_dt", DETAIL_GUID))
        .groupBy(month_id("day_dt").alias("month_id"))
        .agg(count("*").alias("month_rows"), sketch.alias("top"))
        .select("month_id", "month_rows", inline("top").alias("video_guid", "rows_est"))
        .filter(col("rows_est") >= threshold * col("month_rows"))
        .select("month_id", "video_guid", "month_rows", "rows_est")
    )


def roll_up_video_lineage(content: DataFrame, detail: DataFrame) -> DataFrame:
    """Resolve each video to its root video, at any depth, and add the total streams of that lineage tree.

    A video whose parent chain contains a cycle has no root or lineage total.
    """
    lineage = find_roots(
        get_videos(content)
        .select("video_guid", "parent_video_guid")
        .toDF("node", "parent")
    )
    streams = (
        rename_video_guid(detail)
        .groupBy("video_guid")
        .agg(F.sum("media_start_cnt").alias("strms"))
    )
    lineage_streams = materialize(
        lineage.toDF("video_guid", "root_guid", "depth")
        .join(streams, "video_guid", "left")
        .withColumn("strms", zero_if_null("strms"))
    )
    root_totals = lineage_streams.groupBy("root_guid").agg(
        F.sum("strms").alias("family_strms")
    )
    return lookup_join(lineage_streams, root_totals, ["root_guid"], "left").select(
        *lineage_streams.columns, "family_strms"
    )
