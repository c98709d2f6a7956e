"""Episode metrics: viewing after the air date, viewing decay, and audience carryover to the next episode."""

import math
import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    log1p,
    posexplode,
    struct,
    when,
)

from playtally.functions.columns import floor_to_multiple, all_not_null
from playtally.functions.measures import (
    zero_if_null,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from playtally.functions.viewing import FIRST_RUN_DAYS
from playtally.operators.catalog import (
    rename_video_guid,
    get_full_episodes,
    with_video_metadata,
)
from playtally.operators.filters import filter_days
from playtally.operators.ordered import with_lag_and_lead
from playtally.sources.scratch import materialize

_EPISODE_KEYS = ("series", "season_nbr", "episode_nbr")


def _sum_daily_video_streams(detail: DataFrame) -> DataFrame:
    return (
        rename_video_guid(filter_days(detail))
        .groupBy("video_guid", "day_dt")
        .agg(F.sum("media_start_cnt").alias("strms"))
    )


def compute_air_date_windows(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Sum each aired episode's streams before its local air date, on that date, within 3, 7 and 35 days, and in total."""
    age_days = datediff("day_dt", "air_dt")
    window_sums = [
        sum_where(age_days.between(0, days), "strms").alias(f"strms_{days}")
        for days in (0, 3, 7, FIRST_RUN_DAYS)
    ]
    return (
        get_full_episodes(content)
        .filter(all_not_null("air_dt"))
        .join(_sum_daily_video_streams(detail), "video_guid", "left")
        .groupBy("video_guid", "air_dt")
        .agg(
            sum_where(age_days < 0, "strms").alias("strms_early"),
            *window_sums,
            sum_or_zero("strms").alias("strms_all"),
        )
    )


def fit_decay_curves(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + streams) on ln(1 + age in days) per series over the first-run window.

    A steeper slope means faster decay. Ages with no viewing are treated as points with y = 0. They contribute
    nothing to the sums below, so no rows need to be generated for them.
    """
    log_ages = [math.log1p(age) for age in range(FIRST_RUN_DAYS + 1)]
    num_points = len(log_ages)
    mean_x = statistics.fmean(log_ages)
    sum_squares_x = num_points * statistics.pvariance(log_ages)

    x, y = log1p("age"), log1p("strms")
    regression_stats = (
        _sum_daily_video_streams(detail.filter(col("media_start_cnt") > 0))
        .join(get_full_episodes(content).filter(all_not_null("series")), "video_guid")
        .withColumn("age", datediff("day_dt", "air_dt"))
        .filter(col("age").between(0, FIRST_RUN_DAYS))
        .groupBy("series", "age")
        .agg(F.sum("strms").alias("strms"))
        .groupBy("series")
        .agg(
            F.sum("strms").alias("strms"),
            (F.sum(y) / num_points).alias("mean_y"),
            F.sum((x - mean_x) * y).alias("spread_xy"),
            (F.sum(y * y) - F.sum(y) ** 2 / num_points).alias("spread_y"),
            ((count("*") < num_points) | (F.min("strms") < F.max("strms"))).alias(
                "varies"
            ),
        )
    )
    slope = when(col("varies"), col("spread_xy") / sum_squares_x).otherwise(0.0)
    return regression_stats.select(
        "series",
        "strms",
        (col("mean_y") - slope * mean_x).alias("intercept"),
        slope.alias("slope"),
        when(col("varies"), safe_divide(slope * col("spread_xy"), "spread_y")).alias(
            "r2"
        ),
    )


def compute_carryover(
    detail: DataFrame, content: DataFrame, within_days: int = FIRST_RUN_DAYS
) -> DataFrame:
    """Compute the share of each episode's visitors who start the next episode within `within_days` of starting this one."""
    numbered_episodes = get_full_episodes(content).filter(all_not_null(*_EPISODE_KEYS))
    bucket = struct(
        "season_nbr", floor_to_multiple(col("episode_nbr").cast("bigint"), 1024)
    )
    episodes = materialize(
        with_lag_and_lead(
            numbered_episodes.select(*_EPISODE_KEYS).distinct(),
            ["series"],
            _EPISODE_KEYS[1:],
            bucket,
            _EPISODE_KEYS,
        )
    )

    # Attribute each view to its own episode and, as carryover, to the previous episode to avoid a self-join.
    roles = array(struct(*_EPISODE_KEYS), "previous").alias("roles")
    video_roles = materialize(
        numbered_episodes.join(episodes, list(_EPISODE_KEYS)).select(
            "video_guid", roles
        )
    )
    is_current_episode = col("role") == 0
    day = col("day_dt")
    first_view_dates = (
        with_video_metadata(
            detail.filter(all_not_null("visitor_id", "day_dt")), video_roles, "roles"
        )
        .select("visitor_id", "day_dt", posexplode("roles").alias("role", "episode"))
        .filter(all_not_null("episode"))
        .groupBy(
            *[col("episode")[name].alias(name) for name in _EPISODE_KEYS], "visitor_id"
        )
        .agg(
            F.min(when(is_current_episode, day)).alias("began"),
            F.min(when(~is_current_episode, day)).alias("went_on"),
        )
    )
    visitor_counts = first_view_dates.groupBy(*_EPISODE_KEYS).agg(
        count("began").alias("visitors"),
        count_if(datediff("went_on", "began").between(0, within_days)).alias("carried"),
    )
    return (
        episodes.filter(all_not_null("next"))
        .join(visitor_counts, list(_EPISODE_KEYS), "left")
        .select(
            *_EPISODE_KEYS,
            col("next.season_nbr").alias("next_season_nbr"),
            col("next.episode_nbr").alias("next_episode_nbr"),
            zero_if_null("visitors").alias("visitors"),
            zero_if_null("carried").alias("carried"),
            safe_divide("carried", "visitors").alias("carry_rate"),
        )
    )
