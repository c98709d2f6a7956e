"""Daily stream forecasts per device type, used for pacing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    weekday,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import explode_date_range
from playtally.functions.measures import zero_if_null, sum_positive, safe_divide
from playtally.operators.filters import filter_days

# Weekly seasonality changes slowly and is estimated over months; the level is estimated over weeks.
_SEASONALITY_HALF_LIFE_DAYS = 120
_LEVEL_HALF_LIFE_DAYS = 14


def forecast_streams(
    detail: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily streams per device type for `horizon_days` days starting at the cutoff.

    Uses exponential smoothing with multiplicative weekly seasonality: each weekday's baseline is scaled by the
    recent ratio of actual to baseline streams. All days before the cutoff contribute, with exponentially
    decaying weights.
    """
    end_date = cutoff + timedelta(days=horizon_days - 1)
    streams_by_day = map_from_entries(collect_list(struct("day_dt", "strms")))
    daily_streams = (
        filter_days(detail, last=end_date)
        .filter(all_not_null("device_type_nm"))
        .groupBy("device_type_nm", "day_dt")
        .agg(sum_positive("media_start_cnt").alias("strms"))
        .groupBy("device_type_nm")
        .agg(F.min("day_dt").alias("first_dt"), streams_by_day.alias("daily"))
        .filter(col("first_dt") < cutoff)
        .withColumn("day_dt", explode_date_range("first_dt", lit(end_date)))
        .select(
            "device_type_nm",
            "day_dt",
            zero_if_null(try_element_at("daily", "day_dt")).alias("actual_strms"),
        )
    )
    age_days = datediff(lit(cutoff), "day_dt")

    def ewma(column: str, half_life_days: int, window: WindowSpec) -> Column:
        weight = when(age_days > 0, F.pow(0.5, age_days / half_life_days))
        return safe_divide(
            F.sum(weight * col(column)).over(window), F.sum(weight).over(window)
        )

    # Ordered window frames keep the summation order deterministic.
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_device = (
        Window.partitionBy("device_type_nm").orderBy("day_dt").rowsBetween(*full_frame)
    )
    by_weekday = (
        Window.partitionBy("device_type_nm", weekday("day_dt"))
        .orderBy("day_dt")
        .rowsBetween(*full_frame)
    )
    baseline = coalesce(
        *[
            ewma("actual_strms", _SEASONALITY_HALF_LIFE_DAYS, w)
            for w in (by_weekday, by_device)
        ]
    )
    level = safe_divide(
        *[
            ewma(column, _LEVEL_HALF_LIFE_DAYS, by_device)
            for column in ("actual_strms", "usual")
        ]
    )
    fitted = daily_streams.withColumn("usual", baseline).withColumn(
        "forecast_strms", col("usual") * zero_if_null(level)
    )
    return filter_days(fitted, cutoff).drop("usual")
