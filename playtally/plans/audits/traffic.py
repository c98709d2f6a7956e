"""Audits for traffic excluded from the KPIs and suspected bot traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, when

from playtally.functions.columns import is_true, all_not_null
from playtally.functions.dates import month_id
from playtally.functions.measures import sum_positive, safe_divide
from playtally.functions.viewing import viewing_totals
from playtally.operators.catalog import DETAIL_GUID
from playtally.operators.joins import lookup_join
from playtally.plans.kpi.daily import KpiSettings
from playtally.sources.scratch import materialize


def summarize_exclusions(detail_df: DataFrame, settings: KpiSettings) -> DataFrame:
    """Summarize rows by month and first matching KPI exclusion reason, or `kept` if none applies."""
    reason = when(~is_true(col("day_dt") >= settings.start), "day")
    for name, passes_filter in settings.exclusions.tests().items():
        reason = reason.when(~passes_filter, name)
    grouped = detail_df.groupBy(
        month_id("day_dt").alias("month_id"), reason.otherwise("kept").alias("reason")
    )
    month_total = F.sum("row_cnt").over(Window.partitionBy("month_id"))
    summary_df = grouped.agg(count("*").alias("row_cnt"), *viewing_totals())
    return summary_df.withColumn("row_share", col("row_cnt") / month_total)


def find_suspect_visitor_days(
    detail_df: DataFrame, max_starts: int = 100, max_seconds: int = 86_400
) -> DataFrame:
    """Find visitor-days whose stream starts or watch time exceed the thresholds for plausible human activity."""
    visits_df = detail_df.filter(all_not_null("visitor_id", "day_dt"))
    exceeds_starts = col("strms") > max_starts
    exceeds_seconds = col("seconds") > max_seconds
    agg_exprs = sum_positive("media_start_cnt").alias("strms"), sum_positive(
        "duration_sec_qty"
    ).alias("seconds")
    outliers_df = materialize(
        visits_df.groupBy("visitor_id", "day_dt")
        .agg(*agg_exprs)
        .filter(exceeds_starts | exceeds_seconds)
    )
    # Count distinct videos only for the few outliers to keep all other GUIDs out of the shuffle.
    grouped = lookup_join(visits_df, outliers_df, ["visitor_id", "day_dt"]).groupBy(
        *outliers_df.columns
    )
    suspects_df = grouped.agg(count_distinct(DETAIL_GUID).alias("videos"))
    # Safe to broadcast: the totals have one row per calendar day.
    daily_totals_df = visits_df.groupBy("day_dt").agg(
        sum_positive("media_start_cnt").alias("day_strms")
    )
    return suspects_df.join(broadcast(daily_totals_df), "day_dt").select(
        *suspects_df.columns,
        when(exceeds_starts & exceeds_seconds, "both")
        .when(exceeds_starts, "starts")
        .otherwise("time")
        .alias("reason"),
        safe_divide("strms", "day_strms").alias("day_share"),
        count("*").over(Window.partitionBy("visitor_id")).alias("suspect_days"),
    )
