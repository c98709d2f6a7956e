"""Month-over-month drift in the clickstream's categorical columns, to detect values the rules do not cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    least,
    struct,
    when,
)

from playtally.functions.dates import month_id, month_id_sub
from playtally.functions.measures import sum_or_zero, sum_where
from playtally.operators.filters import filter_days


def compute_drift_profile(detail_df: DataFrame) -> DataFrame:
    """Compute the null rate, cardinality, new values and distribution drift per month and string column.

    `drift` is the total variation distance from the previous month: half the sum of absolute differences in value
    shares. This equals 1 - sum(min(share, prior share)), where values missing from either month contribute nothing,
    so no outer join is needed.
    """
    dated_df = filter_days(detail_df).withColumn("month_id", month_id("day_dt"))
    string_cols = [name for name, dtype in detail_df.dtypes if dtype == "string"]
    value_counts_df = (
        dated_df.unpivot("month_id", string_cols, "column_nm", "value")
        .groupBy("column_nm", "value", "month_id")
        .count()
    )
    totals_df = dated_df.groupBy("month_id").agg(count("*").alias("month_rows"))
    prior_totals_df = totals_df.select(
        month_id_sub("month_id", -1).alias("month_id"),
        col("month_rows").alias("prior_rows"),
    )
    # Safe to broadcast: the totals have one row per calendar month.
    joined_df = value_counts_df.join(
        broadcast(totals_df.join(prior_totals_df, "month_id", "left")), "month_id"
    )

    value_window = Window.partitionBy("column_nm", "value").orderBy("month_id")
    last_seen = lag("month_id").over(value_window)
    prior_count = when(
        last_seen == month_id_sub("month_id", 1), lag("count").over(value_window)
    ).otherwise(0)
    # Use a common denominator so the numerators are integers and sum exactly in any order.
    current_total, prior_total = (
        col(name).cast("decimal(18, 0)") for name in ("month_rows", "prior_rows")
    )
    comparison_df = joined_df.withColumns(
        {
            "is_new": last_seen.isNull() & isnotnull("value"),
            "overlap": least(col("count") * prior_total, prior_count * current_total),
        }
    )
    most_frequent_new = F.min(when(col("is_new"), struct(-col("count"), "value")))
    return (
        comparison_df.groupBy("month_id", "column_nm", "month_rows", "prior_rows")
        .agg(
            (sum_where(isnull("value"), "count") / col("month_rows")).alias(
                "null_share"
            ),
            count("value").alias("value_cnt"),
            count_if("is_new").alias("new_values"),
            sum_where(col("is_new"), "count").alias("new_rows"),
            most_frequent_new["value"].alias("top_new_value"),
            (
                (current_total * prior_total - sum_or_zero("overlap")).cast("double")
                / (current_total * prior_total).cast("double")
            ).alias("drift"),
        )
        .drop("month_rows", "prior_rows")
    )
