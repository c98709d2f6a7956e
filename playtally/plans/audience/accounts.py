"""Signed-in account analytics: subscription periods, conversion attribution and household clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.functions.dates import month_id
from playtally.functions.measures import sum_positive, sum_or_zero
from playtally.functions.viewing import normalize_account_id
from playtally.operators.catalog import with_series
from playtally.operators.graphs import connected_components
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import materialize

_STATUS_COLUMN = "v15_user_status_cd"


def _with_account(detail: DataFrame) -> DataFrame:
    return detail.withColumn("account", normalize_account_id("v69_registration_id_nbr"))


def _filter_signed_in(detail: DataFrame) -> DataFrame:
    return _with_account(detail).filter(all_not_null("account", "day_dt"))


def compute_subscription_periods(detail: DataFrame) -> DataFrame:
    """Derive each account's alternating subscriber and non-subscriber periods from its status on viewing days."""
    daily_status = (
        _filter_signed_in(detail)
        .filter(col(_STATUS_COLUMN) != "")
        .groupBy("account", "day_dt")
        .agg(
            bool_or(col(_STATUS_COLUMN) == "subscriber").alias("is_subscriber"),
            sum_positive("duration_sec_qty").alias("seconds"),
        )
    )
    account_window = Window.partitionBy("account").orderBy("day_dt")
    return (
        daily_status.withColumn(
            "switches",
            col("is_subscriber") != lag("is_subscriber").over(account_window),
        )
        .withColumn("spell", count_if("switches").over(account_window))
        .groupBy("account", "spell", "is_subscriber")
        .agg(
            F.min("day_dt").alias("first_dt"),
            F.max("day_dt").alias("last_dt"),
            count("*").alias("active_days"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "account", "first_dt", "last_dt", "is_subscriber", "active_days", "seconds"
        )
    )


def attribute_conversions(
    detail: DataFrame, content: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Attribute each registered-to-subscriber conversion to series, weighted by watch time in the lookback window.

    Conversions with no such viewing are credited to the null series, so a month's credit equals its conversions.
    """
    signed_in_df = _filter_signed_in(detail)

    def first_date_with_status(status: str) -> Column:
        return F.min(when(col(_STATUS_COLUMN) == status, col("day_dt")))

    conversions = materialize(
        signed_in_df.filter(col(_STATUS_COLUMN).isin("registered", "subscriber"))
        .groupBy("account")
        .agg(
            first_date_with_status("subscriber").alias("converted_dt"),
            first_date_with_status("registered").alias("registered_dt"),
        )
        .filter(col("registered_dt") < col("converted_dt"))
        .select("account", "converted_dt")
    )
    converter_views = lookup_join(
        signed_in_df.filter(col("duration_sec_qty") > 0), conversions, ["account"]
    )
    watch_time = materialize(
        with_series(
            converter_views.filter(
                datediff("converted_dt", "day_dt").between(1, lookback_days)
            ),
            content,
        )
        .groupBy("account", "converted_dt", "series")
        .agg(F.sum("duration_sec_qty").alias("seconds"))
    )
    totals = watch_time.groupBy("account").agg(F.sum("seconds").alias("all_seconds"))
    share = col("seconds") / col("all_seconds")
    attributed_df = lookup_join(watch_time, totals, ["account"]).withColumn(
        "credit", share
    )
    unattributed_df = conversions.join(totals, "account", "left_anti").withColumn(
        "credit", lit(1.0)
    )
    return (
        attributed_df.unionByName(unattributed_df, allowMissingColumns=True)
        .groupBy(month_id("converted_dt").alias("month_id"), "series")
        .agg(F.sum("credit").alias("credit"), count("*").alias("accounts"))
    )


def cluster_households(detail: DataFrame) -> DataFrame:
    """Assign each visitor to a cluster of devices linked by shared accounts, directly or transitively.

    An account's visitors are linked to its minimum visitor id (the anchor) rather than pairwise, so a widely
    shared account adds only one edge per visitor.
    """
    links = materialize(
        _with_account(detail)
        .filter(all_not_null("visitor_id"))
        .select("visitor_id", "account")
        .distinct()
    )
    anchors = (
        links.filter(all_not_null("account"))
        .groupBy("account")
        .agg(F.min("visitor_id").alias("anchor"))
    )
    edges = (
        lookup_join(links, anchors, ["account"])
        .select("visitor_id", "anchor")
        .toDF("node", "neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", "visitor_id")
    # Count each account only at its anchor visitor to avoid double counting.
    account_counts = anchors.groupBy(col("anchor").alias("visitor_id")).agg(
        count("*").alias("accounts")
    )
    members = materialize(
        links.select("visitor_id")
        .distinct()
        .join(components, "visitor_id", "left")
        .join(account_counts, "visitor_id", "left")
        .select(
            "visitor_id",
            coalesce("component", "visitor_id").alias("component"),
            "accounts",
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("visitor_id").alias("cluster_id"),
        count("*").alias("cluster_visitors"),
        sum_or_zero("accounts").alias("cluster_accounts"),
    )
    labelled_df = lookup_join(members, clusters, ["component"])
    return labelled_df.select(
        "visitor_id", "cluster_id", "cluster_visitors", "cluster_accounts"
    )


def compute_monthly_household_reach(detail: DataFrame) -> DataFrame:
    """Compute monthly device and household reach, showing how much device counts overstate the audience."""
    visits = detail.filter(all_not_null("visitor_id", "day_dt")).select(
        month_id("day_dt").alias("month_id"), "visitor_id"
    )
    device_count = col("count")
    return (
        visits.distinct()
        .join(cluster_households(detail), "visitor_id")
        .groupBy("month_id", "cluster_id")
        .count()
        .groupBy("month_id")
        .agg(
            F.sum(device_count).alias("visitors"),
            count("*").alias("households"),
            count_if(device_count > 1).alias("multi_device_households"),
            F.max(device_count).alias("largest_household"),
            avg(device_count).alias("visitors_per_household"),
        )
    )
