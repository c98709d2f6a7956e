"""KPI analysis: subtotals, ad load and the slices that drive changes in daily streams."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    date_sub,
    get,
    greatest,
    grouping_id,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    row_number,
    signum,
    struct,
    to_date,
    transform,
    when,
)

from playtally.functions.dates import month_id
from playtally.functions.measures import (
    total_minutes,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from playtally.plans.kpi.daily import KPI_MEASURES, RULE_KEYS, summed_measures
from playtally.sources.scratch import materialize

ROLLUP_RULES = ("region", "t_platform", "ep_type")
ROLLUP_KEYS = ("month_id", *ROLLUP_RULES)
REMAINDER_LABEL = "everything else"

# Significance threshold for a slice's growth versus the remaining traffic: p is about 0.0001 (chi-squared, 1 df).
MIN_G_STATISTIC = 15.0


def compute_subtotals(kpi_df: DataFrame) -> DataFrame:
    """Cube the measures over month, region, platform and episode type.

    `rollup_level` is a bitmask of the rolled-up columns, which distinguishes a subtotal from a null key value.
    """
    # Pre-aggregate to the finest grain, since the cube expands each input row sixteen times.
    grouped = kpi_df.withColumn("month_id", month_id(to_date("day_dt"))).groupBy(
        *ROLLUP_KEYS
    )
    cube = grouped.agg(*summed_measures()).cube(*ROLLUP_KEYS)
    subtotals = cube.agg(
        grouping_id().cast("int").alias("rollup_level"), *summed_measures()
    )
    minutes_per_stream = safe_divide("duration_min_qty", "strms").alias("min_per_strm")
    return subtotals.select(
        "rollup_level", *ROLLUP_KEYS, *KPI_MEASURES, minutes_per_stream
    )


def ad_load(classified: DataFrame) -> DataFrame:
    """Compute ad load from the rule-cleaned content and ad durations.

    Only rows with positive content time and non-null ad time are included, so each ratio's numerator and denominator
    cover the same rows. The KPI table's two minute columns do not, because each skips nulls independently.
    """
    content_sec = col("new_sec_calc")
    ad_sec = col("new_ad_sec_calc")
    return (
        classified.filter((content_sec > 0) & ad_sec.isNotNull())
        .groupBy(
            month_id(to_date("day_dt")).alias("month_id"),
            "t_platform",
            "ep_type",
            "sub_or_not",
        )
        .agg(
            F.count("*").alias("viewings"),
            total_minutes(content_sec).alias("content_min"),
            total_minutes(ad_sec).alias("ad_min"),
            (60 * F.sum(ad_sec) / F.sum(content_sec)).alias("ad_min_per_hour"),
            (count_if(ad_sec == 0) / F.count("*")).alias("ad_free_share"),
        )
    )


def explain_changes(
    kpi_df: DataFrame,
    min_change_ratio: float = 0.2,
    slices_per_day: int = 3,
    lag_days: int = 7,
) -> DataFrame:
    """Attribute to slices each daily change in streams of at least `min_change_ratio` versus `lag_days` earlier.

    A slice filters on one or two of the sixteen keys. Slices are selected greedily: the first is the one whose growth
    differs most from the rest in the direction of the change, and each later one comes from the remaining traffic.
    A final remainder row makes each day's rows sum to its total change. A day that changed uniformly has only
    that row. All days are processed together, in two passes per slice.
    """
    kpi_df = materialize(
        kpi_df.select(to_date("day_dt").alias("day_dt"), *RULE_KEYS, "strms")
    )
    # The changed days and their selected slices have at most one row per calendar day, so both can be broadcast.
    days = materialize(_find_changed_days(kpi_df, min_change_ratio, lag_days))
    values = array(*[col(key).cast("string") for key in RULE_KEYS]).alias("values")
    cells = materialize(
        kpi_df.select(values, _as_current_and_baseline(lag_days)).join(
            broadcast(days), "day_dt", "left_semi"
        )
    )
    contributions = []
    for rank in range(1, slices_per_day + 1):
        best_slices = materialize(_find_best_slices(cells, days))
        contributions.append(
            best_slices.select(
                "day_dt", lit(rank).alias("rank"), _slice_label(), "before", "after"
            )
        )
        cells = cells.join(
            broadcast(best_slices.select("day_dt", "broad", "narrow")), "day_dt", "left"
        )
        cells = cells.filter(
            isnull("broad") | ~(_matches_term("broad") & _matches_term("narrow"))
        ).drop("broad", "narrow")
        residuals = {
            f"all_{period}": col(f"all_{period}") - zero_if_null(period)
            for period in ("before", "after")
        }
        days = materialize(
            days.join(best_slices, "day_dt", "left")
            .withColumns(residuals)
            .select(*days.columns)
        )
    remainder = days.select(
        "day_dt",
        lit(slices_per_day + 1),
        lit(REMAINDER_LABEL),
        "all_before",
        "all_after",
    )
    contributions.append(remainder.toDF("day_dt", "rank", "slice", "before", "after"))

    day_window = Window.partitionBy("day_dt")
    change = col("after") - col("before")
    return reduce(DataFrame.unionByName, contributions).select(
        "day_dt",
        date_sub("day_dt", lag_days).alias("baseline_dt"),
        F.sum(change).over(day_window).alias("day_change"),
        row_number().over(day_window.orderBy("rank")).alias("slice_nbr"),
        "slice",
        col("before").alias("baseline_strms"),
        col("after").alias("strms"),
        change.alias("strms_change"),
        safe_divide(change, F.sum(change).over(day_window)).alias("change_share"),
    )


def _as_current_and_baseline(lag_days: int) -> Column:
    """Explode a KPI row into two, with its streams as `after` on its own day and as `before` `lag_days` later."""
    strms = col("strms")
    null_count = lit(None).cast("bigint")
    current = struct("day_dt", null_count.alias("before"), strms.alias("after"))
    baseline = struct(
        date_add("day_dt", lag_days).alias("day_dt"),
        strms.alias("before"),
        null_count.alias("after"),
    )
    return inline(array(current, baseline))


def _find_changed_days(
    kpi_df: DataFrame, min_change_ratio: float, lag_days: int
) -> DataFrame:
    """Return days that meet the change threshold, with `direction` and stream totals `all_before` and `all_after`."""
    start, end = kpi_df.agg(
        date_add(F.min("day_dt"), lag_days), F.max("day_dt")
    ).first()
    change = col("all_after") - col("all_before")
    return (
        kpi_df.select(_as_current_and_baseline(lag_days))
        .filter(col("day_dt").between(start, end))
        .groupBy("day_dt")
        .agg(
            sum_or_zero("before").alias("all_before"),
            sum_or_zero("after").alias("all_after"),
        )
        .filter(
            (change != 0) & (F.abs(change) >= min_change_ratio * F.abs("all_before"))
        )
        .withColumn("direction", signum(change))
    )


def _find_best_slices(cells: DataFrame, days: DataFrame) -> DataFrame:
    """Find each day's top term by G statistic, `broad`, and a second that significantly raises it, `narrow`.

    A term is a (key index, value) pair. If no second term qualifies, `narrow` equals `broad`.
    """

    def find_best_term(df: DataFrame) -> DataFrame:
        terms = df.select(
            "day_dt", "before", "after", posexplode("values").alias("key", "value")
        )
        totals = terms.groupBy("day_dt", "key", "value").agg(
            *[sum_or_zero(period).alias(period) for period in ("before", "after")]
        )
        candidate = struct(
            _g_statistic().alias("surprise"),
            struct("key", "value").alias("term"),
            "before",
            "after",
        )
        return (
            totals.join(broadcast(days), "day_dt")
            .groupBy("day_dt")
            .agg(F.max(candidate).alias("best"))
        )

    broad_terms = materialize(
        find_best_term(cells)
        .filter(col("best.surprise") >= MIN_G_STATISTIC)
        .toDF("day_dt", "first")
    )
    matching_cells = cells.join(broadcast(broad_terms), "day_dt").filter(
        _matches_term("first.term")
    )
    improves_score = col("best.surprise") >= col("first.surprise") + MIN_G_STATISTIC
    final = when(improves_score, col("best")).otherwise(col("first"))
    best_slices = broad_terms.join(find_best_term(matching_cells), "day_dt").withColumn(
        "final", final
    )
    terms = col("first.term").alias("broad"), col("final.term").alias("narrow")
    return best_slices.select("day_dt", *terms, "final.before", "final.after")


def _g_statistic() -> Column:
    """Return the G statistic of the slice/rest by before/after table, negated if the slice opposes the change."""
    before = greatest("before", lit(0.0))
    after = greatest("after", lit(0.0))
    rest_before = greatest(col("all_before") - before, lit(0.0))
    rest_after = greatest(col("all_after") - after, lit(0.0))

    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count)).otherwise(0.0) for count in counts
        )

    statistic = 2 * (
        sum_xlogx(
            before,
            after,
            rest_before,
            rest_after,
            before + after + rest_before + rest_after,
        )
        - sum_xlogx(
            before + after,
            rest_before + rest_after,
            before + rest_before,
            after + rest_after,
        )
    )
    return (
        statistic * signum(after * rest_before - before * rest_after) * col("direction")
    )


def _matches_term(term: str) -> Column:
    return get("values", col(term)["key"]).eqNullSafe(col(term)["value"])


def _slice_label() -> Column:
    def format_term(term: Column) -> Column:
        predicate = coalesce(concat(lit(" = "), term["value"]), lit(" is null"))
        return concat(get(lit(list(RULE_KEYS)), term["key"]), predicate)

    return array_join(
        transform(array_distinct(array("broad", "narrow")), format_term), " and "
    ).alias("slice")
