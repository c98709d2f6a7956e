"""Qualified view prediction, using features available when the view starts."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    log,
    log2,
    rint,
    substring_index,
    weekday,
)

from playtally.functions.columns import all_not_null
from playtally.functions.measures import zero_if_null
from playtally.operators.joins import lookup_join
from playtally.plans.models.classifier import Classifier
from playtally.plans.programming.videos import get_started_views
from playtally.sources.scratch import materialize

# Smoothing strength: at this many views, a visitor's own rate has the same weight as the global rate.
_PRIOR_VIEWS = 8


def _context_features() -> dict[str, Column]:
    length_bucket = floor(2 * log2("length_in_seconds"))
    return {
        "kind_and_length": concat_ws("/", "category", length_bucket.cast("string")),
        "kind_and_device": concat_ws("/", "category", "device_type_nm"),
        "slot": col("daypart"),
        "status": substring_index("v15_user_status_cd", ":", 1),
        "partner": col("v32_video_partner_cd"),
        "paywall": col("v_behind_paywall_ind"),
        "weekday": weekday("day_dt").cast("string"),
    }


def view_scores(detail: DataFrame, content: DataFrame, cutoff: date) -> DataFrame:
    """Score every view on or after the cutoff with a model trained on earlier views.

    The features are the view's context and the visitor's qualified view rate before the cutoff.
    """
    views = get_started_views(detail, content).withColumns(
        {**_context_features(), "label": col("qualified").cast("int")}
    )
    train_views = views.filter(col("day_dt") < cutoff)
    test_views = views.filter(col("day_dt") >= cutoff)
    visitor_stats = materialize(
        train_views.groupBy("visitor_id").agg(
            count("*").alias("seen"), F.sum("label").alias("kept")
        )
    )
    (global_rate,) = visitor_stats.agg(
        (zero_if_null(F.sum("kept")) + 1) / (zero_if_null(F.sum("seen")) + 2)
    ).first()

    def with_target_encoding(
        df: DataFrame, view_count: Column, qualified_count: Column
    ) -> DataFrame:
        rate = (zero_if_null(qualified_count) + _PRIOR_VIEWS * global_rate) / (
            zero_if_null(view_count) + _PRIOR_VIEWS
        )
        joined = lookup_join(
            df, visitor_stats.filter(all_not_null("visitor_id")), ["visitor_id"], "left"
        )
        # Round the log-odds to the nearest 0.25 to limit distinct training examples regardless of view volume.
        return joined.withColumn("patience", rint(4 * log(rate / (1 - rate))) / 4)

    # Leave-one-out encoding: exclude each training view from its visitor's counts to avoid target leakage.
    train_df = with_target_encoding(
        train_views, col("seen") - 1, col("kept") - col("label")
    )
    feature_cols = [*_context_features(), "patience"]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**12
    )
    model = Classifier.fit(
        train_df.select("label", *feature_cols), 2, [hasher], regParam=0.001
    )
    scored = model.with_chances(
        with_target_encoding(test_views, col("seen"), col("kept"))
    )
    return scored.select(
        "day_dt",
        "visitor_id",
        "video_guid",
        "qualified",
        col("chances")[1].alias("score"),
    )
