"""Churn model that predicts which recently active visitors will be inactive for the next four weeks."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from playtally.functions.columns import all_not_null
from playtally.operators.filters import filter_days
from playtally.plans.models.classifier import Classifier

ACTIVE_DAYS = 56
LAPSE_DAYS = 28


def _activity_features() -> dict[str, Column]:
    """Return log-scaled recency, frequency and tenure features from active days before the cutoff (`age` > 0)."""
    age = col("age")
    past_age = when(age > 0, age)
    counts = {
        f"days_in_{lookback}": count_if(past_age <= lookback)
        for lookback in (7, 28, ACTIVE_DAYS, 112, 224)
    }
    raw_features = {
        "recency": F.min(past_age),
        "tenure": F.max(past_age),
        "days_ever": count(past_age),
        **counts,
    }
    return {name: log1p(feature) for name, feature in raw_features.items()}


def build_labeled_features(detail: DataFrame, cutoff: date) -> DataFrame:
    """Build activity features and the `lapsed` label for visitors active in the eight weeks before the cutoff."""
    age = col("age")
    return (
        filter_days(detail, last=cutoff + timedelta(days=LAPSE_DAYS - 1))
        .filter(all_not_null("visitor_id"))
        .select("visitor_id", datediff(lit(cutoff), "day_dt").alias("age"))
        .distinct()
        .groupBy("visitor_id")
        .agg(
            bool_or(age.between(1, ACTIVE_DAYS)).alias("was_active"),
            bool_and(age > 0).alias("lapsed"),
            *[feature.alias(name) for name, feature in _activity_features().items()],
        )
        .filter("was_active")
    )


def train(detail: DataFrame, cutoff: date) -> Classifier:
    """Train on features as of four weeks before the cutoff, so every label is fully observed before the cutoff."""
    labeled = build_labeled_features(detail, cutoff - timedelta(days=LAPSE_DAYS))
    feature_cols = list(_activity_features())
    train_df = labeled.select(col("lapsed").cast("int").alias("label"), *feature_cols)
    return Classifier.fit(
        train_df,
        2,
        [VectorAssembler(inputCols=feature_cols, outputCol="features")],
        regParam=0.01,
    )


def predict_lapse_risk(detail: DataFrame, cutoff: date) -> DataFrame:
    """Return each active visitor's predicted lapse `risk` as of the cutoff, along with the actual outcome."""
    scored = train(detail, cutoff).with_chances(build_labeled_features(detail, cutoff))
    return scored.select("visitor_id", "lapsed", col("chances")[1].alias("risk"))
