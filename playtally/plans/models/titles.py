"""Title-based video classification, for validating new catalog entries and filling in missing categories."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from playtally.functions.columns import is_true, all_not_null
from playtally.functions.dates import timestamp_literal
from playtally.functions.viewing import CLIPS, FULL_EPISODES, LIVE
from playtally.operators.catalog import get_videos
from playtally.plans.models.classifier import Classifier

CATEGORIES = (FULL_EPISODES, CLIPS, LIVE)


def tokenize_title(title_col: str) -> Column:
    """Split a title in any Unicode script into lowercase word tokens, normalising every number to "0"."""
    normalized = regexp_replace(lower(title_col), r"\p{N}+", "0")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}0]+"), 0)


def predict_categories(content: DataFrame, cutoff: date) -> DataFrame:
    """Train on categorised videos aired before the cutoff, and classify every other video that has a title."""
    category_names = lit(list(CATEGORIES))
    videos = (
        get_videos(content)
        .filter(all_not_null("title"))
        .select(
            "video_guid",
            when(col("category").isin(*CATEGORIES), col("category")).alias("category"),
            is_true(col("video_air_dt_ut") < timestamp_literal(cutoff)).alias(
                "aired_before"
            ),
            tokenize_title("title").alias("words"),
        )
    )
    is_training_row = all_not_null("category") & col("aired_before")
    label = (array_position(category_names, col("category")) - 1).alias("label")
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**15, binary=True
    )
    train_df = videos.filter(is_training_row).select(label, "words")
    model = Classifier.fit(
        train_df, len(CATEGORIES), [hasher], regParam=0.002, standardization=False
    )
    confidence = array_max("chances")
    predicted = element_at(
        category_names, array_position("chances", confidence).cast("int")
    )
    return model.with_chances(videos.filter(~is_training_row)).select(
        "video_guid",
        "category",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )
