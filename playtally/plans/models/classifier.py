"""Logistic regression with a cold-start fallback for new feeds that have little or no training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playtally.sources.scratch import materialize


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline, or only smoothed class priors if the training data has fewer than two classes."""

    pipeline: PipelineModel | None
    class_shares: list[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        num_classes: int,
        feature_stages: Sequence[Transformer],
        **lr_params: object
    ) -> "Classifier":
        """Fit a model for `label`, a zero-based class index. `feature_stages` must produce the `features` vector.

        Duplicate examples are collapsed into one weighted row, so each training iteration scans far fewer rows.
        """
        weighted = materialize(train_df.groupBy(*train_df.columns).count())
        counts = dict(weighted.groupBy("label").sum("count").collect())
        priors = [
            (counts.get(label, 0) + 1) / (sum(counts.values()) + num_classes)
            for label in range(num_classes)
        ]
        if len(counts) < 2:
            return cls(None, priors)
        estimator = LogisticRegression(
            **{"maxIter": 50, "tol": 1e-5, "weightCol": "count", **lr_params}
        )
        return cls(Pipeline(stages=[*feature_stages, estimator]).fit(weighted), priors)

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add `chances`, an array of predicted class probabilities."""
        if self.pipeline is None:
            return df.withColumn("chances", lit(self.class_shares))
        return self.pipeline.transform(df).select(
            *df.columns, vector_to_array("probability").alias("chances")
        )
