"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents and the raw corpus.

The corpus is a mixture of high-quality text (the positive class, a fraction `prior`) and low-quality text. The loss
on negatives can therefore be estimated without negative labels, as the loss on the corpus minus `prior` times the
loss on the trusted documents. Clamping that estimate at zero prevents overfitting to the trusted sample (Kiryo et
al., 2017). The prior is estimated from the part of the corpus most similar to the trusted documents (best-bin
estimation; Garg et al., 2021).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    xxhash64,
    zip_with,
)

from playtally.llm.samples import sample_by_hash
from playtally.llm.text_signals import SIGNALS, signals_column
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import discard, materialize

QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
# Weight decay is a constant term plus a term inversely proportional to the number of trusted examples.
_WEIGHT_DECAY, _WEIGHT_DECAY_FOR_ONE = 1e-4, 0.1
# Keeps standardisation from amplifying the noise in near-constant features.
_MIN_FEATURE_SCALE = 0.05
_PRIOR_BINS = 50


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_signals.SIGNALS`, with the positive class prior it was trained with."""

    weights: tuple[float, ...] = (0.0,) * len(SIGNALS)
    bias: float = 0.0
    prior: float = 0.5

    def margin(self, features: Column) -> Column:
        terms = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or has no words."""
        return coalesce(1 / (1 + exp(-self.margin(signals_column(text)))), lit(0.0))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Fit a model using documents whose `doc_id` is in `trusted` as positives, and all documents as unlabelled.

    The weights are fitted on at most `max_examples` from each set, and the prior is estimated over all documents.
    Texts without words are excluded, and rows are not deduplicated. With fewer than two trusted documents, this
    returns an untrained model that scores every text with words as 0.5.
    """
    sample_key = xxhash64(lit(seed), "doc_id", "text").alias("ticket")
    features = materialize(
        docs.select("doc_id", sample_key, signals_column().alias("signals"))
    )
    corpus = features.filter(isnotnull("signals"))
    positives = _sample_features(
        lookup_join(corpus, trusted.select("doc_id"), ["doc_id"], "left_semi"),
        max_examples,
    )
    model = QualityModel()
    if len(positives) > 1:
        unlabelled = _sample_features(corpus, max_examples)
        # Train the ranker on half of the positives, and hold out the other half to estimate the prior.
        ranker = _fit(model, positives[::2], unlabelled, _logistic_loss_gradients)
        prior = _estimate_prior(ranker, positives[1::2], corpus)
        model = _fit(
            replace(ranker, prior=prior),
            positives,
            unlabelled,
            _non_negative_risk_gradients,
        )
    discard(features)
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a quality `score` and a `predicted` label, which is 1 if the score is at least `threshold` and 0 otherwise.

    The score depends only on the full text, so identical texts score the same. Null or empty text scores 0. Existing
    columns are preserved unless they share a name with an added column, and empty input returns no rows.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `with_quality` predicts to be high quality, unchanged. Null and empty texts are dropped."""
    return docs.filter(model.score() >= threshold)


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    sample = sample_by_hash(df, col("ticket"), df.count(), max_rows)["signals"]
    return (
        sample.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
        .astype(float)
    )


def _estimate_prior(
    ranker: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior as the fraction of the corpus above a margin threshold, divided by that of positives.

    The threshold is chosen to minimise the upper confidence bound of this ratio.
    """
    margins = positives @ ranker.weights + ranker.bias
    # Place thresholds just below observed margins, so rounding cannot put identical texts on different sides.
    edges = (
        np.unique(
            np.quantile(margins, np.arange(_PRIOR_BINS) / _PRIOR_BINS, method="lower")
        )
        - 1e-9
    )
    scored = corpus.select(ranker.margin(col("signals")).alias("margin"))
    fractions = scored.agg(
        *(avg((col("margin") >= edge).cast("int")) for edge in edges.tolist())
    ).first()
    corpus_fractions = np.array(fractions)
    positive_fractions = (margins >= edges[:, None]).mean(axis=1)
    best_bin = np.argmin(
        (corpus_fractions + 1 / math.sqrt(len(margins))) / positive_fractions
    )
    return float(
        np.clip(corpus_fractions[best_bin] / positive_fractions[best_bin], 0.01, 0.99)
    )


# Maps (positive margins, unlabelled margins, prior) to the gradients of a risk with respect to those margins.
_GradientFn = Callable[[np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray]]


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic loss gradients, treating all unlabelled examples as negative.

    This loss ranks texts well but does not give a usable decision boundary.
    """
    return -prior * _sigmoid(-positive), (1 - prior) * _sigmoid(unlabelled)


def _non_negative_risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative PU risk.

    risk = prior * positive_loss(positive) + max(0, negative_loss(unlabelled) - prior * negative_loss(positive))

    The negative-class loss is the sigmoid, which is bounded, so a few outliers or a slightly wrong prior cannot
    dominate. The positive-class loss is logistic, so gradients do not vanish for initially misclassified positives.
    """
    positive_probs = _sigmoid(positive)
    unlabelled_probs = _sigmoid(unlabelled)
    positive_grad = -prior * (1 - positive_probs)
    if unlabelled_probs.mean() >= prior * positive_probs.mean():
        return positive_grad - prior * positive_probs * (
            1 - positive_probs
        ), unlabelled_probs * (1 - unlabelled_probs)
    return positive_grad, np.zeros_like(unlabelled_probs)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit(
    initial: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: _GradientFn,
) -> QualityModel:
    """Minimise a risk over standardised features using full-batch Adam, with linear learning rate decay to zero."""
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), _MIN_FEATURE_SCALE)
    samples = [
        np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    ]
    decay = np.append(
        np.full(len(SIGNALS), _WEIGHT_DECAY + _WEIGHT_DECAY_FOR_ONE / len(positives)), 0
    )
    weights = np.append(scale * initial.weights, initial.bias + mean @ initial.weights)
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _TRAINING_STEPS + 1):
        margin_grads = gradient_fn(
            samples[0] @ weights, samples[1] @ weights, initial.prior
        )
        gradient = decay * weights + sum(
            margin_grad @ rows / len(rows)
            for margin_grad, rows in zip(margin_grads, samples, strict=True)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    unscaled_weights = weights[:-1] / scale
    return QualityModel(
        tuple(unscaled_weights.tolist()),
        float(weights[-1] - mean @ unscaled_weights),
        initial.prior,
    )
