"""Text quality classifier trained with positive-unlabelled (PU) learning on trusted texts.

Let ``prior`` be the fraction of high-quality texts in the unlabelled data. The negative-class risk
is then the unlabelled risk minus ``prior`` times the risk on the positives. With the non-negative
correction (Kiryo et al., 2017), the total risk under the logistic loss is

    prior * loss(positives as good)
        + max(0, loss(unlabelled as bad) - prior * loss(positives as bad))

For a linear model this is the maximum of two convex functions, so Newton's method converges in a
few passes. Each pass scans all rows, and tasks emit only fixed-size partial sums.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.llm.grouped import columns
from dockledger.llm.quality_features import FEATURE_COUNT, text_features
from dockledger.llm.selection import text_hash, exclude_documents
from dockledger.storage.scratch import materialize, scratch_tables

_SCORE_BINS = 1000
_TOLERANCE = 1e-4

# The class prior is estimated on the contrast model's own training rows, so that model needs strong
# regularization to avoid overfitting.
_CONTRAST_PENALTY = 0.03

# Variance of the Gaussian prior on each weight. Its effect shrinks as trusted texts are added.
_WEIGHT_VARIANCE = 10


@dataclass(frozen=True)
class QualityModel:
    """Linear model holding the feature weights and the class prior used to fit them."""

    weights: np.ndarray
    prior: float

    def score(self, features: Column | str) -> Column:
        """Return the probability of high quality, given the output of :func:`extract_features`."""
        weights = self.weights

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(_to_feature_matrix(batch) @ weights))

        return F.arrow_udf(score_batch, "double")(features)


def extract_features(text: Column | str) -> Column:
    """Compute the feature vector of the full text. Null text is treated as empty."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * FEATURE_COUNT
        return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())

    return F.arrow_udf(extract_batch, "array<float>")(text)


def fit_quality_model(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit a model on the ``features`` of trusted positives and a corpus that may include them.

    If ``prior`` is omitted, it is estimated from how much the two distributions overlap.
    ``penalty`` is the L2 regularization strength, and is increased when there are few positives.
    Duplicate rows count once per occurrence, and other columns are ignored. If either input is
    empty, returns an untrained model that scores every text 0.5.
    """
    training_df = positives_df.selectExpr("true AS trusted", "features").union(
        unlabelled_df.selectExpr("false AS trusted", "features")
    )
    with scratch_tables(training_df.sparkSession) as store:
        training_df = store(training_df)
        initial_weights = np.zeros(FEATURE_COUNT)
        label_counts = dict(training_df.groupBy("trusted").count().collect())
        if len(label_counts) < 2:
            return QualityModel(initial_weights, 1.0)
        penalty += 1 / (_WEIGHT_VARIANCE * label_counts[True])
        if prior is None:
            contrast_weights = _minimise(
                training_df, _contrast_risk, _CONTRAST_PENALTY, initial_weights
            )
            prior = _estimate_prior(
                *_sum_by_label(training_df, partial(_score_histogram, contrast_weights))
            )
        weights = _minimise(
            training_df, partial(_non_negative_risk, prior), penalty, initial_weights
        )
        return QualityModel(weights, prior)


def score_documents(documents: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Score all documents, training on those whose ``doc_id`` is in ``trusted_df`` as positives.

    Returns ``doc_id``, ``text_hash`` and ``score`` for every row, including duplicates. Null text
    is scored as empty, and rows with a null id are never trusted. Other columns are ignored, and
    empty input returns an empty result.
    """
    features_df = materialize(
        documents.select(
            "doc_id", text_hash(), extract_features("text").alias("features")
        )
    )
    positives_df = features_df.join(trusted_df.select("doc_id"), "doc_id", "left_semi")
    model = fit_quality_model(positives_df, features_df)
    return features_df.select(
        "doc_id", "text_hash", model.score("features").alias("score")
    )


def drop_low_quality(
    documents: DataFrame, trusted_df: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that :func:`score_documents` scores below ``min_score``. Keeps all columns."""
    rejected_df = score_documents(documents, trusted_df).filter(
        F.col("score") < min_score
    )
    return exclude_documents(documents, rejected_df)


class _TaylorExpansion(NamedTuple):
    """The value, gradient and Hessian of a function at the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class _Losses(NamedTuple):
    """Mean logistic losses of the positive and unlabelled samples, by assumed label."""

    positives_as_good: _TaylorExpansion
    positives_as_bad: _TaylorExpansion
    unlabelled_as_bad: _TaylorExpansion


def _weighted_sum(*terms: tuple[float, _TaylorExpansion]) -> _TaylorExpansion:
    return _TaylorExpansion(
        *(sum(factor * term[order] for factor, term in terms) for order in range(3))
    )


def _non_negative_risk(
    prior: float, losses: _Losses
) -> tuple[_TaylorExpansion, _TaylorExpansion]:
    """Return the positive-class risk and the unbiased PU risk. The objective is their maximum."""
    positive_term = (prior, losses.positives_as_good)
    unbiased_risk = _weighted_sum(
        positive_term, (1, losses.unlabelled_as_bad), (-prior, losses.positives_as_bad)
    )
    return _weighted_sum(positive_term), unbiased_risk


def _contrast_risk(losses: _Losses) -> tuple[_TaylorExpansion, _TaylorExpansion]:
    """Return the positive-vs-unlabelled classification risk, used to rank texts without a prior."""
    risk = _weighted_sum(
        (0.5, losses.positives_as_good), (0.5, losses.unlabelled_as_bad)
    )
    return risk, risk


def _minimise(
    df: DataFrame,
    risk_fn: Callable[[_Losses], tuple[_TaylorExpansion, _TaylorExpansion]],
    penalty: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the maximum of two convex risks using Newton's method with step halving."""
    best_loss = math.inf
    step = np.zeros_like(weights)
    expected_decrease = math.inf
    while expected_decrease > _TOLERANCE:
        trial = weights + step
        ridge = _TaylorExpansion(trial @ trial / 2, trial, np.eye(len(trial)))
        objectives = [
            _weighted_sum((1, risk), (penalty, ridge))
            for risk in risk_fn(_compute_losses(df, trial))
        ]
        trial_loss = max(risk.value for risk in objectives)
        if trial_loss < best_loss:
            weights, best_loss = trial, trial_loss
            step, predicted_loss = _minimax_step(*objectives)
            expected_decrease = best_loss - predicted_loss
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
    return weights


def _minimax_step(
    first: _TaylorExpansion, second: _TaylorExpansion
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratics, and the resulting value."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        combined = _weighted_sum((1 - alpha, first), (alpha, second))
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        first_value, second_value = (
            risk.value + step @ (risk.gradient + risk.hessian @ step / 2)
            for risk in (first, second)
        )
        low, high = (alpha, high) if second_value > first_value else (low, alpha)
    return step, max(first_value, second_value)


def _estimate_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from histograms of the contrast scores.

    Uses best-bin estimation (Garg et al., 2021): above a score that only high-quality texts reach,
    the prior equals the ratio of the unlabelled and positive tail fractions. The threshold with the
    lowest upper confidence bound is selected. Overestimating the prior causes false positives,
    while underestimating it only shrinks the scores, so the result is reduced by a standard error.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    valid_bins = positive_tail > 0
    ratio = unlabelled_tail[valid_bins] / positive_tail[valid_bins]
    std_error = (
        math.sqrt(1 / positive_counts.sum() + 1 / unlabelled_counts.sum())
        / 2
        / positive_tail[valid_bins]
    )
    best_bin = np.argmin(ratio + 3 * std_error)
    return float(min(ratio[best_bin], 1) / (1 + std_error[best_bin]))


def _compute_losses(df: DataFrame, weights: np.ndarray) -> _Losses:
    means = []
    for sums in _sum_by_label(df, partial(_loss_sums, weights)):
        mean = sums[1:] / sums[0]
        centroid, gradient, *hessian = mean[1:].reshape(-1, FEATURE_COUNT)
        margin = _TaylorExpansion(
            centroid @ weights, centroid, np.zeros((FEATURE_COUNT, FEATURE_COUNT))
        )
        means.append((_TaylorExpansion(mean[0], gradient, np.array(hessian)), margin))
    (positives_as_bad, margin), (unlabelled_as_bad, _) = means
    positives_as_good = _weighted_sum((1, positives_as_bad), (-1, margin))
    return _Losses(positives_as_good, positives_as_bad, unlabelled_as_bad)


def _loss_sums(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the row count and sums of the negative-label loss, features, gradient and Hessian."""
    margins = features @ weights
    scores = _sigmoid(margins)
    hessian = (features.T * (scores * (1 - scores))) @ features
    totals = [len(features), np.logaddexp(0, margins).sum()]
    return np.concatenate(
        [totals, features.sum(axis=0), scores @ features, hessian.ravel()]
    )


def _score_histogram(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.histogram(_sigmoid(features @ weights), _SCORE_BINS, (0, 1))[0].astype(
        float
    )


def _sum_by_label(
    df: DataFrame, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a vector statistic separately over the trusted and unlabelled rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            features, (is_trusted,) = _to_feature_matrix(batch["features"]), columns(
                batch, "trusted"
            )
            total += np.concatenate(
                [stats_fn(features[is_trusted]), stats_fn(features[~is_trusted])]
            )
        total = np.atleast_1d(total).astype(float)
        yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    sums_df = (
        df.mapInArrow(aggregate_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    return sums_df.toArrow().sort_by("slot")[1].to_numpy().reshape(2, -1)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, FEATURE_COUNT)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
