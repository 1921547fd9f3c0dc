"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

The class prior, the fraction of high-quality documents in the corpus, is estimated first using
best-bin estimation (Garg et al., 2021). A logistic model then minimises the non-negative risk of
Kiryo et al. (2017): the negative risk is the loss of labelling the whole corpus negative, minus
the contribution of its positives, clamped at zero. Every step uses all documents, without
sampling. The method assumes the trusted documents are representative of all positives.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, floor, lit

from tastelab.arrays import as_matrix
from tastelab.llm.batches import Batches, sum_partition_vectors
from tastelab.llm.tables import doc_id, materialise, text_or_empty
from tastelab.llm.text_features import FEATURE_NAMES, text_features
from tastelab.operators.joins import lookup_join

MAX_PASSES = 25
# Optimisation stops once a step's predicted risk reduction falls below this threshold.
TOLERANCE = 1e-5
SCORE_BINS = 2_000
MIN_PRIOR = 0.01
# Small-sample corrections: with n trusted documents, the L2 penalty increases by
# SCARCITY_PENALTY / n, and estimated fractions have uncertainty SCARCITY_SMOOTHING / sqrt(n).
SCARCITY_PENALTY = 0.1
SCARCITY_SMOOTHING = 4.0

log = logging.getLogger("tastelab")


@dataclass(frozen=True)
class QualityModel:
    """Logistic model weights (``FEATURE_NAMES``, then the intercept) and estimated class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        *coefficients, intercept = self.weights
        margin = sum(
            (features[i] * coef for i, coef in enumerate(coefficients)), lit(intercept)
        )
        return 1 / (1 + exp(-margin))


class _Loss(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


class _LossComponents:
    """Mean logistic losses: trusted rows as positive, trusted as negative, and all as negative."""

    def __init__(self, means: np.ndarray, n_weights: int):
        self._means, self._width = means, n_weights

    def mix(
        self,
        trusted_as_positive: float,
        trusted_as_negative: float,
        all_as_negative: float,
    ) -> _Loss:
        terms = (
            np.array([trusted_as_positive, trusted_as_negative, all_as_negative])
            @ self._means
        )
        gradient, hessian = np.split(terms[1:], [self._width])
        return _Loss(terms[0], gradient, hessian.reshape(self._width, self._width))


def score_quality(
    docs: DataFrame, trusted: DataFrame, penalty: float = 1e-4
) -> DataFrame:
    """Train with the ``trusted`` ids as positives and return ``doc_id`` and ``score`` for each row.

    Scores depend only on the text, and null text is treated as empty. Duplicate rows are each
    counted and scored; duplicate, null or unknown trusted ids have no effect. Other columns are
    ignored. Without trusted documents the model cannot be trained, and every score is 0.5.
    """
    examples = _build_training_examples(docs, trusted)
    score = _fit(examples, penalty).score(col("features"))
    return examples.select("doc_id", score.alias("score"))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, penalty: float = 1e-4
) -> QualityModel:
    """Fit the model used by ``score_quality``; ``penalty`` is the L2 regularisation strength."""
    return _fit(_build_training_examples(docs, trusted), penalty)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(model.score(text_features(text_or_empty())) >= min_score)


def _build_training_examples(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    labels = materialise(
        trusted.select(doc_id(), lit(True).alias("is_trusted")).distinct()
    )
    features = docs.select(doc_id(), text_features(text_or_empty()).alias("features"))
    labelled = lookup_join(
        features, labels, "doc_id", "left", keys_like=docs.select(doc_id())
    )
    return materialise(labelled.fillna(False, "is_trusted"))


def _fit(examples: DataFrame, penalty: float) -> QualityModel:
    n_trusted, n_rows = examples.agg(count_if("is_trusted"), count("*")).first()
    if not n_trusted:
        return QualityModel((0.0,) * (len(FEATURE_NAMES) + 1), 0.5)

    penalty += SCARCITY_PENALTY / n_trusted

    def compute_losses(weights: np.ndarray) -> _LossComponents:
        row_counts = np.array([[n_trusted], [n_trusted], [n_rows]])
        return _LossComponents(
            _compute_loss_sums(examples, weights) / row_counts, len(weights)
        )

    def fit_weights(
        positive_risk: tuple[float, ...], negative_risk: tuple[float, ...]
    ) -> tuple:
        return tuple(
            _minimise_risk(
                compute_losses, positive_risk, negative_risk, penalty
            ).tolist()
        )

    trusted_vs_all_model = QualityModel(fit_weights((0.5, 0, 0), (0, 0, 0.5)), 0.5)
    prior = _estimate_prior(examples, trusted_vs_all_model)
    log.info(
        "an estimated %.1f%% of %d documents are like the trusted ones",
        100 * prior,
        n_rows,
    )
    return QualityModel(fit_weights((prior, 0, 0), (0, -prior, 1)), prior)


def _compute_loss_sums(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum the loss, gradient and Hessian for each of the three loss components."""

    def compute_loss_terms(inputs: np.ndarray) -> np.ndarray:
        margins = inputs @ weights
        losses = np.logaddexp(0, margins)
        probabilities = np.exp(margins - losses)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
        return np.concatenate([[losses.sum()], probabilities @ inputs, hessian.ravel()])

    def compute_batch_sums(batches: Batches) -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            inputs = np.column_stack(
                [as_matrix(batch["features"]), np.ones(len(batch))]
            )
            trusted = inputs[batch["is_trusted"].to_numpy(zero_copy_only=False)]
            yield np.concatenate(
                [
                    compute_loss_terms(-trusted),
                    compute_loss_terms(trusted),
                    compute_loss_terms(inputs),
                ]
            )

    size = 3 * (1 + len(weights) + len(weights) ** 2)
    return sum_partition_vectors(
        examples.select("features", "is_trusted"), compute_batch_sums, size
    ).reshape(3, -1)


def _minimise_risk(
    compute_losses: Callable[[np.ndarray], _LossComponents],
    positive_risk: tuple[float, ...],
    negative_risk: tuple[float, ...],
    penalty: float,
) -> np.ndarray:
    """Minimise positive risk + max(0, negative risk) + L2 penalty using damped Newton steps.

    With logistic loss, the objective is the maximum of two convex functions. Each step gives the
    negative risk the largest weight, up to 1, that is predicted to keep it non-negative.
    """
    ridge = penalty * np.append(np.ones(len(FEATURE_NAMES)), 1e-3)
    best_weights = weights = np.zeros(len(ridge))
    best_risk, negative_scale = math.inf, 1.0
    for _ in range(MAX_PASSES):
        losses = compute_losses(weights)
        positive = losses.mix(*positive_risk)
        negative = losses.mix(*negative_risk)
        risk = positive.value + max(0, negative.value) + ridge @ weights**2 / 2
        if risk > best_risk:
            weights = (best_weights + weights) / 2
            continue
        best_weights, best_risk = weights, risk
        hessian = (
            positive.curvature + negative_scale * negative.curvature + np.diag(ridge)
        )
        gradients = np.column_stack(
            [positive.gradient + ridge * weights, negative.gradient]
        )
        positive_step, negative_step = -np.linalg.solve(hessian, gradients).T
        predicted_negative_risk = negative.value + negative.gradient @ positive_step
        negative_scale = np.clip(
            predicted_negative_risk / max(-negative.gradient @ negative_step, 1e-300),
            0,
            1,
        )
        step = positive_step + negative_scale * negative_step
        if step @ hessian @ step / 2 < TOLERANCE:
            return weights + step
        weights = weights + step
    return best_weights


def _estimate_prior(examples: DataFrame, ranker: QualityModel) -> float:
    """Estimate the positive class prior using best-bin estimation.

    Divide the fraction of all rows above a score threshold by the fraction of trusted rows above
    it, choosing the threshold that minimises the ratio's upper confidence bound. At a threshold
    that only positives reach, this ratio equals the prior.
    """
    score_bin = floor(ranker.score(col("features")) * SCORE_BINS).alias("bin")
    histogram = (
        examples.groupBy(score_bin).agg(count_if("is_trusted"), count("*")).collect()
    )
    tail_counts = np.array(sorted(histogram, reverse=True))[:, 1:].cumsum(axis=0)
    trusted_frac, corpus_frac = (tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]).T
    uncertainty = (SCARCITY_SMOOTHING / np.sqrt(tail_counts[-1])).sum()
    best_bin = np.argmin((corpus_frac + uncertainty) / trusted_frac)
    return float(np.clip(corpus_frac[best_bin] / trusted_frac[best_bin], MIN_PRIOR, 1))
