"""Fit multiple logistic regressions with Newton's method, sharing passes over the training data.

Spark ML fits one model at a time, so a model per genre or per feature set would cache the
examples once for each and scan them hundreds of times. Here each pass aggregates the loss, gradient
and Hessian of all models, and each model then takes a Newton step. Tasks emit only those
aggregates, whose size does not depend on the number of examples.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, posexplode_outer, zip_with

from tastelab.arrays import iter_group_matrices
from tastelab.frames import collect_with_limit, create_local_dataframe
from tastelab.models.linear import LogisticModel
from tastelab.operators.statistics import describe_values
from tastelab.session import run_in_parallel

MAX_SUMS = 20_000_000
MAX_SUMMARY_ROWS = 1_000_000
# A step that increases the loss is scaled by this factor and retried.
BACKTRACK_FACTOR = 0.25


class ModelSpec(NamedTuple):
    """One model to fit: ``label`` against all other labels, on the examples of one ``group``.

    ``penalty`` is the L2 penalty on the weights of the standardised features.
    """

    group: int = 0
    label: int = 1
    penalty: float = 0.0


class _FeatureScaler(NamedTuple):
    """Standardisation parameters for a group's features. Constant features have a factor of 0."""

    mean: np.ndarray
    factor: np.ndarray


@dataclass
class _OptimiserState:
    """Optimiser state for one model. Coefficients are standardised weights, then the intercept."""

    ridge: np.ndarray
    best: np.ndarray
    trial: np.ndarray
    steps_left: int
    loss: float = np.inf
    is_done: bool = False

    def advance(self, mean_stats: np.ndarray, tolerance: float) -> None:
        """Take a Newton step or backtrack, given the trial's mean loss, gradient and Hessian."""
        n_coefs = len(self.trial)
        loss = mean_stats[0] + self.ridge @ self.trial**2 / 2
        if loss > self.loss:
            self.trial = self.best + BACKTRACK_FACTOR * (self.trial - self.best)
            return
        self.best, self.loss, self.is_done = self.trial, loss, not self.steps_left
        if self.is_done:
            return
        gradient = mean_stats[1 : n_coefs + 1] + self.ridge * self.best
        hessian = mean_stats[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.diag(
            self.ridge
        )
        step = np.linalg.pinv(hessian, rtol=1e-12, hermitian=True) @ gradient
        self.trial, self.steps_left = self.best - step, self.steps_left - 1
        if gradient @ step / 2 <= tolerance * loss:
            self.best, self.is_done = self.trial, True


def fit_together(
    examples: DataFrame,
    problems: Sequence[ModelSpec],
    iterations: int,
    tolerance: float = 1e-6,
) -> dict[ModelSpec, LogisticModel]:
    """Fit a model for each problem to rows of ``group``, ``features`` and ``label``.

    Training stops after ``iterations`` steps, or once a model's expected relative loss reduction
    falls below ``tolerance``. Every pass scans ``examples``, so it should be materialised.
    """
    examples = examples.select("group", "features", "label")
    scalings, label_counts = run_in_parallel(
        examples.sparkSession,
        partial(_fit_scalers, examples),
        partial(_count_labels, examples),
    )
    states = {
        problem: _init_optimiser(
            problem, label_counts[problem.group], scalings[problem.group], iterations
        )
        for problem in problems
        if problem.group in label_counts
    }
    # Allow one backtracking pass per step, plus a final pass to evaluate the last step.
    for _ in range(2 * iterations + 1):
        trials = {
            problem: state.trial
            for problem, state in states.items()
            if not state.is_done
        }
        if not trials:
            break
        for problem, sums in _sum_over_examples(examples, trials, scalings).items():
            states[problem].advance(
                sums / label_counts[problem.group].total(), tolerance
            )

    models = dict.fromkeys(problems, LogisticModel())
    for problem, state in states.items():
        mean, factor = scalings[problem.group]
        weights = state.best[:-1] * factor
        models[problem] = LogisticModel(
            weights.tolist(), float(state.best[-1] - weights @ mean)
        )
    return models


def score_models(df: DataFrame, models: Mapping[ModelSpec, LogisticModel]) -> DataFrame:
    """Return each row once per model in its ``group``, with the model's ``penalty`` and ``margin``.

    The margin is the log odds of the model's label. All models are scored in a single scan.
    """
    models_df = create_local_dataframe(
        df.sparkSession,
        [
            (spec.group, spec.penalty, model.weights, model.intercept)
            for spec, model in models.items()
        ],
        "group int, penalty double, _weights array<double>, _intercept double",
    )
    terms = zip_with("features", "_weights", lambda value, weight: value * weight)
    margin = aggregate(terms, "_intercept", lambda acc, term: acc + term)
    joined = df.join(broadcast(models_df), "group")
    return joined.select(*df.columns, "penalty", margin.alias("margin"))


def _fit_scalers(examples: DataFrame) -> dict[int, _FeatureScaler]:
    values = examples.select(
        "group", posexplode_outer("features").alias("index", "value")
    )
    feature_stats = describe_values(values, "value", by=["group", "index"])
    stats_by_group = defaultdict(list)
    for row in sorted(collect_with_limit(feature_stats, MAX_SUMMARY_ROWS, "features")):
        stats_by_group[row.group] += [row] if row.n_values else []
    return {
        group: _FeatureScaler(
            np.array([row.mean_value for row in rows]),
            np.array(
                [1 / row.stddev_value if row.stddev_value else 0.0 for row in rows]
            ),
        )
        for group, rows in stats_by_group.items()
    }


def _count_labels(examples: DataFrame) -> dict[int, Counter]:
    counts = examples.groupBy("group", "label").count()
    label_counts = defaultdict(Counter)
    for group, label, n_rows in collect_with_limit(counts, MAX_SUMMARY_ROWS, "labels"):
        label_counts[group][label] = n_rows
    return dict(label_counts)


def _init_optimiser(
    problem: ModelSpec, label_counts: Counter, scaler: _FeatureScaler, iterations: int
) -> _OptimiserState:
    """Initialise from the label's prior log odds. Skip training if it never or always occurs."""
    n_features = len(scaler.mean)
    n_positive = label_counts[problem.label]
    with np.errstate(divide="ignore"):
        log_odds = np.log(n_positive) - np.log(label_counts.total() - n_positive)
    coefs = np.append(np.zeros(n_features), log_odds)
    ridge = np.append(np.full(n_features, problem.penalty), 0.0)
    return _OptimiserState(ridge, coefs, coefs, iterations, is_done=np.isinf(log_odds))


def _sum_over_examples(
    examples: DataFrame,
    trials: Mapping[ModelSpec, np.ndarray],
    scalings: Mapping[int, _FeatureScaler],
) -> dict[ModelSpec, np.ndarray]:
    """Sum each model's loss, gradient and Hessian at its trial coefficients in a single pass."""
    end_offsets = np.cumsum(
        [1 + len(coefs) + len(coefs) ** 2 for coefs in trials.values()]
    )
    if end_offsets[-1] > MAX_SUMS:
        raise ValueError(
            f"these models need {end_offsets[-1]:,} sums a pass, more than {MAX_SUMS:,}"
        )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(end_offsets[-1])
        model_sums = dict(zip(trials, np.split(sums, end_offsets[:-1]), strict=True))
        for group, rows, features in iter_group_matrices(batches, "group", "features"):
            mean, factor = scalings[group]
            design = np.column_stack([(features - mean) * factor, np.ones(len(rows))])
            labels = rows["label"].to_numpy()
            for problem, coefs in trials.items():
                if problem.group == group:
                    model_sums[problem] += _compute_loss_and_derivatives(
                        design, labels == problem.label, coefs
                    )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums[nonzero_indices]], ["cell", "value"]
        )

    active_examples = examples.filter(
        col("group").isin({problem.group for problem in trials})
    )
    partial_sums = active_examples.mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(end_offsets[-1])
    sums[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return dict(zip(trials, np.split(sums, end_offsets[:-1]), strict=True))


def _compute_loss_and_derivatives(
    design: np.ndarray, targets: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    margin = design @ coefs
    # Use the odds of the less likely outcome to avoid overflow.
    odds = np.exp(-np.abs(margin))
    probability = np.where(margin > 0, 1, odds) / (1 + odds)
    loss = np.sum(np.log1p(odds) + np.maximum(margin, 0) - targets * margin)
    hessian = (design.T * (odds / (1 + odds) ** 2)) @ design
    return np.concatenate([[loss], (probability - targets) @ design, hessian.ravel()])
