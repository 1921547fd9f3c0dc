"""Slow but simple NumPy reference models and metrics for validating the Spark jobs."""

import hashlib

import numpy as np
import pandas as pd


def bucket(seed: int, *keys: str) -> int:
    return (
        int(hashlib.md5(":".join([str(seed), *keys]).encode()).hexdigest()[:8], 16)
        % 1000
    )


def compute_roc_auc(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    negative_scores = scores[labels == 0]
    concordance = [
        (np.sign(score - negative_scores).mean() + 1) / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def rmse(y_true, y_pred) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(y_true, float) - np.asarray(y_pred)) ** 2))
    )


def fit_logistic(x, y, penalty=0.3, weights=None) -> np.ndarray:
    """Fit by Newton's method on standardised features; return coefficients, then the intercept."""
    sample_weights = (
        np.ones(len(y)) / len(y) if weights is None else weights / weights.sum()
    )
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    z = np.column_stack([(x - x.mean(axis=0)) / std, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1], penalty), 0)
    beta = np.zeros(z.shape[1])
    for _ in range(40):
        p = sigmoid(z @ beta)
        hessian = (z.T * (sample_weights * p * (1 - p))) @ z + np.diag(ridge + 1e-9)
        beta -= np.linalg.solve(
            hessian, z.T @ (sample_weights * (p - y)) + ridge * beta
        )
    coefficients = beta[:-1] / std
    return np.append(coefficients, beta[-1] - coefficients @ x.mean(axis=0))


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def compute_margins(model, x):
    return x @ model[:-1] + model[-1]


def one_vs_rest(x, labels, x_test) -> np.ndarray:
    classes = np.unique(labels)
    scores = [
        compute_margins(fit_logistic(x, labels == label, penalty=0), x_test)
        for label in classes
    ]
    return classes[np.argmax(scores, axis=0)]


def compute_tree_scores(x, y, x_test, depth, rng=None) -> np.ndarray:
    """Predict probabilities with a 32-bin Gini tree, or a random forest tree if given ``rng``."""
    bin_edges = [
        np.unique(np.quantile(column, np.arange(1, 32) / 32)) for column in x.T
    ]
    train_bins, test_bins = (
        np.column_stack(list(map(np.searchsorted, bin_edges, rows.T)))
        for rows in (x, x_test)
    )
    scores = np.zeros(len(x_test))

    def grow_subtree(train_idx, test_idx, remaining_depth):
        scores[test_idx] = positive_rate = y[train_idx].mean()
        best_split = (
            len(train_idx) * positive_rate * (1 - positive_rate) - 1e-9,
            None,
            None,
        )
        for feature in (
            rng.choice(x.shape[1], 3, replace=False) if rng else range(x.shape[1])
        ):
            cum_counts = np.bincount(
                train_bins[train_idx, feature], minlength=32
            ).cumsum()
            cum_positives = np.bincount(
                train_bins[train_idx, feature], y[train_idx], minlength=32
            ).cumsum()
            child_counts = (
                (cum_counts, cum_positives),
                (cum_counts[-1] - cum_counts, cum_positives[-1] - cum_positives),
            )
            impurity = sum(
                n_pos - n_pos * n_pos / np.maximum(size, 1)
                for size, n_pos in child_counts
            )
            if impurity.min() < best_split[0]:
                best_split = (impurity.min(), feature, impurity.argmin())
        _, feature, threshold = best_split
        if remaining_depth and feature is not None:
            for compare in (np.less_equal, np.greater):
                train_mask = compare(train_bins[train_idx, feature], threshold)
                test_mask = compare(test_bins[test_idx, feature], threshold)
                grow_subtree(
                    train_idx[train_mask], test_idx[test_mask], remaining_depth - 1
                )

    sample_idx = rng.integers(len(x), size=len(x)) if rng else np.arange(len(x))
    grow_subtree(sample_idx, np.arange(len(x_test)), depth)
    return scores


def compute_forest_scores(x, y, x_test) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.mean(
        [compute_tree_scores(x, y, x_test, 4, rng) for _ in range(100)], axis=0
    )


def solve_factor_vectors(
    ratings: pd.DataFrame,
    key_col: str,
    fixed_col: str,
    fixed_factors: dict,
    penalty=0.01,
) -> dict:
    """Solve for each ``key_col`` value's least-squares factors, given those of ``fixed_col``."""
    factors = {}
    for key, group in ratings.groupby(key_col):
        design = np.array([fixed_factors[fixed_id] for fixed_id in group[fixed_col]])
        normal_matrix = design.T @ design + penalty * len(group) * np.eye(
            design.shape[1]
        )
        factors[key] = np.linalg.solve(
            normal_matrix, design.T @ group["plays"].to_numpy()
        )
    return factors


def fit_factors(
    ratings: pd.DataFrame, user_factors: dict | None = None
) -> tuple[dict, dict]:
    rng = np.random.default_rng(0)
    user_factors = user_factors or {
        user: rng.normal(size=10) / np.sqrt(10) for user in ratings.user_id.unique()
    }
    for _ in range(5):
        song_factors = solve_factor_vectors(ratings, "song_id", "user_id", user_factors)
        user_factors = solve_factor_vectors(ratings, "user_id", "song_id", song_factors)
    return user_factors, song_factors


def predict_ratings(
    ratings: pd.DataFrame, user_factors: dict, song_factors: dict
) -> np.ndarray:
    pairs = zip(ratings.user_id, ratings.song_id, strict=True)
    return np.array(
        [np.dot(user_factors[user], song_factors[song]) for user, song in pairs]
    )
