"""Test that logistic regressions fitted in a batch match those fitted individually."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tastelab.frames import create_local_dataframe
from tastelab.models import newton
from tastelab.models.linear import LogisticModel, fit_logistic
from tastelab.models.newton import ModelSpec, fit_together, score_models
from tastelab.models.one_vs_rest import fit_one_vs_rest
from tastelab.storage import checkpoint
from tests import brute_force


def make_examples_df(spark, groups):
    """Build a DataFrame of examples from all groups, shuffled across several partitions."""
    rows = [
        (group, features.tolist(), int(label))
        for group, (x, labels) in groups.items()
        for features, label in zip(x, labels, strict=True)
    ]
    df = create_local_dataframe(
        spark, rows, "group int, features array<double>, label int"
    )
    return checkpoint(df.repartition(3))


def make_overlapping_classes(seed, n_rows, n_features, n_classes=2):
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_classes, size=n_rows)
    return (
        rng.normal(size=(n_rows, n_features))
        + rng.normal(size=(n_classes, n_features))[labels],
        labels,
    )


def get_model_parameters(model):
    return [*model.weights, model.intercept]


def test_models_converge_for_groups_with_different_feature_counts(spark):
    groups = {
        0: make_overlapping_classes(0, 300, 2, 3),
        4: make_overlapping_classes(1, 200, 7),
    }
    specs = [
        ModelSpec(0, 0),
        ModelSpec(0, 2),
        ModelSpec(0, 2, 0.3),
        ModelSpec(4, 1, 0.03),
    ]
    models = fit_together(
        make_examples_df(spark, groups), specs, iterations=20, tolerance=1e-12
    )
    for spec in specs:
        x, labels = groups[spec.group]
        expected = brute_force.fit_logistic(x, labels == spec.label, spec.penalty)
        assert get_model_parameters(models[spec]) == pytest.approx(expected, rel=1e-7)


def test_regularization_matches_spark_ml(spark):
    examples_df = make_examples_df(spark, {0: make_overlapping_classes(2, 400, 3)})
    (model,) = fit_together(
        examples_df, [ModelSpec(penalty=0.3)], iterations=20
    ).values()
    assert get_model_parameters(model) == pytest.approx(
        get_model_parameters(fit_logistic(examples_df)), abs=1e-4
    )


def test_one_vs_rest_matches_spark_ml_in_few_passes(spark, monkeypatch):
    examples_df = make_examples_df(spark, {0: make_overlapping_classes(3, 600, 3, 6)})
    calls = []
    original_sum = newton._sum_over_examples

    def sum_spy(*args):
        calls.append(args)
        return original_sum(*args)

    monkeypatch.setattr(newton, "_sum_over_examples", sum_spy)
    predictions_df = fit_one_vs_rest(examples_df, list("abcdef")).predict(examples_df)
    vectors_df = predictions_df.select(
        array_to_vector(col("features")).alias("features"),
        col("label").cast("double"),
        col("prediction").alias("ours"),
    )
    comparison_df = (
        OneVsRest(classifier=LogisticRegression()).fit(vectors_df).transform(vectors_df)
    )
    assert comparison_df.filter("ours <> prediction").count() <= 3 and len(calls) <= 11


def test_overshooting_step_is_damped_on_long_tailed_data(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(4000) < 0.005).astype(int)
    x = np.exp(rng.normal(size=(4000, 1)) + 2.5 * labels[:, None])
    (model,) = fit_together(
        make_examples_df(spark, {0: (x, labels)}), [ModelSpec()], 10
    ).values()
    residuals = (
        brute_force.sigmoid(
            brute_force.compute_margins(np.array(get_model_parameters(model)), x)
        )
        - labels
    )
    assert [residuals.mean(), (residuals * x[:, 0]).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )


def test_fit_handles_degenerate_features_and_unseen_labels_and_groups(spark):
    x, labels = make_overlapping_classes(5, 100, 1)
    groups = {
        0: (np.column_stack([x, x, np.full(100, 0.1)]), labels),
        1: (x[:, :0], labels),
    }
    specs = [ModelSpec(0), ModelSpec(1), ModelSpec(0, label=9), ModelSpec(2)]
    models = fit_together(make_examples_df(spark, groups), specs, 20, tolerance=1e-12)
    collinear, intercept_only, unseen_label, unseen_group = models.values()

    weight, intercept = brute_force.fit_logistic(x, labels, penalty=0)
    assert get_model_parameters(collinear) == pytest.approx(
        [weight / 2, weight / 2, 0, intercept]
    )
    assert get_model_parameters(intercept_only) == pytest.approx(
        [np.log(labels.mean() / (1 - labels.mean()))]
    )
    assert unseen_label.intercept == -np.inf and unseen_group == LogisticModel()


def test_rows_are_scored_by_each_model_of_their_group(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, [4.0])]
    models = {
        ModelSpec(0): LogisticModel([10.0, 100.0], 1.0),
        ModelSpec(0, penalty=0.5): LogisticModel([1.0, 1.0], 0.0),
        ModelSpec(1): LogisticModel(),
    }
    scored_df = score_models(
        create_local_dataframe(spark, rows, "group int, features array<double>"), models
    )
    expected = [(0, 0.0, 211.0), (0, 0.5, 3.0), (1, 0.0, None)]
    assert sorted(scored_df.drop("features").collect()) == expected


def test_rejects_models_exceeding_max_sums(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_SUMS", 10)
    with pytest.raises(ValueError, match="13 sums"):
        fit_together(
            make_examples_df(spark, {0: make_overlapping_classes(6, 20, 2)}),
            [ModelSpec()],
            5,
        )
