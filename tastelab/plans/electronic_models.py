"""Binary classifiers that distinguish electronic tracks from other genres.

Examples are the labelled rows with no missing model features. They are split by a hash of the track
id, so a duplicated track never appears in both the training and test sets. About 10% of tracks are
electronic, so accuracy alone is misleading: compare it with the majority baseline and ROC AUC.
``target`` selects a different feature list, such as the output of ``select_uncorrelated_features``,
or a different genre as the positive class.
"""

from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastelab.frames import create_local_dataframe
from tastelab.functions.labels import is_test, is_train
from tastelab.models.linear import ITERATIONS, L2_PENALTY, LogisticModel, fit_logistic
from tastelab.models.newton import ModelSpec, fit_together
from tastelab.models.trees import TreeModel, fit_forest, fit_tree
from tastelab.operators.encoding import assemble_features, is_complete
from tastelab.operators.metrics import binary_metrics
from tastelab.operators.roc import roc_auc
from tastelab.operators.sampling import class_sizes, oversample
from tastelab.operators.tracks import RESAMPLE_SEED, ClassificationTarget
from tastelab.plans.inputs import read_examples, read_moments
from tastelab.session import run_in_parallel
from tastelab.storage import JobOutputs, checkpoint

__all__ = [
    "electronic_balanced_training",
    "electronic_decision_tree",
    "electronic_logistic_regression",
    "electronic_random_forest",
    "forest_feature_importance",
    "logistic_coefficients",
    "score_tracks",
]

# When the coefficients are the job's output, run Newton's method to full convergence. Spark ML
# stops about 1e-6 short of that, regardless of its tolerance setting.
TIGHT_TOLERANCE = 1e-12


def _score_and_report(
    model: LogisticModel | TreeModel,
    examples: DataFrame,
    outputs: JobOutputs,
    **report_fields: Any,
) -> DataFrame:
    """Score all examples, write ``scored_tracks`` and report test set metrics."""
    scored = outputs.write("scored_tracks", model.score(examples).drop("features"))
    test_df = scored.filter(is_test())
    metrics_row, auc_row = run_in_parallel(
        outputs.spark, binary_metrics(test_df).first, roc_auc(test_df, "score").first
    )
    outputs.report(
        {**report_fields, "test": {**metrics_row.asDict(), "auroc": auc_row.auroc}}
    )
    return scored


def electronic_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = ITERATIONS,
    penalty: float = L2_PENALTY,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Train a regularised logistic regression, score all examples and report test set metrics.

    Writes ``model.json`` and ``scored_tracks``.
    """
    outputs = JobOutputs(spark, "electronic_logistic_regression", output_dir)
    examples = read_examples(spark, data_dir, target)
    model = fit_logistic(examples.filter(is_train()), iterations, penalty)
    model.save(spark, outputs.path("model.json"), target.features)
    coefficients = model.coefficients(target.features)
    return _score_and_report(model, examples, outputs, coefficients=coefficients)


def electronic_balanced_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = RESAMPLE_SEED,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Train the logistic regression with oversampling to improve recall on the positive class.

    Only the training set is resampled; the test set keeps its original class distribution. Writes
    ``model.json`` and ``scored_tracks``.
    """
    outputs = JobOutputs(spark, "electronic_balanced_training", output_dir)
    examples = read_examples(spark, data_dir, target)
    train_df = examples.filter(is_train()).select("features", "label")
    balanced_df = checkpoint(oversample(train_df, seed))
    model, sizes_before, sizes_after = run_in_parallel(
        spark,
        partial(fit_logistic, balanced_df),
        partial(class_sizes, train_df),
        partial(class_sizes, balanced_df),
    )
    model.save(spark, outputs.path("model.json"), target.features)
    return _score_and_report(
        model, examples, outputs, sizes_before=sizes_before, sizes_after=sizes_after
    )


def electronic_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = 100,
    depth: int = 4,
    bins: int = 32,
    model_dir: str | None = None,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Train a random forest, score all examples and report test set metrics.

    Writes ``scored_tracks``. Also saves the forest as a Spark ML model if ``model_dir`` is given.
    """
    outputs = JobOutputs(spark, "electronic_random_forest", output_dir)
    examples = read_examples(spark, data_dir, target)
    model = fit_forest(examples.filter(is_train()), target.features, trees, depth, bins)
    if model_dir:
        model.save(model_dir)
    return _score_and_report(model, examples, outputs)


def electronic_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = 30,
    bins: int = 32,
    model_dir: str | None = None,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Train a deep decision tree, score all examples and report test set metrics.

    Writes ``scored_tracks``. Also saves the tree as a Spark ML model if ``model_dir`` is given.
    """
    outputs = JobOutputs(spark, "electronic_decision_tree", output_dir)
    examples = read_examples(spark, data_dir, target)
    model = fit_tree(examples.filter(is_train()), target.features, depth, bins)
    if model_dir:
        model.save(model_dir)
    return _score_and_report(model, examples, outputs)


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on all examples.

    Returns one row per feature plus one for the intercept. Coefficients are null unless both
    classes are present. They are on the original feature scale, so their signs are comparable but
    their magnitudes are not.
    """
    examples = read_examples(spark, data_dir, target).withColumn("group", lit(0))
    spec = ModelSpec(penalty=L2_PENALTY)
    class_counts, models = run_in_parallel(
        spark,
        partial(class_sizes, examples),
        partial(fit_together, examples, [spec], ITERATIONS, TIGHT_TOLERANCE),
    )
    model = models[spec] if len(class_counts) == 2 else LogisticModel()
    rows = [
        (*term, sum(class_counts.values()))
        for term in model.coefficients(target.features).items()
    ]
    return create_local_dataframe(
        spark, rows, "term string, weight double, n_examples bigint"
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Return the random forest's feature importances.

    ``importance`` is a feature's share of the total impurity decrease across all splits.
    """
    examples = read_examples(spark, data_dir, target)
    importances = fit_forest(examples.filter(is_train()), target.features).importances(
        target.features
    )
    return create_local_dataframe(
        spark, importances.items(), "feature string, importance double"
    )


def score_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    kind: Literal["logistic", "tree", "forest"] = "logistic",
    model_path: str | None = None,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Score every analysed track, labelled or not, with a saved model and write ``scored_tracks``.

    Depending on ``kind``, ``model_path`` is a logistic regression's ``model.json`` or the directory
    of a tree or forest. Feature names are read from the saved model. If no path is given, a model
    of that kind is first trained on all examples and saved. Tracks with a missing feature get a
    null score.
    """
    outputs = JobOutputs(spark, "score_tracks", output_dir)
    if model_path is None:
        model = _train_and_save(
            read_examples(spark, data_dir, target), kind, target, outputs
        )
    elif kind == "logistic":
        model = LogisticModel.load(spark, model_path)
    else:
        model = TreeModel.load(model_path)
    features = model.features or target.features
    tracks = read_moments(spark, data_dir, features)
    scored = model.score(assemble_features(tracks, features)).drop("features")
    unscored = tracks.filter(~is_complete(features))
    return outputs.write(
        "scored_tracks", scored.unionByName(unscored, allowMissingColumns=True)
    )


def _train_and_save(
    examples: DataFrame, kind: str, target: ClassificationTarget, outputs: JobOutputs
) -> LogisticModel | TreeModel:
    if kind == "logistic":
        model = fit_logistic(examples)
        model.save(outputs.spark, outputs.path("model.json"), target.features)
        return model
    model = {"tree": fit_tree, "forest": fit_forest}[kind](examples, target.features)
    if model.fitted:
        model.save(outputs.path("model"))
    return model
