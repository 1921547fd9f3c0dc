"""Evaluation of single features, simple rules and label sources as baselines for trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tastelab.frames import fill_missing_groups
from tastelab.functions.labels import binarize
from tastelab.operators import metrics, roc
from tastelab.operators.tracks import count_genre_pairs
from tastelab.plans.inputs import (
    read_assignments,
    read_weighted_binary,
    read_weighted_labelled,
)
from tastelab.sources.schemas import MOMENT_FEATURES

__all__ = [
    "approx_roc_area",
    "binary_confusion_metrics",
    "feature_roc_area",
    "genre_confusion_matrix",
    "majority_baseline",
    "multiclass_weighted_metrics",
    "roc_threshold_sweep",
]


def _fill_missing_features(auc_df: DataFrame) -> DataFrame:
    return fill_missing_groups(
        auc_df, "feature", MOMENT_FEATURES, counts=["n_positive", "n_negative"]
    )


def feature_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each moment feature as a score for electronic tracks.

    AUC is the probability that an electronic row has a higher value than a non-electronic row, with
    ties counting as half. An AUC below 0.5 means that lower values indicate electronic. Nulls are
    excluded per feature.
    """
    tracks = read_weighted_binary(spark, data_dir, MOMENT_FEATURES)
    scores = tracks.unpivot(
        ["label", "weight"], list(MOMENT_FEATURES), "feature", "score"
    )
    return _fill_missing_features(roc.roc_auc(scores, "score", ["feature"], "weight"))


def approx_roc_area(
    spark: SparkSession, data_dir: str, *, thresholds: int = 1000
) -> DataFrame:
    """Estimate each moment feature's ROC AUC from a coarse curve, without ranking the tracks.

    Only sketches are shuffled, regardless of feature cardinality. With the default number of
    ``thresholds``, estimates are within 0.004 of ``feature_roc_area``.
    """
    tracks = read_weighted_binary(spark, data_dir, MOMENT_FEATURES)
    auc_df = roc.approximate_roc_aucs(tracks, MOMENT_FEATURES, "weight", thresholds)
    return _fill_missing_features(auc_df.withColumnRenamed("auroc", "approx_auroc"))


def roc_threshold_sweep(
    spark: SparkSession, data_dir: str, *, feature: str = "sd1"
) -> DataFrame:
    """Compute confusion counts, precision and recall at each feature value for threshold tuning.

    Rows with a value at or above ``threshold`` are predicted to be electronic. Rows with a null
    value are excluded.
    """
    tracks = read_weighted_binary(spark, data_dir, [feature])
    return roc.roc_curve(tracks, feature, weight="weight").select(
        "threshold",
        *metrics.OUTCOMES,
        "pos_precision",
        "pos_recall",
        "false_positive_rate"
    )


def binary_confusion_metrics(
    spark: SparkSession, data_dir: str, *, feature: str = "sd1", cut_off: float = 0.3
) -> DataFrame:
    """Evaluate a single-feature threshold rule against an always-negative baseline.

    Returns one row of confusion counts and metrics per predictor. 'rule' predicts electronic when
    ``feature`` exceeds ``cut_off`` and treats nulls as negative. 'never' always predicts negative;
    its high accuracy shows how misleading that metric is with imbalanced classes.
    """
    rule_prediction = zeroifnull(binarize(col(feature), cut_off))
    predictions = (
        read_weighted_binary(spark, data_dir, [feature])
        .withColumns({"rule": rule_prediction, "never": lit(0)})
        .unpivot(["label", "weight"], ["rule", "never"], "predictor", "prediction")
    )
    metrics_df = metrics.binary_metrics(predictions, ["predictor"], "weight").select(
        "predictor", *metrics.OUTCOMES, "pos_precision", "pos_recall", "accuracy"
    )
    return fill_missing_groups(
        metrics_df, "predictor", ["rule", "never"], counts=list(metrics.OUTCOMES)
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute majority-class baseline metrics for the binary and genre tasks.

    A classifier is only useful if it outperforms this baseline. The 'genre' task excludes rows
    without a top genre.
    """
    task_labels = (
        read_weighted_labelled(spark, data_dir)
        .selectExpr("weight", "string(label) AS binary", "top_genre AS genre")
        .unpivot("weight", ["binary", "genre"], "task", "class")
        .dropna(subset="class")
    )
    baselines = metrics.majority_baseline_metrics(
        task_labels, "class", ["task"], "weight"
    )
    return fill_missing_groups(
        baselines, "task", ["binary", "genre"], counts=["n_rows"]
    )


def multiclass_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision and recall of genres against top genres.

    Returns one row measuring agreement between the two label sources, with the top genre as ground
    truth. Each pair of a track's non-null labels counts as one case.
    """
    pair_counts = count_genre_pairs(read_assignments(spark, data_dir))
    return metrics.weighted_metrics(pair_counts, "top_genre", "genre", weight="weight")


def genre_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of genre assignments against top genres.

    Returns one row per top genre and genre that co-occur on a track. On the diagonal,
    ``share_of_true`` is the genre's recall and ``share_of_predicted`` is its precision.
    """
    pair_counts = count_genre_pairs(read_assignments(spark, data_dir))
    return metrics.confusion_matrix(pair_counts, "top_genre", "genre", weight="weight")
