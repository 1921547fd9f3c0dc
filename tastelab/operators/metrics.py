"""Confusion matrices and the classification metrics derived from them.

Every metric function takes ``by`` to evaluate several models in one pass, and ``weight`` to name a
column with the number of cases each row represents. A metric with a zero denominator is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    zeroifnull,
)

from tastelab.functions.aggregates import total
from tastelab.functions.numbers import ratio

OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

BINARY_METRICS = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "pos_precision": "try_divide(tp, tp + fp)",
    "pos_recall": "try_divide(tp, tp + fn)",
    "false_positive_rate": "try_divide(fp, fp + tn)",
    "weighted_precision": """try_divide(
        (tp + fn) * zeroifnull(try_divide(tp, tp + fp))
        + (tn + fp) * zeroifnull(try_divide(tn, tn + fn)), tp + fp + tn + fn)""",
    "weighted_recall": "try_divide(tp + tn, tp + fp + tn + fn)",
}


def case_count(weight: str | None) -> Column:
    """Return the number of cases a row represents: its ``weight``, or 1 if unweighted."""
    return col(weight) if weight else lit(1).cast("bigint")


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add all ``BINARY_METRICS`` to rows of ``tp``, ``fp``, ``tn`` and ``fn``."""
    return counts.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in BINARY_METRICS.items())
    )


def binary_metrics(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute confusion counts and metrics for a 0 or 1 ``prediction`` against ``label``."""
    counts = (
        total(
            case_count(weight), expr(f"label = {label} AND prediction = {pred}")
        ).alias(name)
        for name, (label, pred) in OUTCOMES.items()
    )
    return with_binary_metrics(df.groupBy(*by).agg(*counts))


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_cases`` per observed label-prediction pair, and its share of each class total."""
    counts = df.groupBy(*by, label, prediction).agg(
        F.sum(case_count(weight)).alias("n_cases")
    )

    def normalise_by(column: str) -> Column:
        return ratio("n_cases", F.sum("n_cases").over(Window.partitionBy(*by, column)))

    return counts.withColumns(
        {
            "share_of_true": normalise_by(label),
            "share_of_predicted": normalise_by(prediction),
        }
    )


def class_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_true``, ``n_predicted``, ``n_correct``, precision and recall per ``class``."""
    exploded = df.select(
        *by,
        case_count(weight).alias("n"),
        (col(label) == col(prediction)).alias("is_correct"),
        posexplode(array(label, prediction)).alias("role", "class"),
    )
    is_label = col("role") == 0
    class_counts = exploded.groupBy(*by, "class").agg(
        total("n", is_label).alias("n_true"),
        total("n", ~is_label).alias("n_predicted"),
        total("n", is_label & col("is_correct")).alias("n_correct"),
    )
    return class_counts.withColumns(
        {
            "class_precision": ratio("n_correct", "n_predicted"),
            "class_recall": ratio("n_correct", "n_true"),
        }
    )


def weighted_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute accuracy, and average precision and recall weighted by class support."""

    def weighted_average(metric: str) -> Column:
        return ratio(F.sum(col("n_true") * zeroifnull(metric)), F.sum("n_true"))

    per_class = class_metrics(df, label, prediction, by, weight)
    return per_class.groupBy(*by).agg(
        total("n_true").alias("n_cases"),
        count_if(col("n_true") > 0).alias("n_classes"),
        ratio(F.sum("n_correct"), F.sum("n_true")).alias("accuracy"),
        weighted_average("class_precision").alias("weighted_precision"),
        weighted_average("class_recall").alias("weighted_recall"),
    )


def majority_baseline_metrics(
    df: DataFrame, label: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute metrics for always predicting the majority class; the smallest name breaks ties."""
    class_counts = df.groupBy(*by, label).agg(F.sum(case_count(weight)).alias("n"))
    majority_share = ratio(F.max("n"), F.sum("n"))
    return class_counts.groupBy(*by).agg(
        total("n").alias("n_rows"),
        min_by(label, struct(-col("n"), label)).alias("majority_class"),
        majority_share.alias("accuracy"),
        (majority_share * majority_share).alias("weighted_precision"),
        majority_share.alias("weighted_recall"),
    )
