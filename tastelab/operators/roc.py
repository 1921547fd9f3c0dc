"""ROC curves and AUC for scores against a binary (0 or 1) ``label``.

Rows are pre-aggregated by distinct score, so tied scores do not cause skew. Rows with a missing
score are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)

from tastelab.functions.aggregates import total
from tastelab.functions.numbers import ratio
from tastelab.operators.metrics import case_count, with_binary_metrics
from tastelab.operators.ordering import add_running_totals

# Maximum number of input partitions whose quantile sketches are merged in one task.
SKETCHES_PER_MERGE = 100

# Criteria for selecting a threshold: the F1 score and Youden's J.
THRESHOLD_CRITERIA = {
    "best_f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "best_separation": "pos_recall - false_positive_rate",
}


def _count_per_score(
    df: DataFrame, score_col: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, aliased as ``threshold``."""
    return (
        df.dropna(subset=score_col)
        .groupBy(*by, col(score_col).alias("threshold"))
        .agg(
            total(case_count(weight), col("label") == 1).alias("positives"),
            total(case_count(weight), col("label") == 0).alias("negatives"),
        )
    )


def _merge_segments(segments: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Merge consecutive curve segments, which ``order_by`` must sort by ascending score.

    A segment has ``positives``, ``negatives`` and ``wins``, the Mann-Whitney U count of pairs where
    the positive outscores the negative. Its positives also outscore all lower segments' negatives.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zeroifnull(F.sum("negatives").over(window)).cast("double")
    adjusted = segments.withColumn(
        "wins", col("wins") + col("positives") * negatives_below
    )
    return adjusted.groupBy(*by).agg(
        *(total(c).alias(c) for c in ("positives", "negatives", "wins"))
    )


def _to_tied_segments(counts: DataFrame) -> DataFrame:
    """Convert each row of counts to a segment of tied pairs, each adding 0.5 to ``wins``."""
    return counts.withColumn("wins", col("positives") / 2 * col("negatives"))


def _compute_auc(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    return curves.select(
        *by,
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        ratio("wins", col("positives").cast("double") * col("negatives")).alias(
            "auroc"
        ),
    )


def roc_curve(
    df: DataFrame, score_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute confusion counts and metrics per ``threshold``, predicting 1 at or above it."""
    counts = _count_per_score(df, score_col, by, weight)
    cumulative = add_running_totals(
        counts, [desc("threshold")], ["positives", "negatives"], by
    )
    confusion_counts = cumulative.selectExpr(
        *by,
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "overall_negatives - running_negatives AS tn",
        "overall_positives - running_positives AS fn",
    )
    return with_binary_metrics(confusion_counts)


def find_best_thresholds(df: DataFrame, score_col: str) -> dict[str, float | None]:
    """Return the best threshold for each of ``THRESHOLD_CRITERIA``, taking the highest on ties."""
    aggregates = (
        max_by("threshold", struct(expr(metric_sql), "threshold")).alias(criterion)
        for criterion, metric_sql in THRESHOLD_CRITERIA.items()
    )
    return roc_curve(df, score_col).agg(*aggregates).first().asDict()


def roc_auc(
    df: DataFrame, score_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auroc`` (null if a class is absent).

    Each range partition of scores is ranked independently and reduced to one row. Only those rows
    are merged in a single task.
    """
    segments = _to_tied_segments(_count_per_score(df, score_col, by, weight))
    partitioned = segments.repartitionByRange(*by, "threshold").withColumn(
        "range", spark_partition_id()
    )
    per_range = _merge_segments(partitioned, [*by, "range"], "threshold")
    return _compute_auc(_merge_segments(per_range, by, "range"), by)


def approximate_roc_aucs(
    df: DataFrame,
    score_cols: Sequence[str],
    weight: str | None = None,
    thresholds: int = 1000,
) -> DataFrame:
    """Approximate the ROC AUC of each score column, identified by ``feature`` in the result.

    A single pass summarises each label's scores as ``thresholds // 2`` evenly spaced approximate
    quantiles. The AUC error is at most 4 / ``thresholds`` for any score distribution.
    ``n_positive`` and ``n_negative`` are exact.
    """
    if thresholds < 2:
        raise ValueError(f"a curve needs a threshold for each label, not {thresholds}")
    n_quantiles = thresholds // 2
    # Pass the probabilities as one string to avoid hundreds of plan literals per score column.
    probabilities_csv = ",".join(
        str((i + 0.5) / n_quantiles) for i in range(n_quantiles)
    )
    probabilities = split(lit(probabilities_csv), ",").cast("array<double>")
    sketches = (
        struct(
            lit(score_col).alias("feature"),
            (count(score_col) * col("_copies")).alias("n_cases"),
            percentile_approx(
                col(score_col).cast("double"), probabilities, thresholds
            ).alias("points"),
        )
        for score_col in score_cols
    )
    # percentile_approx does not support weights, so build a separate sketch per distinct weight.
    merge_group = floor(spark_partition_id() / SKETCHES_PER_MERGE)
    weighted = df.withColumns({"_copies": case_count(weight), "_lane": merge_group})
    sketched = weighted.groupBy("label", "_copies", "_lane").agg(
        array(*sketches).alias("sketches")
    )
    # Each quantile gets the weight of its whole sketch, so track the true class counts separately.
    class_counts = {
        name: F.sum(col("n_cases") * is_member).over(Window.partitionBy("feature"))
        for name, is_member in (("ones", col("label")), ("zeros", 1 - col("label")))
    }
    quantiles = (
        sketched.select("label", inline("sketches"))
        .withColumns({**class_counts, "mass": col("n_cases").cast("double")})
        .withColumn("score", explode("points"))
    )
    aucs = roc_auc(quantiles, "score", ["feature", *class_counts], "mass")
    return aucs.selectExpr(
        "feature", "ones AS n_positive", "zeros AS n_negative", "auroc"
    )
