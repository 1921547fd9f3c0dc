"""DuckDB reference queries for the evaluation jobs."""

from tastelab.plans.inputs_sql import FEATURE_NAMES, LABELLED, feature_values

_GENRE_PAIRS = """(
    SELECT top_genre, genre FROM track_top_genres JOIN track_genres USING (track_id)
    WHERE top_genre IS NOT NULL AND genre IS NOT NULL)"""

FEATURE_ROC_AREA = f"""
WITH ranked AS (
    SELECT feature, label,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM {feature_values(LABELLED)})
SELECT feature, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auroc
FROM {FEATURE_NAMES} LEFT JOIN ranked USING (feature) GROUP BY 1
"""

ROC_THRESHOLD_SWEEP = f"""
SELECT *, tp / nullif(tp + fp, 0) AS pos_precision, tp / nullif(tp + fn, 0) AS pos_recall,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM (SELECT DISTINCT sd1 AS threshold,
             count(*) FILTER (label = 1) OVER (ORDER BY sd1 DESC) AS tp,
             count(*) FILTER (label = 0) OVER (ORDER BY sd1 DESC) AS fp,
             count(*) FILTER (label = 0) OVER () - fp AS tn,
             count(*) FILTER (label = 1) OVER () - tp AS fn
      FROM {LABELLED} WHERE sd1 IS NOT NULL)
"""

BINARY_CONFUSION_METRICS = " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor,
               count(*) FILTER (label = 1 AND says) AS tp,
               count(*) FILTER (label = 0 AND says) AS fp,
               count(*) FILTER (label = 0 AND NOT says) AS tn,
               count(*) FILTER (label = 1 AND NOT says) AS fn,
               tp / nullif(tp + fp, 0) AS pos_precision, tp / nullif(tp + fn, 0) AS pos_recall,
               (tp + tn) / nullif(count(*), 0) AS accuracy
        FROM (SELECT label, {prediction_expr} AS says FROM {LABELLED})"""
    for predictor, prediction_expr in (
        ("rule", "coalesce(sd1 > 0.3, false)"),
        ("never", "false"),
    )
)

MAJORITY_BASELINE = " UNION ALL ".join(
    f"""SELECT '{task}' AS task, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
               first(class ORDER BY n DESC, class) AS majority_class, max(n) / sum(n) AS accuracy,
               accuracy * accuracy AS weighted_precision, accuracy AS weighted_recall
        FROM (SELECT {label_expr} AS class, count(*) AS n FROM {LABELLED} GROUP BY 1)
        WHERE class IS NOT NULL"""
    for task, label_expr in (
        ("binary", "CAST(label AS VARCHAR)"),
        ("genre", "top_genre"),
    )
)

GENRE_CONFUSION_MATRIX = f"""
SELECT top_genre, genre, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY top_genre) AS share_of_true,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share_of_predicted
FROM {_GENRE_PAIRS} GROUP BY 1, 2
"""

MULTICLASS_WEIGHTED_METRICS = f"""
SELECT count(*) AS n_cases, count(DISTINCT top_genre) AS n_classes,
       avg(CAST(top_genre = cases.genre AS INTEGER)) AS accuracy,
       avg(coalesce(share_of_predicted, 0)) AS weighted_precision,
       avg(coalesce(share_of_true, 0)) AS weighted_recall
FROM {_GENRE_PAIRS} cases
LEFT JOIN (SELECT * FROM ({GENRE_CONFUSION_MATRIX}) WHERE top_genre = genre) USING (top_genre)
"""
