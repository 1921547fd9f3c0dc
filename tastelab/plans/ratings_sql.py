"""DuckDB reference queries for the rating jobs."""

from tastelab.plans.inputs_sql import RATINGS, bucket

INDEXED_RATINGS = f"""
SELECT user_id, song_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY song_id) - 1 AS song_index, plays
FROM {RATINGS}
"""

RATING_BASELINE_RMSE = " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor, count(*) AS n_test, count(prediction) AS n_scored,
               sqrt(avg((plays - prediction) ** 2)) AS rmse
        FROM (SELECT *, avg(plays) FILTER (is_train) OVER ({window_spec}) AS prediction
              FROM (SELECT *, {bucket(12345, "user_id", "song_id")} < 800 AS is_train
                    FROM {RATINGS}))
        WHERE NOT is_train"""
    for predictor, window_spec in (
        ("global_mean", ""),
        ("song_mean", "PARTITION BY song_id"),
        ("user_mean", "PARTITION BY user_id"),
    )
)
