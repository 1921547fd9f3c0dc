"""DuckDB reference queries for the genre jobs."""

from tastelab.plans.inputs_sql import FEATURE_COLUMNS, GENRE_TABLE, LABELLED, MOMENTS
from tastelab.sources.schemas import LABEL_TABLES

GENRE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, {label_col} AS category, count(*) AS n_rows,
               count(DISTINCT track_id) AS n_tracks
        FROM {table} GROUP BY 2""" for table, label_col in LABEL_TABLES.items()
)

DUPLICATE_TRACK_KEYS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, track_id, count(*) AS n_rows,
               count(DISTINCT [{value_cols}]) AS n_variants
        FROM {table} WHERE track_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""
    for source, table, value_cols in [
        ("moment_features", MOMENTS, FEATURE_COLUMNS),
        *((table, table, label_col) for table, label_col in LABEL_TABLES.items()),
    ]
)

GENRE_JOIN_COVERAGE = f"""
SELECT f IS NOT NULL AS has_features, g IS NOT NULL AS has_genre, t IS NOT NULL AS has_top_genre,
       s IS NOT NULL AS has_style, count(*) AS n_tracks
FROM (SELECT DISTINCT track_id, 1 AS f FROM {MOMENTS})
FULL JOIN (SELECT DISTINCT track_id, 1 AS g FROM track_genres) USING (track_id)
FULL JOIN (SELECT DISTINCT track_id, 1 AS t FROM track_top_genres) USING (track_id)
FULL JOIN (SELECT DISTINCT track_id, 1 AS s FROM track_styles) USING (track_id)
WHERE track_id IS NOT NULL GROUP BY ALL
"""

BUILD_GENRE_TABLE = f"SELECT * FROM {GENRE_TABLE}"

BUILD_LABELLED_TRACKS = f"""
SELECT track_id, sd1, sd5, a1, a2, a5, genre, top_genre, label FROM {LABELLED}
"""

CLASS_IMBALANCE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, avg(label) AS positive_share
FROM {LABELLED}
"""

GENRE_LABEL_INDEX = f"""
SELECT top_genre,
       CAST(row_number() OVER (ORDER BY count(*) DESC, top_genre) - 1 AS INTEGER) AS label,
       count(*) AS n_rows
FROM {LABELLED} WHERE top_genre IS NOT NULL GROUP BY 1
"""
