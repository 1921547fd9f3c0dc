"""DuckDB reference queries for the data quality checks."""

from tastelab.plans.inputs_sql import (
    IDENTIFIED_RECORDS,
    MOMENTS,
    PLAYS,
    REPORTED_SONG,
    REPORTED_TRACK,
)

ID_FORMAT_REPORT = f"""
WITH ids(source, id_column, id) AS (
    SELECT 'triplets', 'user_id', user_id FROM triplets
    UNION ALL SELECT 'triplets', 'song_id', song_id FROM triplets
    UNION ALL SELECT 'track_genres', 'track_id', track_id FROM track_genres
    UNION ALL SELECT 'track_top_genres', 'track_id', track_id FROM track_top_genres
    UNION ALL SELECT 'track_styles', 'track_id', track_id FROM track_styles
    UNION ALL SELECT 'moment_features', 'track_id', track_id FROM {MOMENTS}
    UNION ALL SELECT 'feature_lines', 'track_id', track_id FROM {IDENTIFIED_RECORDS}
    UNION ALL SELECT 'mismatches', 'song_id', {REPORTED_SONG} FROM mismatches
    UNION ALL SELECT 'mismatches', 'track_id', {REPORTED_TRACK} FROM mismatches
    UNION ALL SELECT 'accepted_matches', 'song_id', {REPORTED_SONG} FROM accepted_matches
    UNION ALL SELECT 'accepted_matches', 'track_id', {REPORTED_TRACK} FROM accepted_matches
), formats(id_column, pattern) AS (
    VALUES ('user_id', '[0-9a-f]{{40}}'),
           ('song_id', 'SO[0-9A-Z]{{16}}'),
           ('track_id', 'TR[0-9A-Z]{{16}}')
)
SELECT source, id_column,
       CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'missing'
            WHEN regexp_full_match(id, pattern) THEN 'well_formed'
            WHEN regexp_full_match(trim(id, ' '), pattern, 'i') THEN 'padded_or_miscased'
            ELSE 'malformed' END AS verdict,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT *, count(*) AS n FROM ids GROUP BY ALL) JOIN formats USING (id_column)
GROUP BY ALL
"""

REPEATED_LISTENING_PAIRS = f"""
SELECT user_id, song_id, count(*) AS n_rows, min(plays) AS min_plays, max(plays) AS max_plays
FROM {PLAYS} WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""
