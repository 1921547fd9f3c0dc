"""DuckDB SQL equivalents of the cleaning jobs."""

from tastelab.plans.inputs_sql import (
    MISMATCHED_SONGS,
    PLAYS,
    REPORTED_SONG,
    REPORTED_TRACK,
)

PARSE_MISMATCH_LINES = f"""
SELECT source, raw_line,
       nullif({REPORTED_SONG}, '') AS song_id,
       nullif({REPORTED_TRACK}, '') AS track_id,
       length({REPORTED_SONG}) = 18 AND length({REPORTED_TRACK}) = 18 AS is_complete
FROM (SELECT 'mismatches' AS source, raw_line FROM mismatches
      UNION ALL SELECT 'accepted_matches', raw_line FROM accepted_matches)
"""

VALIDATE_TRIPLETS = rf"""
SELECT *, CASE WHEN plays IS NOT NULL THEN NULL
               WHEN regexp_full_match(coalesce(play_count, ''), '[ \t\n\v\f\r]*')
               THEN 'missing_count' ELSE 'bad_count' END AS reject_reason
FROM {PLAYS}
"""

CLEAN_LISTENING_DATA = (
    f"SELECT * FROM triplets ANTI JOIN {MISMATCHED_SONGS} USING (song_id)"
)

CLEAN_TRIPLETS_KEEP_ACCEPTED = f"""
SELECT * FROM triplets ANTI JOIN (
    SELECT {REPORTED_SONG} AS song_id, {REPORTED_TRACK} FROM mismatches WHERE {REPORTED_SONG} <> ''
    EXCEPT SELECT {REPORTED_SONG}, {REPORTED_TRACK} FROM accepted_matches
) USING (song_id)
"""

MISMATCH_IMPACT = f"""
WITH reported AS (
    SELECT {REPORTED_SONG} AS song_id, count(*) AS n_reports FROM mismatches
    WHERE {REPORTED_SONG} <> '' GROUP BY 1
), played AS (
    SELECT song_id, count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users, sum(plays) AS plays
    FROM {PLAYS} GROUP BY 1
)
SELECT song_id, n_reports,
       song_id IN (SELECT {REPORTED_SONG} FROM accepted_matches) AS has_accepted,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_users, 0) AS n_users,
       CAST(coalesce(plays, 0) AS BIGINT) AS total_plays
FROM reported LEFT JOIN played USING (song_id)
"""

EXPORT_TRIPLETS_CSV = """
SELECT nullif(user_id, '') AS user_id, nullif(song_id, '') AS song_id,
       nullif(play_count, '') AS play_count
FROM triplets
"""
