"""DuckDB reference query for the song similarity job."""

from tastelab.plans.inputs_sql import RATINGS

SIMILAR_SONGS = f"""
WITH listens AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS n_listeners
    FROM (SELECT DISTINCT user_id, song_id FROM {RATINGS})),
candidates AS (
    SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS n_shared,
           count(*) / (a.n_listeners + b.n_listeners - count(*)) AS similarity
    FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.n_listeners, b.n_listeners
    HAVING count(*) >= 2)
SELECT song_id, row_number() OVER best_first AS rank_no, similar_song_id, n_shared, similarity
FROM candidates
WINDOW best_first AS (PARTITION BY song_id ORDER BY similarity DESC, similar_song_id)
QUALIFY rank_no <= 10
"""
