"""DuckDB SQL equivalent of the ``prepare_study_tables`` result."""

from tastelab.plans.cleaning_sql import CLEAN_LISTENING_DATA
from tastelab.plans.inputs_sql import GENRE_TABLE, LABELLED, MISMATCHED_SONGS, RATINGS

PREPARE_STUDY_TABLES = f"""
SELECT 'mismatched_songs' AS stage, count(*) AS n_rows FROM {MISMATCHED_SONGS}
UNION ALL SELECT 'clean_triplets', count(*) FROM ({CLEAN_LISTENING_DATA})
UNION ALL SELECT 'ratings', count(*) FROM {RATINGS}
UNION ALL SELECT 'genre_table', count(*) FROM {GENRE_TABLE}
UNION ALL SELECT 'labelled_tracks', count(*) FROM {LABELLED}
"""
