"""DuckDB reference queries for the hash-based splitting and sampling jobs."""

from tastelab.plans.inputs_sql import LABELLED, bucket

HASH_SPLIT_TRACKS = f"""
SELECT track_id, label,
       CASE WHEN {bucket(5, "track_id")} < 750 THEN 'train' ELSE 'test' END AS binary_split,
       CASE WHEN {bucket(100, "track_id")} < 700 THEN 'train' ELSE 'test' END AS genre_split
FROM {LABELLED}
"""

HASH_HALF_SAMPLE = f"""
SELECT track_id, sd1, sd5, a1, a2, a5, label FROM {LABELLED} WHERE {bucket(1, "track_id")} < 500
"""

HASH_UNDERSAMPLE_MAJORITY = f"""
SELECT track_id, sd1, sd5, a1, a2, a5, label
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS class_size FROM {LABELLED})
QUALIFY {bucket(1, "track_id")} * class_size < 1000 * min(class_size) OVER ()
"""
