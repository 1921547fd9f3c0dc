"""DuckDB reference queries for the feature set jobs."""

from tastelab.plans.inputs_sql import (
    IDENTIFIED_RECORDS,
    NUMBER_PATTERN,
    NUMERIC_ATTRIBUTES,
    RECORDS,
    TYPED_FIELDS,
)
from tastelab.sources.schemas import MOMENT_ATTRIBUTES

CATALOGUE_SCHEMAS = """
SELECT feature_set, CAST(count(*) AS INTEGER) AS n_fields,
       list(attr_name ORDER BY attr_position) AS field_names,
       list(type ORDER BY attr_position) AS field_types, bool_and(type <> 'unknown') AS is_valid
FROM (SELECT *, CASE WHEN attr_type IN ('NUMERIC', 'real') THEN 'decimal(18,9)'
                     WHEN attr_type IN ('string', 'STRING') THEN 'string'
                     ELSE 'unknown' END AS type
      FROM attribute_catalogue)
GROUP BY 1
"""

FEATURE_LINE_WIDTH_CHECK = """
WITH declared AS (SELECT feature_set, count(*) AS n FROM attribute_catalogue GROUP BY 1),
     widths AS (
         SELECT feature_set,
                CASE WHEN trim(raw_line, ' ') = '' THEN 0
                     ELSE len(string_split(raw_line, ',')) END AS width
         FROM feature_lines)
SELECT feature_set, CAST(expected AS INTEGER) AS expected_fields, count(width) AS n_lines,
       count(*) FILTER (width = 0) AS n_blank,
       count(*) FILTER (width > 0 AND width < expected) AS n_short,
       count(*) FILTER (width > 0 AND width = expected) AS n_exact,
       count(*) FILTER (width > expected) AS n_long
FROM (SELECT *, coalesce(n, 0) AS expected FROM declared FULL JOIN widths USING (feature_set))
GROUP BY 1, 2
"""

TYPING_LOSS_REPORT = f"""
SELECT feature_set, attr_position, attr_name, count(*) FILTER (text <> '') AS n_present,
       count(*) FILTER (text <> '' AND value IS NULL) AS n_lost
FROM {NUMERIC_ATTRIBUTES} LEFT JOIN {TYPED_FIELDS} USING (feature_set, attr_position, attr_name)
GROUP BY ALL
"""

FEATURE_SET_COVERAGE = f"""
WITH records AS {IDENTIFIED_RECORDS}
SELECT feature_set, count(line_id) AS n_records, count(line_id) - count(track_id) AS n_without_id,
       count(DISTINCT track_id) AS n_tracks,
       (SELECT count(DISTINCT track_id) FROM records) - count(DISTINCT track_id) AS n_missing
FROM (SELECT DISTINCT feature_set FROM attribute_catalogue) LEFT JOIN records USING (feature_set)
GROUP BY 1
"""

DESCRIBE_FEATURE_SETS = f"""
SELECT feature_set, attr_position, attr_name, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM {NUMERIC_ATTRIBUTES} LEFT JOIN {TYPED_FIELDS} USING (feature_set, attr_position, attr_name)
GROUP BY ALL
"""

CORRELATED_FEATURE_PAIRS = f"""
WITH complete AS (
    SELECT * FROM {TYPED_FIELDS} QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY line_id))
SELECT a.feature_set, a.attr_position AS position_a, b.attr_position AS position_b,
       a.attr_name AS name_a, b.attr_name AS name_b, count(*) AS n_rows, corr(a.value, b.value) AS r
FROM complete a JOIN complete b ON a.line_id = b.line_id AND a.attr_position < b.attr_position
GROUP BY ALL
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(r) > 0.9
"""

_MOMENT_COLUMNS = ", ".join(
    f"max(value) FILTER (attr_name = '{attr_name}') AS {alias}"
    for alias, attr_name in MOMENT_ATTRIBUTES.items()
)
LOAD_MOMENT_FEATURES = f"""
SELECT line_id, track_id, {_MOMENT_COLUMNS}
FROM {IDENTIFIED_RECORDS} JOIN {TYPED_FIELDS} USING (line_id, feature_set)
WHERE feature_set = 'moments' GROUP BY 1, 2
"""

TYPED_RECORDS = f"""
SELECT line_id, feature_set, track_id,
       coalesce(list(value ORDER BY attr_position) FILTER (attr_position IS NOT NULL), [])
           AS feature_values
FROM {IDENTIFIED_RECORDS} LEFT JOIN {TYPED_FIELDS} USING (line_id, feature_set)
GROUP BY 1, 2, 3
"""

LOAD_FEATURE_SETS_TYPED = f"""
SELECT * FROM ({TYPED_RECORDS})
WHERE feature_set IN (SELECT feature_set FROM ({CATALOGUE_SCHEMAS}) WHERE is_valid)
"""

LOAD_FEATURE_SETS_INFERRED = f"""
SELECT feature_set, CAST(field_position AS INTEGER) AS field_position,
       CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '{NUMBER_PATTERN}|NaN')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_values, n_records
FROM (SELECT feature_set, n_records, unnest(fields) AS text,
             generate_subscripts(fields, 1) AS field_position
      FROM (SELECT *, count(*) OVER (PARTITION BY feature_set) AS n_records FROM {RECORDS}))
WHERE text <> '' GROUP BY ALL
"""

MERGE_FEATURE_SETS = f"""
WITH newest AS (
    SELECT track_id, feature_set, max(line_id) AS line_id FROM {IDENTIFIED_RECORDS}
    WHERE track_id IS NOT NULL GROUP BY 1, 2
), cells AS (
    SELECT track_id, n_sets, unnest(attributes, recursive := true)
    FROM (SELECT track_id, count(*) AS n_sets,
                 (SELECT list(a) FROM {NUMERIC_ATTRIBUTES} a SEMI JOIN feature_lines
                  USING (feature_set)) AS attributes
          FROM newest GROUP BY 1)
)
SELECT track_id, CAST(n_sets AS INTEGER) AS n_sets,
       list(value ORDER BY feature_set, attr_position) AS feature_values
FROM cells LEFT JOIN newest USING (track_id, feature_set)
LEFT JOIN {TYPED_FIELDS} USING (line_id, feature_set, attr_position)
GROUP BY 1, 2
"""
