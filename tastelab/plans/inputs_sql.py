"""SQL fragments shared by the DuckDB reference queries.

The ``*_sql`` modules define each job's expected output, favouring readability over scalability.
The tests compare every job with its reference query; the jobs themselves never run these queries.
"""

from tastelab.sources.schemas import MOMENT_ATTRIBUTES

PLAYS = r"""(
    SELECT *, TRY_CAST(
        regexp_extract(play_count, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS BIGINT
    ) AS plays
    FROM triplets)"""

RATINGS = f"""(
    SELECT user_id, song_id, plays FROM {PLAYS}
    WHERE plays > 8 AND user_id IS NOT NULL AND song_id IS NOT NULL)"""

REPORTED_SONG = "trim(substr(raw_line, 9, 18), ' ')"
REPORTED_TRACK = "trim(substr(raw_line, 28, 18), ' ')"

MISMATCHED_SONGS = f"""(
    SELECT DISTINCT {REPORTED_SONG} AS song_id FROM mismatches WHERE {REPORTED_SONG} <> '')"""

FEATURE_COLUMNS = ", ".join(MOMENT_ATTRIBUTES)
FEATURE_NAMES = f"(SELECT unnest({list(MOMENT_ATTRIBUTES)}) AS feature)"

MOMENTS = f"""(
    SELECT trim(replace(raw_track_id, '''', ''), ' ') AS track_id,
           {", ".join(f"{name.lower()} AS {alias}" for alias, name in MOMENT_ATTRIBUTES.items())}
    FROM moment_features)"""

GENRE_TABLE = """(
    SELECT track_id, genre, top_genre, style
    FROM track_genres
    LEFT JOIN track_top_genres USING (track_id)
    LEFT JOIN track_styles USING (track_id))"""

LABELLED = f"""(
    SELECT *, CASE WHEN top_genre = 'Electronic' THEN 1 ELSE 0 END AS label
    FROM {MOMENTS} JOIN {GENRE_TABLE} USING (track_id))"""

RECORDS = """(
    SELECT line_id, feature_set,
           list_transform(string_split(raw_line, ','), lambda field: trim(field, ' ')) AS fields
    FROM feature_lines WHERE trim(raw_line, ' ') <> '')"""

NUMERIC_ATTRIBUTES = """(
    SELECT feature_set, attr_position, attr_name FROM attribute_catalogue
    WHERE attr_type IN ('NUMERIC', 'real'))"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

IDENTIFIED_RECORDS = f"""(
    SELECT line_id, feature_set,
           nullif(trim(replace(fields[last], '''', ''), ' '), '') AS track_id
    FROM {RECORDS}
    JOIN (SELECT feature_set, max(attr_position) AS last FROM attribute_catalogue GROUP BY 1)
    USING (feature_set))"""

TYPED_FIELDS = f"""(
    SELECT line_id, feature_set, attr_position, attr_name, fields[attr_position] AS text,
           CASE WHEN NOT regexp_full_match(text, '{NUMBER_PATTERN}') THEN NULL
                WHEN abs(TRY_CAST(text AS DOUBLE)) < 1e-10 THEN CAST(0 AS DECIMAL(18, 9))
                ELSE TRY_CAST(text AS DECIMAL(18, 9)) END AS value
    FROM {RECORDS} JOIN {NUMERIC_ATTRIBUTES} USING (feature_set))"""


def bucket(seed: int, *keys: str) -> str:
    """Build the SQL expression for a key's hash bucket."""
    digest = f"md5(concat_ws(':', '{seed}', {', '.join(keys)}))"
    return f"CAST('0x' || left({digest}, 8) AS BIGINT) % 1000"


def feature_values(table: str) -> str:
    """Build SQL that unpivots a table's non-null moment features into ``feature`` and ``value``."""
    return f"(UNPIVOT {table} ON {FEATURE_COLUMNS} INTO NAME feature VALUE value)"
