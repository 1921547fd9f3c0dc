"""DuckDB reference queries for the listening profile and ranking jobs."""

from tastelab.plans.inputs_sql import MISMATCHED_SONGS, PLAYS
from tastelab.plans.listening import GUEST_ACCOUNT


def _build_play_totals_sql(group_key: str, condition: str) -> str:
    return f"""
    SELECT {group_key}, CAST(sum(plays) AS BIGINT) AS total_plays, count(*) AS n_rows
    FROM {PLAYS} WHERE {condition} GROUP BY 1"""


def _build_top_n_sql(n: int, columns: str, source: str, order_by: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS rank_no, {columns}
    FROM ({source}) QUALIFY rank_no <= {n}"""


SONGS_PER_USER = (
    "SELECT user_id, count(DISTINCT [song_id]) AS n_songs FROM triplets GROUP BY 1"
)
PLAYS_PER_SONG = _build_play_totals_sql("song_id", "plays IS NOT NULL")
PLAYS_PER_USER = _build_play_totals_sql("user_id", "plays IS NOT NULL")
FREQUENT_PLAYS = f"SELECT user_id, song_id, plays FROM {PLAYS} WHERE plays > 5"
FREQUENT_PLAYS_PER_USER = _build_play_totals_sql("user_id", "plays > 5")

MOST_VARIED_LISTENERS = _build_top_n_sql(
    20, "*", SONGS_PER_USER, "n_songs DESC, user_id NULLS FIRST"
)
TOP_SONGS_BY_PLAYS = _build_top_n_sql(
    10, "song_id, total_plays", PLAYS_PER_SONG, "total_plays DESC, song_id NULLS FIRST"
)
LEAST_PLAYED_SONGS = _build_top_n_sql(
    10, "song_id, total_plays", PLAYS_PER_SONG, "total_plays, song_id NULLS FIRST"
)
LEAST_ACTIVE_USERS = _build_top_n_sql(
    10, "user_id, total_plays", PLAYS_PER_USER, "total_plays, user_id NULLS FIRST"
)
LEAST_ACTIVE_FREQUENT_LISTENERS = _build_top_n_sql(
    20,
    "user_id, total_plays",
    FREQUENT_PLAYS_PER_USER,
    "total_plays, user_id NULLS FIRST",
)
TOP_CLEAN_SONGS = _build_top_n_sql(
    10,
    "*",
    f"""SELECT song_id, CAST(sum(plays) AS BIGINT) AS total_plays,
               count(DISTINCT [user_id]) AS n_users
        FROM {PLAYS} ANTI JOIN {MISMATCHED_SONGS} USING (song_id) WHERE plays > 8 GROUP BY 1""",
    "total_plays DESC, song_id NULLS FIRST",
)

_TIE_BREAKERS = "user_id NULLS FIRST, song_id NULLS FIRST, play_count"
EXTREME_PLAY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{sort_by}' AS sort_by, '{direction}' AS direction, *
        FROM ({_build_top_n_sql(10, "*", f"FROM {PLAYS} WHERE plays > 5", f"{sort_key} {direction}, {_TIE_BREAKERS}")})"""
    for sort_by, sort_key in (("numeric", "plays"), ("text", "play_count"))
    for direction in ("asc", "desc")
)

LISTENING_PROFILE = f"""
WITH top AS (SELECT * FROM ({MOST_VARIED_LISTENERS}) WHERE rank_no = 1),
     users AS ({PLAYS_PER_USER}), songs AS ({PLAYS_PER_SONG})
SELECT count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users,
       count(DISTINCT [song_id]) AS n_songs,
       (SELECT user_id FROM top) AS top_user_id,
       (SELECT n_songs FROM top) AS top_user_songs,
       (SELECT CAST(sum(total_plays) AS BIGINT) FROM users) AS total_plays,
       (SELECT min(total_plays) FROM users) AS min_user_plays,
       (SELECT min(total_plays) FROM songs) AS min_song_plays,
       (SELECT max(total_plays) FROM songs) AS max_song_plays
FROM triplets
"""

USER_DISTINCT_SONGS = f"""
SELECT '{GUEST_ACCOUNT}' AS user_id, count(*) AS n_rows, count(DISTINCT [song_id]) AS n_songs
FROM triplets WHERE triplets.user_id = '{GUEST_ACCOUNT}'
"""

USER_ACTIVITY_HISTOGRAM = f"""
SELECT n_songs, count(*) AS n_users,
       CAST(sum(count(*)) OVER (ORDER BY n_songs DESC) AS BIGINT) AS n_users_at_least
FROM ({SONGS_PER_USER}) GROUP BY 1
"""

PLAY_THRESHOLD_FUNNEL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users,
               count(DISTINCT [song_id]) AS n_songs, count(DISTINCT [user_id, song_id]) AS n_pairs,
               CAST(coalesce(sum(plays), 0) AS BIGINT) AS total_plays,
               n_pairs / nullif(n_users * n_songs, 0) AS density
        FROM {PLAYS} WHERE plays {condition}"""
    for stage, condition in (
        ("all", "IS NOT NULL"),
        ("over_5", "> 5"),
        ("over_8", "> 8"),
    )
)

SONG_POPULARITY_HISTOGRAM = f"""
SELECT total_plays - (total_plays % 50 + 50) % 50 AS bin_start, count(*) AS n_songs,
       CAST(sum(total_plays) AS BIGINT) AS total_plays
FROM ({PLAYS_PER_SONG}) GROUP BY 1
"""

SONG_POPULARITY_CURVE = f"""
SELECT song_id, row_number() OVER ranking AS rank_no, total_plays,
       CAST(sum(total_plays) OVER ranking AS BIGINT) AS cumulative_plays,
       sum(total_plays) OVER ranking / nullif(sum(total_plays) OVER (), 0) AS cumulative_share
FROM ({PLAYS_PER_SONG})
WINDOW ranking AS (ORDER BY total_plays DESC, song_id NULLS FIRST)
"""
