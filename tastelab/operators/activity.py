"""Summaries of listening triplets: totals, distinct songs, extremes and thresholds.

IDs are compared exactly, and null is treated as a separate ID when grouping. Rows for hot user or
song keys are always partially aggregated in each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tastelab.frames import create_local_dataframe, union_all
from tastelab.functions.aggregates import count_distinct_with_null, total
from tastelab.functions.numbers import ratio
from tastelab.operators.listening import filter_valid_triplets, with_plays
from tastelab.operators.ordering import top_n
from tastelab.operators.skew import aggregate_per_key
from tastelab.operators.statistics import aggregate_by_each_key
from tastelab.storage import materialize

# Extra candidates, beyond the top n by row count, to check when ranking users by distinct songs.
SPARE_CANDIDATES = 200


def compute_play_totals(plays: DataFrame, key: str) -> DataFrame:
    """Return ``total_plays`` and ``n_rows`` for each value of ``key``."""
    return plays.groupBy(key).agg(
        F.sum("plays").alias("total_plays"), count("*").alias("n_rows")
    )


def aggregate_pairs(
    df: DataFrame, *aggregates: Column, keys_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate by user and song. All pairs for a non-skewed user end up in one partition."""

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy("user_id", "song_id").agg(*aggregates)

    return aggregate_per_key(df, "user_id", aggregate, keys_like)


def count_songs(triplets: DataFrame) -> DataFrame:
    """Return ``n_songs`` per user using a plain aggregation that also supports streaming."""
    pairs = triplets.select("user_id", "song_id").dropDuplicates()
    return pairs.groupBy("user_id").agg(count("*").alias("n_songs"))


def distinct_songs_per_user(triplets: DataFrame) -> DataFrame:
    """Return ``n_songs`` per user, shuffling the rows of non-skewed users only once."""
    return aggregate_per_key(triplets, "user_id", count_songs)


def add_top_n_aggregate(
    df: DataFrame, top_keys: DataFrame, key: str, aggregate: Column
) -> DataFrame:
    """Add an aggregate of the matching rows in ``df`` to ``top_keys``, a small ``top_n`` result."""
    matched = df.withColumnRenamed(key, "_key").join(
        broadcast(top_keys), col("_key").eqNullSafe(col(key))
    )
    return matched.groupBy(*top_keys.columns).agg(aggregate)


def top_users_by_distinct_songs(
    triplets: DataFrame, n: int, row_counts: DataFrame | None = None
) -> DataFrame:
    """Return ``rank_no``, ``user_id`` and ``n_songs`` for the top ``n`` users by distinct songs.

    A user's row count is an upper bound on their distinct songs, so only the most active users are
    counted first. All pairs are shuffled and counted only if another user could still reach the top
    ``n``. Pass ``row_counts`` with each user's precomputed ``n_rows`` to save a scan.
    """
    n_candidates = n + SPARE_CANDIDATES
    if row_counts is None:
        row_counts = triplets.groupBy("user_id").agg(count("*").alias("n_rows"))
    most_active = top_n(row_counts, [desc("n_rows"), "user_id"], n_candidates).drop(
        "rank_no"
    )
    song_counts = add_top_n_aggregate(
        triplets,
        most_active,
        "user_id",
        count_distinct_with_null("song_id").alias("n_songs"),
    )
    candidates = song_counts.collect()

    upper_bound = min((user.n_rows for user in candidates), default=0)
    n_above_bound = sum(user.n_songs > upper_bound for user in candidates)
    if len(candidates) < n_candidates or n_above_bound >= n:
        users = create_local_dataframe(
            triplets.sparkSession, candidates, song_counts.schema
        ).drop("n_rows")
    else:
        users = distinct_songs_per_user(triplets)
    return top_n(users, [desc("n_songs"), "user_id"], n)


def find_extreme_play_counts(plays: DataFrame, n: int) -> DataFrame:
    """Return the top and bottom ``n`` rows by numeric ``plays`` and by the ``play_count`` string.

    A scan of just the count columns finds up to ``n`` values for each of the four rankings. One
    full scan then selects the matching rows, and each task emits at most ``n`` rows per ranking.
    """
    sort_columns = {"numeric": "plays", "text": "play_count"}
    copies = explode(sequence(lit(1), least("count", lit(n))))
    counts = plays.groupBy("plays", "play_count").count().withColumn("copy", copies)
    top_values = union_all(
        top_n(counts, [sort_fn(column)], n).selectExpr(
            f"'{sort_by}' AS sort_by",
            f"'{direction}' AS direction",
            f"string({column}) AS value",
            "rank_no",
        )
        for sort_by, column in sort_columns.items()
        for direction, sort_fn in (("asc", asc), ("desc", desc))
    )
    value_ranks = top_values.groupBy("sort_by", "direction", "value").agg(
        F.min("rank_no").alias("place")
    )

    stack_args = ", ".join(
        f"'{name}', string({column})" for name, column in sort_columns.items()
    )
    candidates = plays.selectExpr(
        "*", f"stack(2, {stack_args}) AS (sort_by, value)"
    ).join(broadcast(value_ranks), ["sort_by", "value"])
    rank_window = Window.partitionBy("sort_by", "direction").orderBy(
        "place", *plays.columns
    )
    ranked = candidates.withColumn("rank_no", row_number().over(rank_window))
    top_rows = ranked.filter(col("rank_no") <= n)
    return top_rows.select("sort_by", "direction", "rank_no", *plays.columns)


def _aggregate_by_user_and_by_song(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Column, Column]:
    """Return one aggregated row per user and per song, plus a predicate to select each kind."""
    entities = aggregate_by_each_key(
        df, {"user": "user_id", "song": "song_id"}, *aggregates
    )
    return entities, col("kind") == "user", col("kind") == "song"


def profile_triplets(triplets: DataFrame) -> DataFrame:
    """Return a one-row profile: counts, the top user by distinct songs and play count extremes."""
    entities, is_user, is_song = _aggregate_by_user_and_by_song(
        with_plays(triplets), count("*").alias("n_rows"), F.sum("plays").alias("plays")
    )
    entities = materialize(entities)
    row_counts = entities.filter(is_user).select("user_id", "n_rows")
    _, top_user, top_user_songs = top_users_by_distinct_songs(
        triplets, 1, row_counts
    ).first() or (None, None, None)
    user_plays = when(is_user, col("plays"))
    song_plays = when(is_song, col("plays"))
    return entities.agg(
        total("n_rows", is_user).alias("n_rows"),
        count_if(is_user).alias("n_users"),
        count_if(is_song).alias("n_songs"),
        lit(top_user).cast("string").alias("top_user_id"),
        lit(top_user_songs).cast("bigint").alias("top_user_songs"),
        F.sum(user_plays).alias("total_plays"),
        F.min(user_plays).alias("min_user_plays"),
        F.min(song_plays).alias("min_song_plays"),
        F.max(song_plays).alias("max_song_plays"),
    )


def compute_threshold_funnel(
    triplets: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Report rows, users, songs, pairs, plays and density for valid rows and above each threshold.

    All stages share one shuffle of the user-song pairs.
    """
    stage_filters = {"all": lit(True)} | {
        f"over_{n}": col("plays") > n for n in sorted(thresholds)
    }
    stages = range(len(stage_filters))
    pairs = aggregate_pairs(
        filter_valid_triplets(triplets),
        *(
            count_if(cond).alias(f"rows_{i}")
            for i, cond in enumerate(stage_filters.values())
        ),
        *(
            total("plays", cond).alias(f"plays_{i}")
            for i, cond in enumerate(stage_filters.values())
        ),
        keys_like=triplets,
    )
    entities, is_user, is_song = _aggregate_by_user_and_by_song(
        pairs,
        *(count_if(col(f"rows_{i}") > 0).alias(f"pairs_{i}") for i in stages),
        *(F.sum(f"rows_{i}").alias(f"rows_{i}") for i in stages),
        *(F.sum(f"plays_{i}").alias(f"plays_{i}") for i in stages),
    )
    summaries = [
        struct(
            lit(name).alias("stage"),
            total(f"rows_{i}", is_user).alias("n_rows"),
            count_if(is_user & (col(f"rows_{i}") > 0)).alias("n_users"),
            count_if(is_song & (col(f"rows_{i}") > 0)).alias("n_songs"),
            total(f"pairs_{i}", is_user).alias("n_pairs"),
            total(f"plays_{i}", is_user).alias("total_plays"),
        )
        for i, name in enumerate(stage_filters)
    ]
    funnel = entities.agg(array(*summaries).alias("stages")).select(inline("stages"))
    n_possible_pairs = col("n_users").cast("double") * col("n_songs")
    return funnel.withColumn("density", ratio("n_pairs", n_possible_pairs))
