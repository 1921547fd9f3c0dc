"""Jobs that profile and rank listeners and songs.

Play counts are integers stored as strings. Rows with an unparseable count are skipped wherever
plays are used; zero and negative counts are summed as usual. A null id counts as one distinct user
or song. Rankings start at 1 in ``rank_no`` and break ties by id, nulls first, so they are
deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    raise_error,
    when,
    xxhash64,
)

from tastelab.frames import create_local_dataframe
from tastelab.functions.aggregates import count_distinct_with_null
from tastelab.operators import activity, listening
from tastelab.operators.listening import FREQUENT_PLAYS, RATING_PLAYS, ReportLayout
from tastelab.operators.ordering import add_running_totals, top_n
from tastelab.operators.statistics import (
    aggregate_by_each_key,
    count_distinct_values,
    compute_histogram,
    percentiles,
)
from tastelab.sources.tables import read_table

__all__ = [
    "approx_listeners_per_song",
    "approx_play_quantiles",
    "extreme_play_counts",
    "frequent_plays",
    "frequent_plays_per_user",
    "least_active_frequent_listeners",
    "least_active_users",
    "least_played_songs",
    "listening_profile",
    "most_varied_listeners",
    "play_threshold_funnel",
    "plays_per_song",
    "plays_per_user",
    "song_popularity_curve",
    "song_popularity_histogram",
    "songs_per_user",
    "top_clean_songs",
    "top_songs_by_plays",
    "user_activity_histogram",
    "user_distinct_songs",
]

# Shared by all anonymous listeners, which makes it by far the most active user.
GUEST_ACCOUNT = "9e579e579e579e579e579e579e579e579e579e57"
PLAY_PERCENTILES = (10, 25, 50, 75, 90, 99)


def _read_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triplets")


def listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the listening table: counts, top user by distinct songs, and min and max plays.

    Returns a single row that profiles a delivery before cleaning. The counts and the top user are
    computed over all rows, including those with an unparseable play count.
    """
    return activity.profile_triplets(_read_triplets(spark, data_dir))


def songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct songs per user.

    ``n_songs`` limits how much a recommender can learn about a user. Play counts are ignored.
    """
    return activity.distinct_songs_per_user(_read_triplets(spark, data_dir))


def most_varied_listeners(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Rank the users who played the most distinct songs.

    Useful for detecting shared accounts and bots, which rank at the top.
    """
    return activity.top_users_by_distinct_songs(_read_triplets(spark, data_dir), n)


def user_distinct_songs(
    spark: SparkSession, data_dir: str, *, user_id: str = GUEST_ACCOUNT
) -> DataFrame:
    """Count the rows and distinct songs of a single user.

    Always returns one row, with zero counts for an unknown user. The filter is pushed down to the
    Parquet scan.
    """
    user_triplets = _read_triplets(spark, data_dir).filter(col("user_id") == user_id)
    counts = count_distinct_values(user_triplets, {"n_songs": "song_id"})
    return counts.select(lit(user_id).alias("user_id"), "*")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of distinct songs per user, with reverse cumulative counts.

    ``n_users_at_least`` is the number of users who played at least ``n_songs`` distinct songs.
    """
    histogram = (
        songs_per_user(spark, data_dir)
        .groupBy("n_songs")
        .agg(count("*").alias("n_users"))
    )
    cumulative = add_running_totals(histogram, [desc("n_songs")], ["n_users"])
    return cumulative.selectExpr(
        "n_songs", "n_users", "running_n_users AS n_users_at_least"
    )


def plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plays per song.

    ``n_rows`` is the number of rows summed into ``total_plays``. Songs with no valid play count are
    omitted.
    """
    return activity.compute_play_totals(
        listening.filter_valid_triplets(_read_triplets(spark, data_dir)), "song_id"
    )


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plays per user.

    ``n_rows`` is the number of rows summed into ``total_plays``. Users with no valid play count are
    omitted.
    """
    return activity.compute_play_totals(
        listening.filter_valid_triplets(_read_triplets(spark, data_dir)), "user_id"
    )


def top_songs_by_plays(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Rank the most played songs.

    Uses the raw data; see ``top_clean_songs`` for the ranking after cleaning.
    """
    totals = plays_per_song(spark, data_dir).drop("n_rows")
    return top_n(totals, [desc("total_plays"), "song_id"], n)


def least_played_songs(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Rank the least played songs, to inspect the long tail before choosing a threshold."""
    return top_n(
        plays_per_song(spark, data_dir).drop("n_rows"), ["total_plays", "song_id"], n
    )


def least_active_users(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Rank the users with the fewest plays, to identify sparse listening histories."""
    return top_n(
        plays_per_user(spark, data_dir).drop("n_rows"), ["total_plays", "user_id"], n
    )


def frequent_plays(
    spark: SparkSession, data_dir: str, *, above: int = FREQUENT_PLAYS
) -> DataFrame:
    """Filter the listening table to rows with more than ``above`` plays."""
    return listening.filter_plays_above(_read_triplets(spark, data_dir), above).drop(
        "play_count"
    )


def frequent_plays_per_user(
    spark: SparkSession, data_dir: str, *, above: int = FREQUENT_PLAYS
) -> DataFrame:
    """Sum plays per user over rows with more than ``above`` plays."""
    return activity.compute_play_totals(
        frequent_plays(spark, data_dir, above=above), "user_id"
    )


def least_active_frequent_listeners(
    spark: SparkSession, data_dir: str, *, above: int = FREQUENT_PLAYS, n: int = 20
) -> DataFrame:
    """Rank the users with the fewest plays after dropping rows with low play counts.

    The threshold applies to each row before summing, so a user with no row above it is not ranked.
    """
    totals = frequent_plays_per_user(spark, data_dir, above=above).drop("n_rows")
    return top_n(totals, ["total_plays", "user_id"], n)


def top_clean_songs(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = RATING_PLAYS,
    n: int = 10,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Rank the most played songs after dropping mismatched songs and rows with low play counts.

    Distinct listeners are counted in a second scan for the top ``n`` songs only, which is far
    cheaper than shuffling every user-song pair.
    """
    plays = frequent_plays(spark, data_dir, above=above)
    mismatched = listening.mismatched_songs(
        read_table(spark, data_dir, "mismatches"), None, layout
    )
    totals = activity.compute_play_totals(plays, "song_id").join(
        mismatched, "song_id", "anti"
    )
    top_songs = top_n(totals.drop("n_rows"), [desc("total_plays"), "song_id"], n)
    listener_count = count_distinct_with_null("user_id").alias("n_users")
    return activity.add_top_n_aggregate(plays, top_songs, "song_id", listener_count)


def extreme_play_counts(
    spark: SparkSession, data_dir: str, *, above: int = FREQUENT_PLAYS, n: int = 10
) -> DataFrame:
    """List the lowest and highest play counts above a threshold, in numeric and string order.

    Sorting the raw string column gives lexicographic order, in which '100' precedes '6'.
    """
    plays = listening.filter_plays_above(_read_triplets(spark, data_dir), above)
    return activity.find_extreme_play_counts(plays, n)


def play_threshold_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: tuple[int, ...] = (FREQUENT_PLAYS, RATING_PLAYS),
) -> DataFrame:
    """Count the rows, users and songs that remain at each play threshold.

    Returns one row for the 'all' stage and one per 'over_<threshold>'. ``density`` is the populated
    fraction of the remaining user-song matrix, which determines how well it can be factorised.
    """
    return activity.compute_threshold_funnel(
        _read_triplets(spark, data_dir), thresholds
    )


def song_popularity_histogram(
    spark: SparkSession, data_dir: str, *, width: int = 50
) -> DataFrame:
    """Compute a histogram of total plays per song.

    Each bin covers ``[bin_start, bin_start + width)``, where ``bin_start`` is a multiple of
    ``width``. Empty bins are omitted.
    """
    bins = compute_histogram(plays_per_song(spark, data_dir), "total_plays", width)
    return bins.toDF("bin_start", "n_songs", "total_plays")


def song_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all songs by plays with their cumulative share, to show the long tail.

    ``cumulative_share`` is the fraction of all plays from a song and all higher-ranked songs.
    """
    songs = plays_per_song(spark, data_dir).selectExpr(
        "song_id", "total_plays", "1L AS songs"
    )
    ranked = add_running_totals(
        songs, [desc("total_plays"), "song_id"], ["songs", "total_plays"]
    )
    return ranked.selectExpr(
        "song_id",
        "running_songs AS rank_no",
        "total_plays",
        "running_total_plays AS cumulative_plays",
        "try_divide(running_total_plays, overall_total_plays) AS cumulative_share",
    )


def approx_listeners_per_song(
    spark: SparkSession, data_dir: str, *, precision: int = 12
) -> DataFrame:
    """Estimate distinct listeners per song with HyperLogLog to avoid shuffling all pairs.

    A sketch has up to ``2 ** precision`` registers; the default gives a relative error of about
    1.6%. Sketches stay sparse for songs with few listeners, so the long tail is cheap to shuffle.
    """
    user_hash = when(isnotnull("user_id"), xxhash64("user_id"))
    sketch = hll_sketch_agg(user_hash, precision)
    # An unmerged sketch's estimate depends on update order. Union the sketch with itself so the
    # estimate is independent of row order, partitioning and duplicates.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    by_song = _read_triplets(spark, data_dir).groupBy("song_id")
    return by_song.agg(count("*").alias("n_rows"), estimate.alias("approx_users"))


def approx_play_quantiles(
    spark: SparkSession, data_dir: str, *, pcts: tuple[int, ...] = PLAY_PERCENTILES
) -> DataFrame:
    """Compute percentiles of plays per row, song and user, to help choose play thresholds.

    Play counts have low cardinality, so a frequency table is both exact and cheaper than a quantile
    sketch. Totals that overflow 64 bits are ranked normally; the job fails only if a requested
    percentile overflows.
    """
    plays = listening.filter_valid_triplets(_read_triplets(spark, data_dir)).withColumn(
        "row_plays", col("plays")
    )
    group_keys = {"row": "row_plays", "song": "song_id", "user": "user_id"}
    total_plays = F.sum(col("plays").cast("decimal(38,0)")).alias("summed")
    totals = aggregate_by_each_key(
        plays, group_keys, count("*").alias("n_rows"), total_plays
    )
    frequencies = totals.groupBy(
        col("kind").alias("population"), coalesce("row_plays", "summed").alias("value")
    ).agg(F.sum(when(col("kind") == "row", col("n_rows")).otherwise(1)).alias("n"))
    requested_pcts = create_local_dataframe(
        spark,
        [(name, pct) for name in group_keys for pct in pcts],
        "population string, pct int",
    )
    overflow_error = raise_error(
        format_string("a percentile of %s plays exceeds 64 bits", "value")
    )
    plays = coalesce(col("value").try_cast("bigint"), overflow_error)
    computed_pcts = (
        percentiles(frequencies, "population", pcts)
        .withColumn("plays", plays)
        .drop("value")
    )
    return requested_pcts.join(computed_pcts, requested_pcts.columns, "left").fillna(
        0, "n_values"
    )
