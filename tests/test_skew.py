"""Test hot key detection and that skew-aware aggregation matches plain aggregation."""

import pytest
from pyspark.sql.functions import col, count, expr, when

from tastelab.frames import create_local_dataframe
from tastelab.operators import activity, skew
from tastelab.plans.listening import songs_per_user, user_activity_histogram
from tastelab.plans.quality import repeated_listening_pairs
from tests import made_up
from tests.comparing import get_physical_plan, collect_sorted_rows


def make_skewed_listens(spark, hot_user):
    """Build six rows for each of 60 users (some duplicated), plus 360 rows for ``hot_user``."""
    user = when(col("id") % 2 == 0, expr("string(id div 2 % 60)")).otherwise(hot_user)
    song = expr("nullif(string(pmod(hash(id), 9)), '0')")
    return spark.range(720, numPartitions=16).select(
        user.alias("user_id"), song.alias("song_id")
    )


@pytest.mark.parametrize("hot_user", ["guest", None])
def test_hot_key_maps_to_table_where_it_is_most_frequent(spark, as_if_large, hot_user):
    df = make_skewed_listens(spark, hot_user)
    assert skew.hot_keys([df.limit(100), df], "user_id") == {hot_user: 1}
    assert skew.hot_keys([df.limit(0)], "user_id") == {}


@pytest.mark.parametrize("values", [[], ["a"], [None], ["a", None]])
def test_null_safe_isin_never_returns_null(spark, values):
    keys_df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "key string")
    membership = dict(
        keys_df.withColumn("answer", skew.null_safe_isin("key", values)).collect()
    )
    assert membership == {key: key in values for key in ("a", "b", None)}


@pytest.mark.parametrize("max_hot_keys", [1, 1000])
@pytest.mark.parametrize("hot_user", ["guest", None])
def test_aggregate_per_key_matches_plain_aggregation(
    spark, as_if_large, monkeypatch, hot_user, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    df = make_skewed_listens(spark, hot_user)
    counts_df = skew.aggregate_per_key(df, "user_id", activity.count_songs)
    assert ("Union" in get_physical_plan(counts_df)) == (max_hot_keys > 1)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        activity.count_songs(df)
    )


def test_unskewed_keys_are_shuffled_once(spark, as_if_large):
    df = make_skewed_listens(spark, "guest").filter("user_id <> 'guest'")
    assert get_physical_plan(activity.count_songs(df)).count("Exchange") == 2
    assert (
        get_physical_plan(activity.distinct_songs_per_user(df)).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("spare", "counts_everyone"), [(0, True), (3, True), (4, False), (9, False)]
)
def test_top_users_rank_by_distinct_songs_not_row_count(
    spark, monkeypatch, spare, counts_everyone
):
    histories = {
        "loop": [1] * 30,
        "jukebox": [1, 2] * 9,
        "tied": [*range(6), 0],
        None: range(6),
    }
    histories |= {"wide": range(8), "quiet": range(3), "quieter": range(2)}
    rows = [(user, song) for user, songs in histories.items() for song in songs]
    full_count_calls = []
    original_count = activity.distinct_songs_per_user
    monkeypatch.setattr(activity, "SPARE_CANDIDATES", spare)
    monkeypatch.setattr(
        activity,
        "distinct_songs_per_user",
        lambda df: full_count_calls.append(1) or original_count(df),
    )
    top_users_df = activity.top_users_by_distinct_songs(
        create_local_dataframe(spark, rows, "user_id string, song_id int"), 2
    )
    assert collect_sorted_rows(top_users_df) == [(1, "wide", 8), (2, None, 6)]
    assert bool(full_count_calls) == counts_everyone


@pytest.mark.parametrize(
    ("size", "n_tasks"), [(2**30, 256), (6 * 2**30, 1536), (2**63 - 1, 8)]
)
def test_partition_count_scales_with_table_size(spark, monkeypatch, size, n_tasks):
    monkeypatch.setattr(skew, "estimated_bytes", lambda _: size)
    pairs_df = activity.aggregate_pairs(make_skewed_listens(spark, "guest"), count("*"))
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(pairs_df)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (repeated_listening_pairs, [("u", "a", 2, 1, 2)]),
        (songs_per_user, [(None, 1), ("u", 2)]),
    ],
)
def test_pair_jobs_repartition_based_on_table_size(
    spark, monkeypatch, tmp_path, job, expected
):
    monkeypatch.setattr(skew, "estimated_bytes", lambda _: 80 * 2**20)
    plays = [("u", "a", "1"), ("u", "a", "2"), ("u", "b", "3"), (None, "a", "4")]
    result = job(spark, made_up.write_tables(tmp_path, triplets=plays))
    assert ", 20), REPARTITION_BY_NUM" in get_physical_plan(result)
    assert collect_sorted_rows(result) == expected


def test_activity_histogram_repartitions_based_on_table_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "estimated_bytes", lambda _: 80 * 2**20)
    captured_dfs = []
    original_count = activity.count_songs
    monkeypatch.setattr(
        activity,
        "count_songs",
        lambda df: captured_dfs.append(df) or original_count(df),
    )
    plays = [("u", "a", "1"), ("u", "a", "2"), ("u", "b", "3"), (None, "a", "4")]
    histogram_df = user_activity_histogram(
        spark, made_up.write_tables(tmp_path, triplets=plays)
    )
    assert collect_sorted_rows(histogram_df) == [(1, 1, 2), (2, 1, 1)]
    assert ", 20), REPARTITION_BY_NUM" in get_physical_plan(captured_dfs[0])
