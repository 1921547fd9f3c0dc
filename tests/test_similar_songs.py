"""Test similar songs against brute-force Jaccard similarity of listener sets, on synthetic data."""

import random
import re
from collections import defaultdict

import pytest

from tastelab.frames import create_local_dataframe
from tastelab.operators import overlap
from tastelab.plans.similarity import similar_songs
from tests import made_up
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows

LISTENS_SCHEMA = "user_id string, song_id string"


def brute_force_similar_songs(listens, k, min_shared):
    users_by_song = defaultdict(set)
    for user, song in listens:
        users_by_song[song].add(user)
    for song, users in users_by_song.items():
        candidates = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_song,
                len(users & other_users),
            )
            for other_song, other_users in users_by_song.items()
            if other_song != song and len(users & other_users) >= min_shared
        )
        for rank, (neg_similarity, other_song, n_shared) in enumerate(
            candidates[:k], start=1
        ):
            yield song, rank, other_song, n_shared, -neg_similarity


def test_similar_songs_match_worked_example(spark, tmp_path):
    songs_by_user = {"ann": "ABC", "bo": "ABC", "cy": "AB", "di": "AD", None: "CD"}
    triplets = [
        (user, song, "9") for user, songs in songs_by_user.items() for song in songs
    ]
    triplets += [
        ("ann", "A", " 20 "),
        ("ann", "D", "8"),
        ("bo", "D", "x"),
        ("bo", None, "9"),
    ]
    data_dir = made_up.write_tables(tmp_path / "data", triplets=triplets)
    expected = [
        *(("A", 1, "B", 3, 3 / 4), ("A", 2, "C", 2, 2 / 4)),
        *(("B", 1, "A", 3, 3 / 4), ("B", 2, "C", 2, 2 / 3)),
        *(("C", 1, "B", 2, 2 / 3), ("C", 2, "A", 2, 2 / 4)),
    ]
    assert_rows_equal(similar_songs(spark, data_dir, tmp_path / "out"), expected)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out/similar_songs")), expected)
    low_threshold_df = similar_songs(
        spark, data_dir, n=2, above=7, min_shared=1
    ).filter("song_id = 'D'")
    assert_rows_equal(
        low_threshold_df, [("D", 1, "A", 2, 2 / 4), ("D", 2, "C", 1, 1 / 3)]
    )


@pytest.mark.parametrize(("min_shared", "n_bits"), [(1, 2), (2, 3), (2, 63), (3, 4)])
def test_skewed_users_and_songs_match_reference(
    spark, as_if_large, monkeypatch, min_shared, n_bits
):
    monkeypatch.setattr(overlap, "SONGS_PER_PART", 8)
    monkeypatch.setattr(overlap, "SIGNATURE_BITS", n_bits)
    rng = random.Random(min_shared)
    songs = [*map(made_up.song, range(120)), *made_up.EDGE_CASE_IDS[1:]]
    song_counts = [len(songs), 110, 90, 60, *[10] * 70, *[2] * 100]
    listens = [
        (f"user{user}", song)
        for user, n_songs in enumerate(song_counts)
        for song in ["hit", *rng.sample(songs if n_songs > 10 else songs[:50], n_songs)]
    ]
    similar_df = overlap.find_most_similar_songs(
        create_local_dataframe(spark, listens * 2, LISTENS_SCHEMA), 3, min_shared
    )
    assert_rows_equal(similar_df, brute_force_similar_songs(listens, 3, min_shared))


def test_users_with_every_song_do_not_cause_pair_explosion(spark):
    n_songs = 100_000
    listens_df = spark.range(2 * n_songs).selectExpr(
        "string(id % 2) AS user_id", "lpad(string(id div 2), 6, '0') AS song_id"
    )
    similar_df = overlap.find_most_similar_songs(listens_df, 2, 2)
    assert "Partial" in get_physical_plan(similar_df).split("WindowGroupLimit")[-1]
    match_counts = collect_sorted_rows(
        similar_df.groupBy("similar_song_id", "similarity").count()
    )
    assert match_counts == [
        ("000000", 1, n_songs - 1),
        ("000001", 1, n_songs - 1),
        ("000002", 1, 2),
    ]


def test_rejects_min_shared_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        overlap.find_most_similar_songs(
            create_local_dataframe(spark, [], LISTENS_SCHEMA), 10, 0
        )


def test_cooccurrences_are_shuffled_once_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MEETINGS_PER_TASK", 50)
    monkeypatch.setattr(overlap, "LISTENERS_PER_LANE", 3)
    rng = random.Random(1)
    listens = [
        (f"user{n}", song) for n in range(22) for song in rng.sample("ABCDEFGHIJKL", 5)
    ]
    similar_df = overlap.find_most_similar_songs(
        create_local_dataframe(spark, listens, LISTENS_SCHEMA), 3, 2
    )
    plan_below_limit = (
        get_physical_plan(similar_df).split("WindowGroupLimit")[-1].split("Generate")[0]
    )
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_below_limit) == [
        "11"
    ]
    assert_rows_equal(similar_df, brute_force_similar_songs(listens, 3, 2))
