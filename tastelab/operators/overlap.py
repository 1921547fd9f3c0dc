"""Top-k similar songs by the Jaccard similarity of their listener sets.

Song pairs come from a self-join on user, which is quadratic in each user's song count. An account
that has heard most of the catalogue would produce nearly a full cross join. The heaviest users are
therefore encoded as bits in a per-song ``signature`` bitmask instead, and the number that two songs
share is the bit count of the AND of their signatures.

Pairs that share only those users need separate candidate generation. Two exact pruning rules find
the few that can reach the top k:

- Among songs with the same signature, those with the fewest listeners are the most similar to any
  song. Only the first ``k + 1`` per signature are candidates, as one may be the query song itself.
- A pair is found through its least active shared user, so both songs must have ``min_shared - 1``
  heavier users. If two shared listeners are required, the heaviest user generates no pairs.

Pairs use integer song indices and are shuffled once, to tasks of bounded size that count them and
keep each song's top k. No task holds all of a user's songs, and a popular song's pairs are salted
by the other song (the ``lane`` column). The constants affect only the query plan, not the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tastelab.functions.aggregates import total
from tastelab.operators.joins import lookup_join
from tastelab.operators.ordering import add_row_numbers
from tastelab.operators.skew import get_shuffle_partitions
from tastelab.storage import materialize

# A user's songs are hashed into blocks of about this size. Heavy users have more than one block.
SONGS_PER_PART = 256
SIGNATURE_BITS = 63
MEETINGS_PER_TASK = 1_000_000
LISTENERS_PER_LANE = 1_000


def find_most_similar_songs(listens: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return ``song_id``, ``rank_no``, ``similar_song_id``, ``n_shared`` and ``similarity``.

    Each song gets its top ``k`` among songs with at least ``min_shared`` shared listeners, with ties
    going to the smaller id. Input is deduplicated on ``user_id`` and ``song_id``; nulls are dropped.
    """
    if k < 1 or min_shared < 1:
        raise ValueError(
            f"k and min_shared must be at least 1, not {k} and {min_shared}"
        )
    listens = materialize(listens.select("user_id", "song_id").dropna().distinct())
    heavy_users, n_bits = _find_heavy_users(listens)
    listens = lookup_join(listens, heavy_users, "user_id", "left").fillna(
        {"n_parts": 1, "bit": 0}
    )
    songs = listens.groupBy("song_id").agg(
        count("*").alias("n_listeners"), bit_or("bit").alias("signature")
    )
    # Indices preserve the order of the song ids, so both break ties the same way.
    songs, _ = add_row_numbers(
        songs.filter(col("n_listeners") >= min_shared), ["song_id"], "song"
    )
    songs = materialize(songs)
    listens = materialize(lookup_join(listens, songs, "song_id").drop("song_id"))

    pairs, n_pairs = _generate_cooccurrences(listens)
    if n_bits >= min_shared:
        signature_pairs, n_signature_pairs = _generate_signature_candidates(
            listens, k, min_shared
        )
        pairs = pairs.unionByName(signature_pairs)
        n_pairs = n_pairs + n_signature_pairs
    overlaps = _compute_overlaps(pairs, n_pairs).filter(col("n_shared") >= min_shared)
    top_k = _top_k_per_song(overlaps, k)
    for index_col, id_col in {"second": "similar_song_id", "first": "song_id"}.items():
        top_k = top_k.join(
            songs.selectExpr(f"song AS {index_col}", f"song_id AS {id_col}"), index_col
        )
    return top_k.select(
        "song_id", "rank_no", "similar_song_id", "n_shared", "similarity"
    )


def _find_heavy_users(listens: DataFrame) -> tuple[DataFrame, int]:
    """Return the heavy users with ``n_parts`` and ``bit``, and the number of bits assigned.

    The heaviest user gets the lowest bit. ``bit`` is 0 for users outside the signature.
    """
    heavy_users = materialize(
        listens.groupBy("user_id").count().filter(col("count") > SONGS_PER_PART)
    )
    top_users = (
        heavy_users.orderBy(desc("count"), "user_id").limit(SIGNATURE_BITS).collect()
    )
    top_user_ids = lit([row.user_id for row in top_users]).cast("array<string>")
    position = array_position(top_user_ids, col("user_id")).cast("int")
    users_with_bits = heavy_users.withColumn("place", position).selectExpr(
        "user_id",
        f"ceil(count / {SONGS_PER_PART}) AS n_parts",
        "IF(place > 0, shiftleft(1L, place - 1), 0L) AS bit",
    )
    return users_with_bits, len(top_users)


def _generate_cooccurrences(listens: DataFrame) -> tuple[DataFrame, int]:
    """Return co-occurring songs ``a`` and ``b``, and an upper bound on the row count.

    Each pair appears once per shared user that has no signature bit.
    """
    regular_listens = listens.filter("bit = 0")
    pair_bound = (
        regular_listens.groupBy("user_id")
        .count()
        .agg(total(col("count") * col("count")))
    )
    pairs = _join_song_pairs(regular_listens, regular_listens, col("n_parts"))
    return pairs.withColumn("n_users", lit(1)), pair_bound.first()[0]


def _generate_signature_candidates(
    listens: DataFrame, k: int, min_shared: int
) -> tuple[DataFrame, int]:
    """Return candidate pairs and an upper bound on the row count.

    Song ``b`` is a candidate if it could reach the top ``k`` of ``a`` on signature overlap alone.
    """
    queries = listens.filter(
        f"bit != 0 AND bit_count(signature & (bit - 1)) >= {min_shared - 1}"
    )
    window = Window.partitionBy("bit", "signature").orderBy("n_listeners", "song")
    ranked = queries.withColumn("place", row_number().over(window))
    candidates = materialize(ranked.filter(col("place") <= k + 1))
    n_queries, n_candidates = (
        dict(df.groupBy("bit").count().collect()) for df in (queries, candidates)
    )
    n_candidate_blocks = least(
        "n_parts", lit(sum(n_candidates.values()) // SONGS_PER_PART + 1)
    )
    pairs = _join_song_pairs(queries, candidates, n_candidate_blocks).filter(
        f"bit_count(a.signature & b.signature) >= {min_shared}"
    )
    n_pairs = sum(n_queries[bit] * n_candidates[bit] for bit in n_candidates)
    return pairs.withColumn("n_users", lit(0)), n_pairs


def _join_song_pairs(
    left: DataFrame, right: DataFrame, n_right_blocks: Column
) -> DataFrame:
    """Block-join each user's left songs ``a`` to their right songs ``b``, excluding self-pairs."""
    song = struct("song", "n_listeners", "signature")

    def replicate_blocks(
        listens: DataFrame, n_blocks: Column, n_replicas: Column
    ) -> DataFrame:
        block_id = pmod(xxhash64("song"), n_blocks).alias("own")
        grouped = listens.groupBy("user_id", block_id, n_replicas.alias("n_other"))
        return grouped.agg(collect_list(song).alias("songs")).selectExpr(
            "user_id", "own", "explode(sequence(0, n_other - 1))", "songs"
        )

    left_blocks = replicate_blocks(left, col("n_parts"), n_right_blocks).toDF(
        "user_id", "row", "column", "lefts"
    )
    right_blocks = replicate_blocks(right, n_right_blocks, col("n_parts"))
    joined = left_blocks.join(
        right_blocks.toDF("user_id", "column", "row", "rights"), left_blocks.columns[:3]
    )
    pairs = joined.selectExpr("explode(lefts) AS a", "rights").selectExpr(
        "a", "explode(rights) AS b"
    )
    return pairs.filter("a.song != b.song")


def _compute_overlaps(song_pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Compute shared listeners and Jaccard similarity for each (``first``, ``second``) song pair.

    Map-side aggregation would barely reduce the pairs, so they are counted only after the shuffle.
    """
    salted = song_pairs.selectExpr(
        "a.song AS first",
        f"b.song % (a.n_listeners div {LISTENERS_PER_LANE} + 1) AS lane",
        "n_users",
        "bit_count(a.signature & b.signature) AS n_bits",
        "a.n_listeners + b.n_listeners AS n_listens",
        "b.song AS second",
    )
    n_tasks = max(
        get_shuffle_partitions(salted), math.ceil(n_pairs / MEETINGS_PER_TASK)
    )
    salted = salted.repartition(n_tasks, "first", "lane")
    n_shared = (F.sum("n_users") + col("n_bits")).alias("n_shared")
    overlaps = salted.groupBy("first", "lane", "second", "n_listens", "n_bits").agg(
        n_shared
    )
    return overlaps.withColumn("similarity", expr("n_shared / (n_listens - n_shared)"))


def _top_k_per_song(overlaps: DataFrame, k: int) -> DataFrame:
    """Keep each song's top ``k`` candidates. Spark applies the limit per task before shuffling."""
    window = Window.partitionBy("first").orderBy(desc("similarity"), "second")
    rank = row_number().over(window).alias("rank_no")
    ranked = overlaps.select("first", rank, "second", "n_shared", "similarity")
    return ranked.filter(col("rank_no") <= k)
