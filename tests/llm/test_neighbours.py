"""Tests that compare multi-index nearest neighbour search with brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tastelab.frames import create_local_dataframe
from tastelab.llm import neighbours, queries
from tastelab.llm.multi_index import Codebooks
from tastelab.llm.neighbours import find_nearest_neighbours
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import read_table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def inner_product(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=False):
        total += x * y
    return total


def brute_force_neighbours(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def assert_recall(actual, rows, query_rows, k):
    vectors = dict(rows)
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in actual:
        assert score == inner_product(vectors[query_id], vectors[vec_id])
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    assert all(
        len(results_by_query[qid]) == k
        and results_by_query[qid] == sorted(results_by_query[qid])
        for qid, _ in query_rows
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, query_rows, k)
    }
    assert len(ground_truth & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        ground_truth
    )


def make_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 9))[rng.integers(40, size=n_rows)]
    points = (points + 0.3 * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (n_rows, 1)
    )
    return list(enumerate(points.astype(np.float32).tolist()))


def test_nearest_embeddings_reaches_90_percent_recall_with_exact_scores(
    spark, small_dir
):
    rows = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, small_dir))
    assert_recall(actual, rows, [row for row in rows if row[0] % 20 == 0], 20)


def test_maintains_recall_with_few_probes_when_inputs_exceed_sample_sizes(
    spark, caplog
):
    rows = make_clustered_vectors(3_000)
    with caplog.at_level("INFO", "tastelab"):
        result_df = find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows[:200]), 10, 0.96, 1_000, 60
        )
    assert_recall(collect_sorted_rows(result_df), rows, rows[:200], 10)
    n_probed, n_cells, _ = caplog.records[-1].args
    assert n_probed < n_cells / 3


def test_results_with_duplicate_vectors_are_independent_of_shard_and_block_size(
    spark, monkeypatch, as_if_large
):
    rows = [
        (vec_id, [3.0] * 9 if vec_id % 3 == 0 else vector)
        for vec_id, vector in make_clustered_vectors(600)
    ]
    input_dfs = embeddings(spark, rows), embeddings(spark, rows[:50])
    baseline = collect_sorted_rows(find_nearest_neighbours(*input_dfs))
    assert_recall(baseline, rows, rows[:50], 20)
    monkeypatch.setattr(neighbours, "MAX_SHARD_BYTES", 8 * 9 * 30)
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_BLOCK", 20)
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(*(df.repartition(5) for df in input_dfs))
        )
        == baseline
    )


def test_shard_is_replicated_only_for_its_own_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_BLOCK", 40)
    shards = spark.range(3).toDF("shard")
    routed_queries = spark.range(110).selectExpr(
        "id AS query_no", "id div 100 AS shard"
    )
    shard_replicas, query_blocks = neighbours.assign_query_blocks(
        shards, routed_queries
    )
    assert collect_sorted_rows(shard_replicas) == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert collect_sorted_rows(
        query_blocks.select("shard", "block").distinct()
    ) == collect_sorted_rows(shard_replicas)
    assert collect_sorted_rows(query_blocks.drop("block")) == collect_sorted_rows(
        routed_queries
    )


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [2.0]),
        (6, [-1.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (12, []),
    ]
    df = embeddings(
        spark, valid_rows + invalid_rows + [(11, [math.inf, 1.0]), (None, [1.0, 1.0])]
    )
    assert_rows_equal(
        find_nearest_neighbours(df, df),
        brute_force_neighbours(valid_rows, valid_rows, 20),
    )


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, n_rows, n_queries):
    input_dfs = (embeddings(spark, [(1, [1.0])] * n) for n in (n_rows, n_queries))
    result_df = find_nearest_neighbours(*input_dfs)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert result_df.isEmpty()


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(3)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(codebooks.first @ query[:4], codebooks.second @ query[4:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()
