"""Test the sizes and distributions of random samples, splits and bootstrap samples."""

import math
from collections import Counter

import pytest

from tastelab.frames import create_local_dataframe
from tastelab.operators.sampling import bootstrap, oversample
from tastelab.plans import cleaning, ratings, sampling
from tastelab.plans.inputs_sql import LABELLED, RATINGS
from tests.comparing import collect_sorted_rows, run_sql

TRACKS = f"SELECT track_id, sd1, sd5, a1, a2, a5, label FROM {LABELLED}"


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_row_occurrences(data_dir, sql):
    return Counter(run_sql(data_dir, sql).fetchall())


def count_by_label(row_counts):
    return Counter(row[-1] for row in row_counts.elements())


def test_preview_returns_unmodified_input_rows(spark, data_dir):
    preview_counts = Counter(
        collect_sorted_rows(cleaning.preview_triplets(spark, data_dir))
    )
    assert preview_counts.total() == 10 and preview_counts <= count_row_occurrences(
        data_dir, "FROM triplets"
    )


def test_half_sample_keeps_half_of_each_class(spark, data_dir):
    input_counts = count_row_occurrences(data_dir, TRACKS)
    sample_counts = Counter(
        collect_sorted_rows(sampling.stratified_half_sample(spark, data_dir))
    )
    assert sample_counts <= input_counts
    for label, n in count_by_label(input_counts).items():
        assert abs(count_by_label(sample_counts)[label] - n / 2) <= 2.5 * math.sqrt(n)


def test_random_split_writes_every_rating_once(spark, data_dir, tmp_path):
    split_df = ratings.random_split_ratings(spark, data_dir, tmp_path)
    train, test = (
        Counter(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/ratings/split={split_name}")
            )
        )
        for split_name in ("train", "test")
    )
    n = split_df.count()
    assert train + test == count_row_occurrences(data_dir, f"FROM {RATINGS}")
    assert abs(test.total() - n / 5) <= 2 * math.sqrt(n)


def test_exact_bootstrap_samples_uniformly(spark, small_dir, tmp_path):
    tracks = sampling.bootstrap_exact(spark, small_dir, tmp_path).toPandas()
    sample_df = spark.read.parquet(f"{tmp_path}/drawn_tracks")
    assert (
        sample_df.count() == tracks.n_draws.sum() == 379_954
        and "top_genre" in sample_df.columns
    )
    assert tracks.n_rows.sum() == count_row_occurrences(small_dir, TRACKS).total()
    positives = tracks[tracks.label == 1]
    expected_draws = 379_954 * positives.n_rows.sum() / tracks.n_rows.sum()
    assert abs(positives.n_draws.sum() - expected_draws) < 1600
    single_row_draws = tracks[tracks.n_rows == 1].n_draws
    assert single_row_draws.var() == pytest.approx(single_row_draws.mean(), rel=0.15)


def test_bootstrap_depends_on_seed_but_not_on_partitioning(spark, as_if_large):
    df = spark.range(600).selectExpr("IF(id < 200, NULL, id % 150) AS value")
    baseline = collect_sorted_rows(bootstrap(df.coalesce(1), 3000, seed=1))
    assert collect_sorted_rows(bootstrap(df.repartition(7), 3000, seed=1)) == baseline
    assert collect_sorted_rows(bootstrap(df, 3000, seed=2)) != baseline
    assert len(baseline) == 3000 and abs(baseline.count((None,)) - 1000) < 130


def test_approximate_bootstrap_draw_counts_are_poisson_distributed(
    spark, small_dir, tmp_path
):
    tracks = sampling.bootstrap_approximate(spark, small_dir, tmp_path).toPandas()
    assert (
        spark.read.parquet(f"{tmp_path}/drawn_tracks").count() == tracks.n_draws.sum()
    )
    for _, class_tracks in tracks.groupby("label"):
        n = class_tracks.n_rows.sum()
        assert abs(class_tracks.n_draws.sum() - n) <= 5 * math.sqrt(n)
    single_row_draws = tracks[tracks.n_rows == 1].n_draws
    for n_draws in (0, 1):
        assert abs(
            (single_row_draws == n_draws).sum() - len(single_row_draws) / math.e
        ) <= 2.5 * math.sqrt(len(single_row_draws))


def test_oversampling_preserves_majority_and_resamples_minority(spark, data_dir):
    input_counts = count_row_occurrences(data_dir, TRACKS)
    balanced_counts = Counter(
        collect_sorted_rows(sampling.oversample_minority(spark, data_dir))
    )
    (majority, n_majority), (minority, n_minority) = count_by_label(
        input_counts
    ).most_common()
    assert count_by_label(balanced_counts) == {0: n_majority, 1: n_majority} and set(
        balanced_counts
    ) <= set(input_counts)
    for row, count in input_counts.items():
        expected = count * n_majority / n_minority
        assert row[-1] != majority or balanced_counts[row] == count
        assert (
            row[-1] != minority
            or abs(balanced_counts[row] - expected) <= 6 * math.sqrt(expected) + 6
        )


def test_oversampling_handles_single_class_and_balanced_classes(spark):
    df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(40)], "id int, label int"
    )
    positives_df = df.filter("label = 1")
    negatives_df = df.filter("label = 0")
    assert collect_sorted_rows(oversample(positives_df, seed=1)) == collect_sorted_rows(
        positives_df
    )
    assert collect_sorted_rows(
        oversample(df, seed=1).filter("label = 0")
    ) == collect_sorted_rows(negatives_df)
