"""Tests for ordering, statistics, correlations and metrics, validated against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import desc

from tastelab.frames import create_local_dataframe
from tastelab.operators import metrics, roc
from tastelab.operators.correlation import correlation_matrix, find_redundant_columns
from tastelab.operators.ordering import add_row_numbers, add_running_totals
from tastelab.operators.statistics import describe_weighted
from tastelab.plans import evaluation, genres, listening, listening_sql, moments
from tastelab.plans.inputs_sql import MOMENTS, PLAYS
from tastelab.sources.schemas import MOMENT_ATTRIBUTES, MOMENT_FEATURES
from tests import brute_force, made_up
from tests.comparing import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    sql_to_pandas,
)

DATA_DIRS = ["small_dir", "awkward_dir", "empty_dir"]


def make_df(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns)).repartition(5)


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_add_row_numbers_follows_sort_order_across_partitions(spark, as_if_large, n):
    numbered_df, n_rows = add_row_numbers(
        spark.range(n).repartition(7), [desc("id")], "place"
    )
    assert n_rows == n and collect_sorted_rows(numbered_df) == [
        (i, n - 1 - i) for i in range(n)
    ]


def test_running_totals_reset_per_group_across_partitions(spark, as_if_large):
    df = spark.range(300).selectExpr(
        "IF(id % 10 = 0, NULL, id % 2) AS part", "id", "id - 9 AS x"
    )
    totals = (
        add_running_totals(df, ["id"], ["x"], within=["part"]).orderBy("id").toPandas()
    )
    groups = totals.groupby("part", dropna=False).x
    assert len(totals) == 300
    assert (totals.running_x == groups.cumsum()).all()
    assert (totals.overall_x == groups.transform("sum")).all()


def test_weighted_statistics_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    values = 1e8 + rng.normal(size=200)
    weights = rng.integers(1, 5, 200)
    df = make_df(spark, x=values, weight=weights)
    stats = describe_weighted(df, ["x"], [], "weight").first()
    assert stats.n_values == weights.sum()
    assert stats.stddev_value == pytest.approx(
        np.repeat(values, weights).std(ddof=1), 1e-6
    )


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlation_handles_large_offsets_small_scales_and_constants(spark, method):
    rng = np.random.default_rng(1)
    base = rng.normal(size=500)
    columns = {
        "far": 1e8 + base + rng.normal(size=500),
        "tiny": 1e-9 * base,
        "tied": np.sign(base + rng.normal(size=500)),
        "flat": np.full(500, 0.1),
    }
    expected = pd.DataFrame(columns).corr(method)
    matrix_df = correlation_matrix(make_df(spark, **columns), list(columns), method)
    for a, b, n_rows, r in matrix_df.collect():
        assert n_rows == 500
        assert (
            r is None
            if "flat" in (a, b)
            else r == pytest.approx(expected[a][b], abs=1e-7)
        )


def test_redundancy_is_checked_only_against_retained_columns(spark):
    rng = np.random.default_rng(2)
    a, noise = rng.normal(size=(2, 2000))
    df = make_df(spark, a=a, b=-a - 0.35 * noise, c=a + 0.7 * noise, flat=np.ones(2000))
    redundant = find_redundant_columns(df, ["a", "b", "c", "flat"], threshold=0.9)
    assert (
        list(redundant) == ["b"]
        and redundant["b"][0] == "a"
        and redundant["b"][1] < -0.9
    )


def test_feature_selection_writes_selected_columns(spark, small_dir, tmp_path):
    results = moments.select_uncorrelated_features(spark, small_dir, tmp_path).collect()
    moments_pdf = sql_to_pandas(small_dir, f"FROM {MOMENTS}")
    r = moments_pdf[list(MOMENT_FEATURES)].dropna().corr()
    selected = []
    for result in sorted(results, key=lambda row: MOMENT_FEATURES.index(row.feature)):
        correlated = [
            feature for feature in selected if abs(r[feature][result.feature]) > 0.9
        ]
        if correlated:
            assert result[1:] == (
                False,
                correlated[0],
                pytest.approx(r[correlated[0]][result.feature]),
            )
        else:
            assert result[1:] == (True, None, None)
            selected.append(result.feature)
    output_df = spark.read.parquet(str(tmp_path / "selected_features"))
    assert len(selected) < len(results) == 10 and output_df.count() == len(moments_pdf)
    assert output_df.columns == [
        "raw_track_id",
        *(MOMENT_ATTRIBUTES[name].lower() for name in selected),
    ]


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], (1, 1, 2, 1, 0.5, 0.5, 0.6)),
        ([(1, 0), (0, 0)], (0, 0, 1, 1, None, 0.0, 0.5)),
        ([(0, 0), (0, 1)], (0, 1, 1, 0, 0.0, None, 0.5)),
        ([], (0, 0, 0, 0, None, None, None)),
    ],
)
def test_binary_metrics_are_null_on_zero_denominator(spark, cases, expected):
    metrics_df = metrics.binary_metrics(
        create_local_dataframe(spark, cases, "label int, prediction int")
    )
    assert_rows_equal(
        metrics_df[[*metrics.OUTCOMES, "pos_precision", "pos_recall", "accuracy"]],
        [expected],
    )


@pytest.mark.parametrize("n_classes", [2, 5])
def test_weighted_metrics_match_spark_ml(spark, n_classes):
    rng = np.random.default_rng(3)
    labels = rng.integers(n_classes, size=300)
    predictions = rng.integers(2, size=300)
    df = make_df(spark, label=labels * 1.0, prediction=predictions * 1.0)
    results = [metrics.weighted_metrics(df, "label", "prediction").first()]
    results += [metrics.binary_metrics(df).first()] if n_classes == 2 else []
    metric_names = {"accuracy": "accuracy", "weighted_precision": "weightedPrecision"}
    for column, spark_metric in (
        metric_names | {"weighted_recall": "weightedRecall"}
    ).items():
        expected = MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(
            df
        )
        assert all(result[column] == pytest.approx(expected) for result in results)


@pytest.mark.parametrize("per_merge", [2, 100])
def test_approximate_roc_auc_handles_ties_and_low_variance_minority_class(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(roc, "SKETCHES_PER_MERGE", per_merge)
    rng = np.random.default_rng(4)
    label = (rng.random(60_000) < 0.01).astype(int)
    noise = rng.normal(size=60_000)
    scores = {
        "narrow": np.where(label, 0.3 + noise * 1e-6, noise),
        "tied": np.where(label, 1e-9, np.where(rng.random(60_000) < 0.5, 0, noise)),
        "long_tailed": np.exp(10 * (noise + label)),
    }
    df = make_df(spark, label=label, **scores)
    aucs = roc.approximate_roc_aucs(df, list(scores)).collect()
    assert len(aucs) == 3
    for name, n_positive, n_negative, auc in aucs:
        assert (n_positive, n_negative) == (label.sum(), 60_000 - label.sum())
        assert auc == pytest.approx(
            brute_force.compute_roc_auc(scores[name], label), abs=0.004
        )


@pytest.mark.parametrize("data", DATA_DIRS)
def test_approximate_roc_auc_is_close_to_exact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    approximate = collect_sorted_rows(evaluation.approx_roc_area(spark, data_dir))
    exact = collect_sorted_rows(evaluation.feature_roc_area(spark, data_dir))
    assert approximate == [
        (*row[:3], pytest.approx(row[3], abs=0.004)) for row in exact
    ]


def test_hot_key_in_every_table_is_counted_without_join_explosion(spark, tmp_path):
    n = 20_000
    labels = [("T", "Electronic"), ("T", "Jazz"), ("T", "Jazz"), ("T", None)] * (n // 4)
    data_dir = made_up.write_tables(
        tmp_path,
        moment_features=[("T", *[i % 3] * 10) for i in range(n)],
        **dict.fromkeys(("track_genres", "track_top_genres", "track_styles"), labels),
    )
    class_counts = (n**4 // 4, 3 * n**4 // 4)
    assert_rows_equal(
        genres.class_imbalance(spark, data_dir), [(n**4, *class_counts, 0.25)]
    )
    for job in (evaluation.feature_roc_area, evaluation.approx_roc_area):
        assert_rows_equal(
            job(spark, data_dir),
            [(name, *class_counts, 0.5) for name in MOMENT_FEATURES],
        )
    baselines_df = evaluation.majority_baseline(spark, data_dir).select(
        "n_rows", "majority_class"
    )
    assert_rows_equal(baselines_df, [(n**4, "0"), (3 * n**4 // 4, "Jazz")])


@pytest.mark.parametrize("data", DATA_DIRS)
def test_listener_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT song_id, count(*), count(DISTINCT user_id) FROM triplets GROUP BY 1"
    exact_counts = {
        song_id: counts for song_id, *counts in run_sql(data_dir, sql).fetchall()
    }
    estimates = listening.approx_listeners_per_song(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for song_id, n_rows, estimate in estimates:
        assert [n_rows, pytest.approx(estimate, rel=0.09, abs=2)] == exact_counts[
            song_id
        ]


def test_listener_estimates_are_invariant_to_order_partitioning_and_duplicates(
    spark, tmp_path
):
    df = spark.range(40_000).selectExpr(
        "string(id) AS user_id",
        "string(int(sqrt(id / 50))) AS song_id",
        "'1' AS play_count",
    )
    layouts = {
        "once": df.coalesce(1),
        "mixed": df.union(df.limit(9_000)).repartition(7),
    }
    estimates = []
    for name, triplets_df in layouts.items():
        triplets_df.write.parquet(str(tmp_path / name / "triplets.parquet"))
        songs_df = listening.approx_listeners_per_song(spark, tmp_path / name)
        estimates.append(collect_sorted_rows(songs_df.drop("n_rows")))
    assert estimates[0] == estimates[1]


@pytest.mark.parametrize("data", DATA_DIRS)
def test_play_quantiles_match_nearest_rank_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    populations = {
        "row": f"SELECT plays FROM {PLAYS} WHERE plays IS NOT NULL",
        "song": f"SELECT total_plays FROM ({listening_sql.PLAYS_PER_SONG})",
        "user": f"SELECT total_plays FROM ({listening_sql.PLAYS_PER_USER})",
    }
    expected = []
    for name, sql in populations.items():
        values = sorted(value for (value,) in run_sql(data_dir, sql).fetchall())
        for pct in listening.PLAY_PERCENTILES:
            quantile = values[-(-len(values) * pct // 100) - 1] if values else None
            expected.append((name, pct, len(values), quantile))
    assert_rows_equal(listening.approx_play_quantiles(spark, data_dir), expected)
