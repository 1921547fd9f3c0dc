"""Test the classifiers against NumPy reference models fitted on the same training rows."""

import math
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import array, col, isnull, lit
from tastelab.models.linear import LogisticModel, fit_logistic
from tastelab.models.one_vs_rest import OneVsRestModel, fit_one_vs_rest
from tastelab.operators.tracks import MODEL_FEATURES, ClassificationTarget
from tastelab.plans import (
    electronic_models,
    genre_models,
    genres_sql,
)
from tastelab.plans.inputs_sql import LABELLED, MOMENTS, bucket
from tests import brute_force, made_up
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    collect_sorted_rows,
    run_sql,
    sql_to_pandas,
)

FEATURES = ", ".join(MODEL_FEATURES)
EXAMPLES = f"(SELECT * FROM {LABELLED} WHERE list_count([{FEATURES}]) = 5)"


def to_feature_matrix(rows):
    return rows[list(MODEL_FEATURES)].to_numpy(float)


def collect_splits(result):
    rows = result.toPandas()
    return rows, rows[rows.split == "train"], rows[rows.split == "test"]


def predict_probabilities(model, rows):
    return brute_force.sigmoid(
        brute_force.compute_margins(model, to_feature_matrix(rows))
    )


def test_logistic_regression_matches_converged_reference(spark, small_dir, tmp_path):
    result = electronic_models.electronic_logistic_regression(
        spark, small_dir, tmp_path
    )
    assert_matches_sql(
        result.drop("split", "score", "prediction"),
        small_dir,
        f"SELECT track_id, {FEATURES}, label FROM {EXAMPLES}",
    )
    rows, train, test = collect_splits(result)
    n_tracks = rows.track_id.nunique()
    assert abs(test.track_id.nunique() - n_tracks / 4) <= 2.5 * math.sqrt(n_tracks)
    assert not set(train.track_id) & set(test.track_id)

    model = brute_force.fit_logistic(to_feature_matrix(train), train.label.to_numpy())
    assert rows.score.to_numpy() == pytest.approx(
        predict_probabilities(model, rows), abs=1e-4
    )
    assert (rows.prediction == (rows.score > 0.5)).all()
    report = read_report(tmp_path)
    assert list(report["coefficients"].values()) == pytest.approx(model, rel=1e-3)
    assert report["test"]["auroc"] == pytest.approx(
        brute_force.compute_roc_auc(test.score, test.label)
    )
    assert report["test"]["accuracy"] == pytest.approx(
        (test.prediction == test.label).mean()
    )
    saved_model = LogisticModel.load(spark, str(tmp_path / "model.json"))
    assert saved_model.coefficients(MODEL_FEATURES) == report["coefficients"]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_coefficients_minimize_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = sql_to_pandas(data_dir, f"FROM {EXAMPLES}")
    terms = (
        electronic_models.logistic_coefficients(spark, data_dir)
        .toPandas()
        .set_index("term")
    )
    expected = brute_force.fit_logistic(
        to_feature_matrix(examples), examples.label.to_numpy()
    )
    assert list(terms.weight[[*MODEL_FEATURES, "intercept"]]) == pytest.approx(
        expected, rel=1e-7
    )
    assert set(terms.n_examples) == {len(examples)}


@pytest.mark.parametrize("genres", [("Jazz", "Electronic"), ("Jazz", "Jazz")])
def test_coefficients_handle_constant_features_and_single_class(
    spark, tmp_path, genres
):
    labels = [(f"T{n}", genres[n // 20]) for n in range(40)]
    features = [(f"T{n}", n, *[Decimal("0.1")] * 9) for n in range(40)]
    data_dir = made_up.write_tables(
        tmp_path, moment_features=features, track_genres=labels, track_top_genres=labels
    )
    terms = electronic_models.logistic_coefficients(spark, data_dir)
    weights = dict(terms.drop("n_examples").collect())
    if "Electronic" in genres:
        assert (
            weights["sd1"] > 0
            and [weights[name] for name in MODEL_FEATURES[1:]] == [0] * 4
        )
    else:
        assert list(weights.values()) == [None] * 6


def test_balanced_training_approximates_class_weighted_fit(spark, small_dir, tmp_path):
    result = electronic_models.electronic_balanced_training(spark, small_dir, tmp_path)
    rows, train, _ = collect_splits(result)
    class_counts = train.label.value_counts()
    weights = 1 / class_counts[train.label].to_numpy()
    model = brute_force.fit_logistic(
        to_feature_matrix(train), train.label.to_numpy(), weights=weights
    )
    assert np.abs(rows.score - predict_probabilities(model, rows)).mean() <= 0.03
    report = read_report(tmp_path)
    assert report["sizes_before"] == {"0": class_counts[0], "1": class_counts[1]}
    assert report["sizes_after"] == {"0": class_counts[0], "1": class_counts[0]}
    assert report["test"]["pos_recall"] > 0.5


def test_decision_tree_scores_are_positive_rates_of_unpruned_leaves(
    spark, small_dir, tmp_path
):
    result = electronic_models.electronic_decision_tree(spark, small_dir, tmp_path)
    rows, train, test = collect_splits(result)
    positive_rates = train.groupby("score").label.mean()
    assert positive_rates.to_numpy() == pytest.approx(positive_rates.index.to_numpy())
    assert set(rows.score) == set(train.score)
    for split in (train, test):
        reference_scores = brute_force.compute_tree_scores(
            to_feature_matrix(train),
            train.label.to_numpy(),
            to_feature_matrix(split),
            30,
        )
        accuracy = (split.prediction == split.label).mean()
        assert accuracy == pytest.approx(
            ((reference_scores > 0.5) == split.label).mean(), abs=0.03
        )
    assert read_report(tmp_path)["test"]["weighted_recall"] == pytest.approx(accuracy)


def test_random_forest_roc_auc_matches_reference(spark, small_dir):
    rows, train, test = collect_splits(
        electronic_models.electronic_random_forest(spark, small_dir)
    )
    reference_scores = brute_force.compute_forest_scores(
        to_feature_matrix(train), train.label.to_numpy(), to_feature_matrix(test)
    )
    assert rows.score.between(0, 1).all()
    assert brute_force.compute_roc_auc(test.score, test.label) == pytest.approx(
        brute_force.compute_roc_auc(reference_scores, test.label), abs=0.02
    )


@pytest.mark.parametrize("kind", ["logistic", "tree", "forest"])
def test_saved_model_with_custom_target_scores_all_tracks(
    spark, tiny_dir, tmp_path, kind
):
    target = ClassificationTarget(("a3", "sd2"), "Guitar_Pop")
    path = str(tmp_path / "model.json")
    train_job = {
        "logistic": electronic_models.electronic_logistic_regression,
        "tree": partial(
            electronic_models.electronic_decision_tree, depth=3, model_dir=path
        ),
        "forest": partial(
            electronic_models.electronic_random_forest, trees=3, model_dir=path
        ),
    }[kind]
    result = train_job(spark, tiny_dir, tmp_path, target=target)
    label_expr = "IF(top_genre = 'Guitar_Pop', 1, 0) AS label"
    examples_sql = f"SELECT track_id, a3, sd2, {label_expr} FROM {LABELLED} WHERE a3 + sd2 IS NOT NULL"
    assert_matches_sql(
        result.drop("split", "score", "prediction"), tiny_dir, examples_sql
    )

    scored_df = electronic_models.score_tracks(
        spark, tiny_dir, kind=kind, model_path=path
    )
    all_tracks_sql = (
        f"SELECT track_id, a3, sd2, a3 + sd2 IS NULL AS unscored FROM {MOMENTS}"
    )
    flagged_df = scored_df.select(
        "track_id", "a3", "sd2", isnull("score").alias("unscored")
    )
    assert_matches_sql(flagged_df, tiny_dir, all_tracks_sql)
    assert_rows_equal(result.select(scored_df.columns).subtract(scored_df), [])


def test_scoring_without_a_saved_model_trains_and_saves_one(
    spark, tiny_dir, empty_dir, tmp_path
):
    scored_df = electronic_models.score_tracks(spark, tiny_dir, tmp_path)
    rescored_df = electronic_models.score_tracks(
        spark, tiny_dir, model_path=str(tmp_path / "model.json")
    )
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(rescored_df)
    assert electronic_models.score_tracks(spark, empty_dir, kind="tree").isEmpty()


def test_saved_genre_model_restores_feature_columns(spark, tiny_dir, tmp_path):
    genre_models.genre_one_vs_rest(spark, tiny_dir, tmp_path, features=("a4", "sd3"))
    model_path = str(tmp_path / "model.json")
    predictions_df = genre_models.predict_missing_genres(
        spark, tiny_dir, model_path=model_path
    )
    assert predictions_df.columns == ["track_id", "a4", "sd3", "predicted_genre"]


def test_forest_importance_is_highest_for_predictive_feature(spark, tmp_path):
    labels = [(f"T{n}", "Electronic" if n < 40 else "Jazz") for n in range(200)]
    features = [(f"T{n}", n % 7, *[1] * 4, n, *[n % 3] * 4) for n in range(200)]
    data_dir = made_up.write_tables(
        tmp_path, moment_features=features, track_genres=labels, track_top_genres=labels
    )
    importances = dict(
        electronic_models.forest_feature_importance(spark, data_dir).collect()
    )
    assert sum(importances.values()) == pytest.approx(1) and set(importances) == set(
        MODEL_FEATURES
    )
    assert importances["a1"] > 0.8 and importances["sd5"] == 0


@pytest.mark.parametrize(
    "fit",
    [fit_logistic],
)
@pytest.mark.parametrize(
    ("n_rows", "label", "score"), [(30, 0, 0.0), (30, 1, 1.0), (0, 1, None)]
)
def test_fit_handles_single_class_and_empty_input(spark, fit, n_rows, label, score):
    df = spark.range(30).withColumn("features", array(col("id") * 1.0))
    model = fit(df.limit(n_rows).withColumn("label", lit(label)))
    assert {row.score for row in model.score(df).collect()} == {score}


def test_one_vs_rest_predictions_match_reference(spark, small_dir, tmp_path):
    rows, train, test = collect_splits(
        genre_models.genre_one_vs_rest(spark, small_dir, tmp_path)
    )
    label_index = {
        row[0]: row[1]
        for row in run_sql(small_dir, genres_sql.GENRE_LABEL_INDEX).fetchall()
    }
    assert len(rows) == sql_to_pandas(small_dir, f"FROM {EXAMPLES}").top_genre.count()
    assert (rows.label == rows.top_genre.map(label_index)).all()
    expected = brute_force.one_vs_rest(
        to_feature_matrix(train), train.label.to_numpy(), to_feature_matrix(rows)
    )
    assert (rows.prediction == expected).mean() > 0.98

    accuracy = (test.prediction == test.label).mean()
    assert read_report(tmp_path)["test"]["accuracy"] == pytest.approx(accuracy)
    assert accuracy > (test.label == 0).mean()
    saved_model = OneVsRestModel.load(spark, str(tmp_path / "model.json"))
    assert saved_model.classes == sorted(label_index, key=label_index.get)

    genre_metrics = genre_models.genre_model_metrics(spark, small_dir).collect()
    assert {row.top_genre for row in genre_metrics} == set(rows.top_genre)
    for row in genre_metrics:
        is_actual = test.label == label_index[row.top_genre]
        is_predicted = test.prediction == label_index[row.top_genre]
        n_train = (train.top_genre == row.top_genre).sum()
        assert row[1:5] == (
            n_train,
            is_actual.sum(),
            is_predicted.sum(),
            (is_actual & is_predicted).sum(),
        )
        assert row.class_precision == (
            row.n_correct / is_predicted.sum() if is_predicted.any() else None
        )
        assert row.class_recall == (
            row.n_correct / is_actual.sum() if is_actual.any() else None
        )

    cells = genre_models.genre_model_confusion(spark, small_dir).collect()
    confusion_matrix = {
        (label_index[cell[0]], label_index[cell[1]]): cell.n_cases for cell in cells
    }
    assert confusion_matrix == test.value_counts(["label", "prediction"]).to_dict()


def test_class_without_examples_is_never_predicted(spark, tmp_path):
    examples_df = spark.range(40).selectExpr(
        "array(double(id)) features", "int(id div 20 * 2) label"
    )
    fit_one_vs_rest(examples_df, ["low", "unseen", "high", "last"]).save(
        spark, f"{tmp_path}/m.json"
    )
    predictions_df = OneVsRestModel.load(spark, f"{tmp_path}/m.json").predict(
        examples_df
    )
    assert collect_sorted_rows(predictions_df.drop("features").distinct()) == [
        (0, 0, "low"),
        (2, 2, "high"),
    ]


def test_saved_model_predicts_missing_genres(spark, small_dir, tmp_path, monkeypatch):
    predictions_df = genre_models.predict_missing_genres(spark, small_dir, tmp_path)
    assert_matches_sql(
        predictions_df.drop("predicted_genre"),
        small_dir,
        f"""SELECT track_id, {FEATURES} FROM {MOMENTS}
            ANTI JOIN (FROM track_top_genres WHERE top_genre IS NOT NULL) USING (track_id)
            WHERE track_id IS NOT NULL AND list_count([{FEATURES}]) = 5""",
    )
    labelled = sql_to_pandas(small_dir, f"FROM {EXAMPLES} WHERE top_genre IS NOT NULL")
    rows = predictions_df.toPandas()
    expected = brute_force.one_vs_rest(
        to_feature_matrix(labelled),
        labelled.top_genre.to_numpy(),
        to_feature_matrix(rows),
    )
    assert (rows.predicted_genre == expected).mean() > 0.98

    monkeypatch.delattr(genre_models, "fit_one_vs_rest")
    model_path = f"{tmp_path}/model.json"
    rerun_df = genre_models.predict_missing_genres(
        spark, small_dir, model_path=model_path
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(predictions_df)


def test_predicted_genre_is_null_without_training_examples(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, moment_features=[("'A'", *range(10))])
    predictions_df = genre_models.predict_missing_genres(spark, data_dir)
    assert collect_sorted_rows(predictions_df) == [("A", 0, 4, 5, 6, 9, None)]
