"""Jobs that predict a track's top genre with one-vs-rest logistic regression.

Examples are the labelled rows with a top genre and no missing model ``features``. Genres are
indexed from 0 by descending frequency, and 30% of tracks are held out by a hash of the track id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tastelab.functions.labels import is_test, is_train
from tastelab.models.one_vs_rest import ITERATIONS, OneVsRestModel, fit_one_vs_rest
from tastelab.operators.encoding import assemble_features, get_class_names, encode_label
from tastelab.operators.joins import lookup_join
from tastelab.operators.metrics import class_metrics, confusion_matrix, weighted_metrics
from tastelab.operators.tracks import GENRE_SPLIT, MODEL_FEATURES
from tastelab.plans.inputs import read_labelled, read_moments
from tastelab.sources.tables import read_table
from tastelab.storage import JobOutputs, materialize

__all__ = [
    "genre_model_confusion",
    "genre_model_metrics",
    "genre_one_vs_rest",
    "predict_missing_genres",
]

MODEL_FILE = "model.json"


def _build_genre_examples(
    labelled: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return label-encoded examples with a train/test split, and the genre names in label order.

    Rows with a missing top genre or feature are dropped.
    """
    tracks = labelled.select("track_id", *features, "top_genre").dropna(
        subset="top_genre"
    )
    tracks = materialize(tracks.withColumn("split", GENRE_SPLIT.column()))
    genres = get_class_names(tracks, "top_genre")
    label = encode_label("top_genre", genres).alias("label")
    examples = tracks.select("track_id", *features, "top_genre", label, "split")
    return assemble_features(examples, features), genres


def _train_and_predict(
    labelled: DataFrame, iterations: int, features: Sequence[str]
) -> tuple[OneVsRestModel, DataFrame]:
    examples, genres = _build_genre_examples(labelled, features)
    model = fit_one_vs_rest(examples.filter(is_train()), genres, iterations)
    return model, model.predict(examples).drop("features")


def run_genre_study(
    labelled: DataFrame,
    outputs: JobOutputs,
    iterations: int = ITERATIONS,
    *,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> DataFrame:
    """Train on 70% of the tracks, then save the model, all predictions and test set metrics."""
    model, predictions = _train_and_predict(labelled, iterations, features)
    model.save(outputs.spark, outputs.path(MODEL_FILE), features)
    predictions = outputs.write("predicted_genres", predictions.drop("predicted_class"))
    test_metrics = weighted_metrics(
        predictions.filter(is_test()), "label", "prediction"
    )
    outputs.report({"test": test_metrics.first().asDict()})
    return predictions


def genre_one_vs_rest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = ITERATIONS,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> DataFrame:
    """Label-encode the top genres, train the genre model and predict the genre of every example.

    Saves the model with its genre names, writes ``predicted_genres`` and reports test set metrics.
    """
    outputs = JobOutputs(spark, "genre_one_vs_rest", output_dir)
    labelled = read_labelled(spark, data_dir, features)
    return run_genre_study(labelled, outputs, iterations, features=features)


def genre_model_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> DataFrame:
    """Compute the genre model's per-genre precision and recall on the test set.

    Per-genre metrics show that minority genres are rarely predicted, which overall accuracy hides.
    """
    labelled = read_labelled(spark, data_dir, features)
    _, predictions = _train_and_predict(labelled, iterations, features)
    train_counts = predictions.groupBy("top_genre").agg(
        count_if(is_train()).alias("n_train")
    )
    test_metrics = class_metrics(
        predictions.filter(is_test()), "top_genre", "predicted_class"
    )
    test_metrics = test_metrics.withColumnsRenamed(
        {"class": "top_genre", "n_true": "n_test"}
    )
    return train_counts.join(test_metrics, "top_genre", "left").fillna(
        0, ["n_test", "n_predicted", "n_correct"]
    )


def genre_model_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> DataFrame:
    """Compute the genre model's confusion matrix on the test set.

    Returns one row per observed pair of true and predicted genre, with its share of the true
    genre's total and of the predicted genre's total.
    """
    labelled = read_labelled(spark, data_dir, features)
    _, predictions = _train_and_predict(labelled, iterations, features)
    test_df = predictions.filter(is_test()).withColumnRenamed(
        "predicted_class", "predicted_genre"
    )
    return confusion_matrix(test_df, "top_genre", "predicted_genre")


def predict_missing_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> DataFrame:
    """Predict a top genre for every analysed track that lacks one, and write ``proposed_genres``.

    Uses the saved model at ``model_path``. If no path is given, a model is first trained on all
    examples and saved.
    """
    outputs = JobOutputs(spark, "predict_missing_genres", output_dir)
    if model_path is None:
        model_path = outputs.path(MODEL_FILE)
        examples, genres = _build_genre_examples(
            read_labelled(spark, data_dir, features), features
        )
        fit_one_vs_rest(examples, genres).save(spark, model_path, features)
    model = OneVsRestModel.load(spark, model_path)
    features = model.features or features

    labelled_ids = (
        read_table(spark, data_dir, "track_top_genres").dropna().select("track_id")
    )
    tracks = read_moments(spark, data_dir, features).dropna()
    unlabelled = lookup_join(tracks, labelled_ids.distinct(), "track_id", "anti")
    predictions = model.predict(assemble_features(unlabelled, features)).select(
        *tracks.columns, col("predicted_class").alias("predicted_genre")
    )
    return outputs.write("proposed_genres", predictions)
