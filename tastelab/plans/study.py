"""The end-to-end study pipeline, organised as resumable stages.

Each stage writes to a new ``<output_dir>/<stage>/attempt-<id>`` directory and adds a completion
marker last. A rerun with the same output directory skips completed stages and recomputes the rest;
partial output from interrupted attempts is ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, exists, isnull, lit

from tastelab.frames import union_all
from tastelab.functions.labels import is_test
from tastelab.operators import activity, listening
from tastelab.operators.joins import join_on_key
from tastelab.operators.listening import ReportLayout
from tastelab.operators.metrics import weighted_metrics
from tastelab.operators.statistics import count_rows
from tastelab.operators.tracks import MODEL_FEATURES, genre_table, with_label
from tastelab.plans import feature_sets, inventory, moments
from tastelab.plans.genre_models import run_genre_study
from tastelab.plans.inputs import read_assignments, read_moments
from tastelab.plans.model_selection import compare_classifiers
from tastelab.plans.recommender import errors_by_split, train_and_predict
from tastelab.session import run_in_parallel
from tastelab.sources.schemas import SCHEMAS
from tastelab.sources.tables import is_parquet, read_table, read_tables
from tastelab.storage import (
    JobOutputs,
    use_zstd_compression,
    find_finished_attempt,
    run_once,
    write_table,
)

__all__ = ["full_study_run", "prepare_study_tables"]

REPORT_SCHEMA = "section string, subject string, metric string, value double"


def read_study_table(spark: SparkSession, output_dir: str, stage: str) -> DataFrame:
    """Read the output of a completed stage of either study job, or the full study's 'report'."""
    path = find_finished_attempt(spark, f"{output_dir}/{stage}")
    if path is None:
        raise FileNotFoundError(f"stage {stage!r} has not finished in {output_dir}")
    return spark.read.parquet(path)


def _build_tables(
    outputs: JobOutputs, data_dir: str, layout: ReportLayout
) -> dict[str, DataFrame]:
    spark = outputs.spark
    triplets = read_table(spark, data_dir, "triplets")
    mismatches = read_table(spark, data_dir, "mismatches")
    features = read_moments(spark, data_dir, MODEL_FEATURES)
    assignments = read_assignments(spark, data_dir)
    outputs.bind_to(data_dir=str(data_dir).rstrip("/"), **asdict(layout))
    tables = {}

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = run_once(
            spark, outputs.path(name), lambda target: write_table(build(), target)
        )
        tables[name] = spark.read.parquet(path)
        return tables[name]

    def build_clean_triplets() -> None:
        find_mismatched_songs = partial(
            listening.mismatched_songs, mismatches, layout=layout
        )
        songs = run_stage("mismatched_songs", find_mismatched_songs)
        run_stage("clean_triplets", lambda: listening.exclude_songs(triplets, songs))

    def build_ratings() -> None:
        run_stage("ratings", lambda: listening.ratings(triplets))

    def build_labelled_tracks() -> None:
        genres = run_stage("genre_table", lambda: genre_table(assignments)).drop(
            "style"
        )
        run_stage(
            "labelled_tracks",
            lambda: with_label(join_on_key(features, "track_id", inner=[genres])),
        )

    with use_zstd_compression(spark):
        run_in_parallel(
            spark, build_clean_triplets, build_ratings, build_labelled_tracks
        )
    return dict(sorted(tables.items()))


def prepare_study_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Build all model input tables, skipping completed stages, and return their row counts.

    Input schemas are validated before anything is written. Load a result with ``read_study_table``.
    """
    tables = _build_tables(
        JobOutputs(spark, "prepare_study_tables", output_dir), data_dir, layout
    )
    return count_rows(tables).withColumnRenamed("source", "stage")


def _unpivot_metrics(
    df: DataFrame, subject: Column | str, metrics: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``subject``, ``metric`` and ``value``, using all non-string columns by default."""
    metrics = metrics or [
        name for name, data_type in df.dtypes if data_type != "string"
    ]
    metrics_df = df.select(subject, *(col(name).cast("double") for name in metrics))
    return metrics_df.toDF("subject", *metrics).unpivot(
        "subject", list(metrics), "metric", "value"
    )


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Run the full study, skipping completed stages, and combine its metrics into one report.

    The sections are inventory, cleaning, feature loading, statistics, the three binary classifiers,
    the genre classifier and the recommender. Each saves its tables and models in its own directory.
    The ``report`` has one row per ``section``, ``subject`` and ``metric``.
    """
    outputs = JobOutputs(spark, "full_study_run", output_dir)
    inputs = read_tables(spark, data_dir, SCHEMAS)
    tables = _build_tables(outputs, data_dir, layout)

    def run_inventory(_: JobOutputs) -> list[DataFrame]:
        metric_dfs = [_unpivot_metrics(count_rows(inputs), "source")]
        if not is_parquet(spark, data_dir, "triplets"):
            metric_dfs.append(
                _unpivot_metrics(
                    inventory.dataset_line_inventory(spark, data_dir), "dataset"
                )
            )
        return metric_dfs

    def run_cleaning_summary(_: JobOutputs) -> list[DataFrame]:
        profile = activity.profile_triplets(inputs["triplets"])
        return [
            _unpivot_metrics(profile, lit("triplets")),
            _unpivot_metrics(count_rows(tables), "source"),
        ]

    def run_feature_loading(section_outputs: JobOutputs) -> list[DataFrame]:
        features = feature_sets.load_feature_sets_typed(
            spark, data_dir, section_outputs.folder
        )
        counts = features.groupBy("feature_set").agg(
            count("*").alias("n_records"),
            count_if(isnull("track_id")).alias("n_without_id"),
            count_if(exists("feature_values", isnull)).alias("n_with_null"),
        )
        return [_unpivot_metrics(counts, "feature_set")]

    def run_statistics(_: JobOutputs) -> list[DataFrame]:
        pairs = moments.moment_correlation_pearson(spark, data_dir).filter(
            "feature_a < feature_b"
        )
        return [
            _unpivot_metrics(
                moments.describe_moment_features(spark, data_dir), "feature"
            ),
            _unpivot_metrics(pairs, concat_ws(" ~ ", "feature_a", "feature_b"), ["r"]),
        ]

    def run_binary_classifiers(section_outputs: JobOutputs) -> list[DataFrame]:
        return [
            _unpivot_metrics(
                compare_classifiers(tables["labelled_tracks"], section_outputs), "model"
            )
        ]

    def run_genre_classifier(section_outputs: JobOutputs) -> list[DataFrame]:
        test_df = run_genre_study(tables["labelled_tracks"], section_outputs).filter(
            is_test()
        )
        return [
            _unpivot_metrics(
                weighted_metrics(test_df, "label", "prediction"), lit("one_vs_rest")
            )
        ]

    def run_recommender(section_outputs: JobOutputs) -> list[DataFrame]:
        return [
            _unpivot_metrics(
                errors_by_split(train_and_predict(tables["ratings"], section_outputs)),
                "split",
            )
        ]

    def run_section(
        name: str, compute_metrics: Callable[[JobOutputs], list[DataFrame]]
    ) -> str:
        def write_metrics(path: str) -> None:
            section_outputs = JobOutputs(spark, name, path)
            metrics_df = union_all(compute_metrics(section_outputs))
            section_outputs.write(
                "figures", metrics_df.select(lit(name).alias("section"), "*")
            )

        return f"{run_once(spark, outputs.path(name), write_metrics)}/figures"

    sections = {
        "inventory": run_inventory,
        "cleaning": run_cleaning_summary,
        "feature_loading": run_feature_loading,
        "statistics": run_statistics,
        "binary_classifiers": run_binary_classifiers,
        "genre_classifier": run_genre_classifier,
        "recommender": run_recommender,
    }
    with use_zstd_compression(spark):
        paths = run_in_parallel(
            spark, *(partial(run_section, *item) for item in sections.items())
        )
    report = spark.read.schema(REPORT_SCHEMA).parquet(*paths)
    return spark.read.parquet(
        run_once(spark, outputs.path("report"), report.write.parquet)
    )
