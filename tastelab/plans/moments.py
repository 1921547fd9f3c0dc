"""Summary statistics and feature selection for the ten moment features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tastelab.frames import create_local_dataframe
from tastelab.operators.correlation import correlation_matrix, find_redundant_columns
from tastelab.operators.encoding import (
    InvalidValuePolicy,
    assemble_features,
    is_complete,
)
from tastelab.operators.statistics import describe_columns, describe_weighted
from tastelab.operators.tracks import MODEL_FEATURES
from tastelab.plans.inputs import read_moments, read_weighted_labelled
from tastelab.sources.schemas import MOMENT_ATTRIBUTES, MOMENT_FEATURES
from tastelab.sources.tables import read_table
from tastelab.storage import JobOutputs

__all__ = [
    "assemble_feature_vectors",
    "describe_moment_features",
    "feature_profile_by_genre",
    "moment_correlation_pearson",
    "moment_correlation_spearman",
    "select_uncorrelated_features",
]


def describe_moment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each moment feature.

    Includes both labelled and unlabelled rows. Nulls are excluded per feature.
    """
    return describe_columns(read_moments(spark, data_dir), MOMENT_FEATURES)


def feature_profile_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each moment feature by top genre, to show which features distinguish genres.

    Computes the count, mean and sample standard deviation over the modelling table. Rows with a
    null top genre form their own group.
    """
    tracks = read_weighted_labelled(spark, data_dir, MOMENT_FEATURES)
    return describe_weighted(tracks, MOMENT_FEATURES, ["top_genre"], "weight")


def moment_correlation_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the moment features, to find redundant ones.

    Returns one row per cell of the full matrix, using only rows where all ten features are
    non-null. ``r`` is null for a constant feature.
    """
    return correlation_matrix(read_moments(spark, data_dir), MOMENT_FEATURES, "pearson")


def moment_correlation_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moment features' Spearman correlation matrix, which is robust to long tails.

    The output schema matches ``moment_correlation_pearson``. Ties get their average rank.
    """
    return correlation_matrix(
        read_moments(spark, data_dir), MOMENT_FEATURES, "spearman"
    )


def select_uncorrelated_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.9
) -> DataFrame:
    """Drop each moment feature that is highly correlated with a previously selected one.

    Returns one row per feature; ``dropped_for`` and ``r`` give the reason for a drop. Writes
    ``selected_features``: the moment table without the dropped columns.
    """
    redundant = find_redundant_columns(
        read_moments(spark, data_dir), MOMENT_FEATURES, threshold
    )
    moments = read_table(spark, data_dir, "moment_features")
    selected = moments.drop(*(MOMENT_ATTRIBUTES[name].lower() for name in redundant))
    JobOutputs(spark, "select_uncorrelated_features", output_dir).write(
        "selected_features", selected
    )
    return create_local_dataframe(
        spark,
        [
            (name, name not in redundant, *redundant.get(name, (None, None)))
            for name in MOMENT_FEATURES
        ],
        "feature string, is_kept boolean, dropped_for string, r double",
    )


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    on_null: InvalidValuePolicy = "skip"
) -> DataFrame:
    """Assemble the five model features of each analysed track into a feature vector.

    ``on_null`` is 'skip', 'fail' or 'keep'. The report counts the rows that have a null feature.
    """
    moments = read_moments(spark, data_dir, MODEL_FEATURES)
    vectors = assemble_features(moments, MODEL_FEATURES, on_null)
    has_null = ~is_complete(MODEL_FEATURES)
    n_rows, n_with_null = moments.agg(count("*"), count_if(has_null)).first()
    n_skipped = n_with_null if on_null == "skip" else 0
    JobOutputs(spark, "assemble_feature_vectors", output_dir).report(
        {"n_rows": n_rows, "n_with_null": n_with_null, "n_skipped": n_skipped}
    )
    return vectors.select("track_id", "features")
