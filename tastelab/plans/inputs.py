"""Readers for the track tables shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastelab.operators.tracks import (
    MODEL_FEATURES,
    POSITIVE_GENRE,
    GenreAssignments,
    ClassificationTarget,
    build_binary_examples,
    build_labelled_rows,
    select_moment_features,
    build_weighted_binary_rows,
    build_weighted_labelled_rows,
)
from tastelab.sources.schemas import LABEL_TABLES, MOMENT_FEATURES
from tastelab.sources.tables import read_table, read_tables


def read_assignments(spark: SparkSession, data_dir: str) -> GenreAssignments:
    """Read the genre, top genre and style tables."""
    return GenreAssignments(*read_tables(spark, data_dir, LABEL_TABLES).values())


def read_moments(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MOMENT_FEATURES
) -> DataFrame:
    """Read ``track_id`` and the given moment features."""
    return select_moment_features(
        read_table(spark, data_dir, "moment_features"), features
    )


def read_labelled(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    positive_genre: str = POSITIVE_GENRE,
) -> DataFrame:
    """Read the modelling table: ``track_id``, features, ``genre``, ``top_genre`` and ``label``."""
    moments = read_moments(spark, data_dir, features)
    return build_labelled_rows(
        moments, read_assignments(spark, data_dir), positive_genre
    )


def read_examples(
    spark: SparkSession, data_dir: str, target: ClassificationTarget
) -> DataFrame:
    """Return materialized binary classification examples with ``split`` and ``features``."""
    labelled = read_labelled(spark, data_dir, target.features, target.positive_genre)
    return build_binary_examples(labelled, target.features)


def read_weighted_labelled(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Read the modelling table for statistics, with duplicate rows counted in ``weight``."""
    moments = read_moments(spark, data_dir, features)
    return build_weighted_labelled_rows(moments, read_assignments(spark, data_dir))


def read_weighted_binary(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Read the weighted modelling table with ``label`` but without the top genre."""
    moments = read_moments(spark, data_dir, features)
    return build_weighted_binary_rows(moments, read_assignments(spark, data_dir))
