"""Joins between audio features and genre assignments.

Track ids must match exactly, and null join keys never match. ``track_id`` is not assumed to be
unique in any table, so duplicate rows fan out as in any join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
)

from tastelab.frames import union_all
from tastelab.functions.labels import HashSplit, binary_label
from tastelab.functions.text import unquote
from tastelab.operators.encoding import assemble_features, is_complete
from tastelab.operators.joins import join_on_key
from tastelab.sources.schemas import MOMENT_ATTRIBUTES, MOMENT_FEATURES
from tastelab.storage import materialize

# The top genre used as the binary classifiers' positive class, and the models' input features.
POSITIVE_GENRE = "Electronic"
MODEL_FEATURES = ("sd1", "sd5", "a1", "a2", "a5")

# The study's train/test splits, and its seeds for downsampling and resampling.
BINARY_SPLIT = HashSplit(("track_id",), train_share=0.75, seed=5)
GENRE_SPLIT = HashSplit(("track_id",), train_share=0.7, seed=100)
SAMPLE_SEED = 1
RESAMPLE_SEED = 123


@dataclass(frozen=True)
class ClassificationTarget:
    """A classifier's input moment features and the top genre used as its positive class."""

    features: tuple[str, ...] = MODEL_FEATURES
    positive_genre: str = POSITIVE_GENRE


class GenreAssignments(NamedTuple):
    """The three tables that map tracks to a ``genre``, a ``top_genre`` and a ``style``."""

    genres: DataFrame
    top_genres: DataFrame
    styles: DataFrame


def select_moment_features(
    moments: DataFrame, features: Sequence[str] = MOMENT_FEATURES
) -> DataFrame:
    """Select an unquoted ``track_id`` and the moment features, aliased to their short names."""
    feature_cols = (
        expr(f"{MOMENT_ATTRIBUTES[name].lower()} AS {name}") for name in features
    )
    return moments.select(unquote(col("raw_track_id")).alias("track_id"), *feature_cols)


def with_label(tracks: DataFrame, positive_genre: str = POSITIVE_GENRE) -> DataFrame:
    """Add ``label``: 1 if ``top_genre`` is ``positive_genre``, otherwise 0 (including for null)."""
    return tracks.withColumn("label", binary_label(col("top_genre"), positive_genre))


def genre_table(assignments: GenreAssignments) -> DataFrame:
    """Left-join top genres and styles to the genre rows on ``track_id``."""
    genres, top_genres, styles = assignments
    return join_on_key(genres, "track_id", left=[top_genres, styles])


def build_labelled_rows(
    moments: DataFrame,
    assignments: GenreAssignments,
    positive_genre: str = POSITIVE_GENRE,
) -> DataFrame:
    """Return feature rows for tracks with a genre, adding ``genre``, ``top_genre`` and ``label``.

    A track with several styles appears once per style, although the style column is dropped.
    """
    genres, top_genres, styles = assignments
    joined = join_on_key(moments, "track_id", inner=[genres], left=[top_genres, styles])
    return with_label(joined.drop("style"), positive_genre)


def build_weighted_labelled_rows(
    moments: DataFrame, assignments: GenreAssignments
) -> DataFrame:
    """Build labelled rows for statistics, replacing join fan-out with a count in ``weight``.

    The cost stays linear even if a track has many duplicates in every table.
    """
    genres, top_genres, styles = assignments
    joined = join_on_key(
        moments,
        "track_id",
        inner=[_count_by_track(genres, "n_genres")],
        left=[
            _count_by_track(top_genres, "n_top_genres", "top_genre"),
            _count_by_track(styles, "n_styles"),
        ],
        aggregated_sides=True,
    )
    weight = expr(
        "n_genres * coalesce(n_top_genres, 1) * coalesce(n_styles, 1) AS weight"
    )
    return with_label(joined.select(*moments.columns, "top_genre", weight))


def build_weighted_binary_rows(
    moments: DataFrame, assignments: GenreAssignments
) -> DataFrame:
    """Build weighted labelled rows without ``top_genre``.

    This needs one aggregation and one join, where ``build_weighted_labelled_rows`` needs three.
    """
    genres, top_genres, styles = assignments
    tagged_tables = [
        genres.select("track_id", lit("genre").alias("kind")),
        styles.select("track_id", lit("style").alias("kind")),
        with_label(top_genres).selectExpr(
            "track_id", "IF(label = 1, 'yes', 'no') AS kind"
        ),
    ]
    n_genres, n_styles, n_positive, n_negative = (
        count_if(col("kind") == kind) for kind in ("genre", "style", "yes", "no")
    )
    # As in a left join, a track without a style or without a top genre still counts once.
    fanout = n_genres * greatest(n_styles, lit(1))
    weights = array(
        fanout * greatest(n_negative, 1 - n_positive), fanout * n_positive
    ).alias("weights")
    track_weights = union_all(tagged_tables).groupBy("track_id").agg(weights)
    joined = join_on_key(
        moments, "track_id", inner=[track_weights], aggregated_sides=True
    )
    labelled = joined.select(
        *moments.columns, posexplode("weights").alias("label", "weight")
    )
    return labelled.filter(col("weight") > 0)


def build_binary_examples(
    labelled: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return labelled rows with no missing model features, adding ``split`` and ``features``.

    The rows are materialized so that training iterations do not recompute the joins or the hashing.
    """
    tracks = labelled.filter(is_complete(features)).select(
        "track_id", *features, "label", BINARY_SPLIT.column().alias("split")
    )
    return assemble_features(materialize(tracks), features)


def count_genre_pairs(assignments: GenreAssignments) -> DataFrame:
    """Pair each track's ``top_genre`` and ``genre``, counting duplicate genre rows in ``weight``."""
    top_genres = assignments.top_genres.dropna()
    genre_counts = _count_by_track(assignments.genres.dropna(), "weight", "genre")
    return join_on_key(
        top_genres, "track_id", inner=[genre_counts], aggregated_sides=True
    )


def _count_by_track(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    return df.groupBy("track_id", *group_cols).agg(count("*").alias(count_col))
