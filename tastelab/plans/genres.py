"""Jobs that build and validate the genre labels and the modelling table.

The modelling table joins each feature record to its track's genre, top genre and style rows. Its
``label`` is 1 if the top genre is exactly 'Electronic', and 0 for any other value or null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tastelab.frames import union_all
from tastelab.functions.aggregates import total
from tastelab.functions.numbers import ratio
from tastelab.operators.encoding import (
    InvalidValuePolicy,
    apply_label_index,
    fit_label_index,
)
from tastelab.operators.statistics import find_duplicate_keys, compute_key_coverage
from tastelab.operators.tracks import genre_table
from tastelab.plans.inputs import (
    read_assignments,
    read_labelled,
    read_moments,
    read_weighted_binary,
)
from tastelab.sources.schemas import LABEL_TABLES
from tastelab.sources.tables import read_tables
from tastelab.storage import JobOutputs, checkpoint

__all__ = [
    "build_genre_table",
    "build_labelled_tracks",
    "class_imbalance",
    "duplicate_track_keys",
    "genre_counts",
    "genre_join_coverage",
    "genre_label_index",
]


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignments and distinct tracks for each genre, top genre and style.

    ``source`` is the source table name. Labels are not normalised, so misspelt and null labels
    appear as separate categories.
    """
    assignments = union_all(
        table.toDF("track_id", "category").withColumn("source", lit(source))
        for source, table in read_tables(spark, data_dir, LABEL_TABLES).items()
    )
    return assignments.groupBy("source", "category").agg(
        count("*").alias("n_rows"), count_distinct("track_id").alias("n_tracks")
    )


def duplicate_track_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate track ids that cause fan-out in the feature and genre joins.

    ``n_variants`` is 1 if a track's rows are exact duplicates, and greater than 1 if they have
    conflicting values.
    """
    tables = read_tables(spark, data_dir, LABEL_TABLES)
    tables["moment_features"] = read_moments(spark, data_dir)
    return union_all(
        find_duplicate_keys(table, "track_id").select(lit(source).alias("source"), "*")
        for source, table in tables.items()
    )


def genre_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by the tables they appear in, to show how many the joins drop.

    Returns one row per combination of the four flags. Only tracks with both features and a genre
    are included in the modelling table.
    """
    assignments = read_assignments(spark, data_dir)
    tables = {
        "has_features": read_moments(spark, data_dir, features=()),
        "has_genre": assignments.genres,
        "has_top_genre": assignments.top_genres,
        "has_style": assignments.styles,
    }
    return compute_key_coverage(tables, "track_id").withColumnRenamed(
        "n_keys", "n_tracks"
    )


def build_genre_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join the genre assignments to the top genres and styles, and write ``genre_table``.

    Each genre row appears once per combination of its track's top genre and style rows, with nulls
    where there is no match.
    """
    joined = genre_table(read_assignments(spark, data_dir))
    return JobOutputs(spark, "build_genre_table", output_dir).write(
        "genre_table", joined
    )


def build_labelled_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table ``labelled_tracks`` and report its total and positive row counts.

    Each row has the five model features, ``genre``, ``top_genre`` and ``label``. Rows with null
    features are kept in the table but skipped by the models.
    """
    outputs = JobOutputs(spark, "build_labelled_tracks", output_dir)
    labelled = outputs.write("labelled_tracks", read_labelled(spark, data_dir))
    counts = labelled.agg(
        count("*").alias("n_rows"), total("label").alias("n_positive")
    )
    outputs.report(counts.first().asDict())
    return labelled


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class imbalance between electronic and other tracks in the modelling table.

    Returns one row with both class counts and ``positive_share``, to help decide whether to
    rebalance.
    """
    counts = read_weighted_binary(spark, data_dir).agg(
        total("weight").alias("n_rows"),
        total("weight", col("label") == 1).alias("n_positive"),
        total("weight", col("label") == 0).alias("n_negative"),
    )
    return counts.withColumn("positive_share", ratio("n_positive", "n_rows"))


def genre_label_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    on_unseen: InvalidValuePolicy = "skip"
) -> DataFrame:
    """Index the top genres by descending frequency and label-encode the modelling table.

    Writes the mapping as ``genre_index`` and the encoded rows as ``indexed_tracks``. ``on_unseen``
    is 'skip', 'fail' or 'keep' and applies to rows whose top genre is null.
    """
    outputs = JobOutputs(spark, "genre_label_index", output_dir)
    tracks = checkpoint(read_labelled(spark, data_dir).drop("label"))
    index = outputs.write("genre_index", fit_label_index(tracks, "top_genre"))
    outputs.write(
        "indexed_tracks", apply_label_index(tracks, index, "top_genre", on_unseen)
    )
    return index
