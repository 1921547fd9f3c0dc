"""Sampling, train/test splitting and class balancing for the modelling table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tastelab.operators import sampling
from tastelab.operators.tracks import (
    BINARY_SPLIT,
    GENRE_SPLIT,
    RESAMPLE_SEED,
    SAMPLE_SEED,
)
from tastelab.plans.inputs import read_labelled
from tastelab.storage import JobOutputs, checkpoint, materialize

__all__ = [
    "bootstrap_approximate",
    "bootstrap_exact",
    "hash_half_sample",
    "hash_split_tracks",
    "hash_undersample_majority",
    "oversample_minority",
    "stratified_half_sample",
]

# Bootstrap sample size used in the study.
BOOTSTRAP_DRAWS = 379_954


def _read_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, data_dir).drop("genre", "top_genre")


def _count_draws_per_track(labelled: DataFrame, sampled: DataFrame) -> DataFrame:
    source_rows = labelled.selectExpr("track_id", "label", "false AS is_draw")
    sampled_rows = sampled.selectExpr("track_id", "label", "true AS is_draw")
    by_track = source_rows.unionByName(sampled_rows).groupBy("track_id", "label")
    return by_track.agg(
        count_if(~col("is_draw")).alias("n_rows"), count_if("is_draw").alias("n_draws")
    )


def hash_split_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled tracks to train or test by id hash, for both classification tasks.

    Holds out 25% of the tracks for the binary task and 30% for the genre task. These are the splits
    that the classifiers use, and assignments stay stable as data is added.
    """
    return read_labelled(spark, data_dir, features=()).select(
        "track_id",
        "label",
        BINARY_SPLIT.column().alias("binary_split"),
        GENRE_SPLIT.column().alias("genre_split"),
    )


def stratified_half_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    negative_share: float = 0.5,
    positive_share: float = 0.5,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Take a random sample stratified by class. Equal fractions preserve the class imbalance.

    Rows are sampled independently, so a track with multiple rows may be only partly included.
    ``hash_half_sample`` samples whole tracks and is deterministic across clusters.
    """
    fractions = {0: negative_share, 1: positive_share}
    return sampling.sample_by_class(
        _read_features_and_label(spark, data_dir), fractions, seed
    )


def hash_half_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    negative_share: float = 0.5,
    positive_share: float = 0.5,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample a fraction of each class's tracks by id hash, as used in the classifier comparison."""
    fractions = {0: negative_share, 1: positive_share}
    tracks = _read_features_and_label(spark, data_dir)
    return sampling.hash_sample_by_class(tracks, fractions, "track_id", seed)


def hash_undersample_majority(
    spark: SparkSession, data_dir: str, *, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Deterministically undersample the majority class, keeping all minority rows.

    Whole tracks are sampled by id hash, so the classes are only approximately balanced.
    """
    return sampling.undersample(
        checkpoint(_read_features_and_label(spark, data_dir)), "track_id", seed
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = RESAMPLE_SEED,
) -> DataFrame:
    """Oversample the minority class to the size of the majority, and write ``balanced_tracks``.

    Each majority row is kept once, and the classes are exactly balanced. A table with a single
    class is left unchanged.
    """
    balanced = sampling.oversample(
        checkpoint(_read_features_and_label(spark, data_dir)), seed
    )
    return JobOutputs(spark, "oversample_minority", output_dir).write(
        "balanced_tracks", balanced
    )


def bootstrap_exact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_draws: int = BOOTSTRAP_DRAWS,
    seed: int = RESAMPLE_SEED,
) -> DataFrame:
    """Write a fixed-size bootstrap sample to ``drawn_tracks`` and count the draws per track.

    Rows of the modelling table are sampled uniformly with replacement. Returns ``n_rows`` and
    ``n_draws`` for every track, including those that were never sampled.
    """
    outputs = JobOutputs(spark, "bootstrap_exact", output_dir)
    labelled = materialize(read_labelled(spark, data_dir))
    sampled = outputs.write("drawn_tracks", sampling.bootstrap(labelled, n_draws, seed))
    return _count_draws_per_track(labelled, sampled)


def bootstrap_approximate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mean_copies: float = 1.0,
    seed: int = RESAMPLE_SEED,
) -> DataFrame:
    """Write a Poisson bootstrap sample to ``drawn_tracks`` and count the draws per track.

    Each row is replicated a Poisson-distributed number of times. This avoids the sort and join in
    ``bootstrap_exact``, but the sample size is random: by default, roughly the size of the table.
    """
    outputs = JobOutputs(spark, "bootstrap_approximate", output_dir)
    labelled = checkpoint(read_labelled(spark, data_dir))
    sampled = outputs.write(
        "drawn_tracks", sampling.poisson_bootstrap(labelled, mean_copies, seed)
    )
    return _count_draws_per_track(labelled, sampled)
