"""Parse, filter and clean listening triplets of user, song and play count."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tastelab.functions.labels import HashSplit
from tastelab.functions.numbers import parse_bigint
from tastelab.functions.text import fixed_width_field
from tastelab.operators.joins import lookup_join
from tastelab.storage import with_size_estimate

# Play counts that a row must exceed to count as frequent or as a rating, respectively.
FREQUENT_PLAYS = 5
RATING_PLAYS = 8

RATING_SPLIT = HashSplit(("user_id", "song_id"), train_share=0.8, seed=12345)


@dataclass(frozen=True)
class ReportLayout:
    """One-based positions of the IDs in a match report line, "ERROR: <SONG TRACK> ..."."""

    song_start: int = 9
    track_start: int = 28
    id_length: int = 18


def with_plays(triplets: DataFrame) -> DataFrame:
    """Parse ``play_count`` into a numeric ``plays`` column, which is null if parsing fails."""
    return triplets.withColumn("plays", parse_bigint(col("play_count")))


def filter_valid_triplets(triplets: DataFrame) -> DataFrame:
    """Keep rows with a parseable count and add ``plays``. Zero and negative counts are valid."""
    return with_plays(triplets).filter(col("plays").isNotNull())


def get_rejected_triplets(triplets: DataFrame) -> DataFrame:
    """Return rows with an unparseable count, with 'missing_count' or 'bad_count' as the reason."""
    has_text = col("play_count").rlike(r"\S")
    reason = when(has_text, "bad_count").otherwise("missing_count")
    rejected = triplets.filter(parse_bigint(col("play_count")).isNull())
    return rejected.withColumn("reject_reason", reason)


def filter_plays_above(triplets: DataFrame, threshold: int) -> DataFrame:
    """Keep rows whose ``plays`` exceeds ``threshold``, without aggregating duplicate pairs."""
    return with_plays(triplets).filter(col("plays") > threshold)


def ratings(triplets: DataFrame, threshold: int = RATING_PLAYS) -> DataFrame:
    """Return non-null ``user_id``, ``song_id`` and ``plays`` where plays exceed ``threshold``."""
    with_ids = triplets.filter(col("user_id").isNotNull() & col("song_id").isNotNull())
    return filter_plays_above(with_ids, threshold).select("user_id", "song_id", "plays")


def parse_match_report(
    lines: DataFrame, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Parse ``song_id`` and ``track_id`` from each line and flag whether both are full length."""
    song_id = fixed_width_field(col("raw_line"), layout.song_start, layout.id_length)
    track_id = fixed_width_field(col("raw_line"), layout.track_start, layout.id_length)
    is_complete = (length("song_id") + length("track_id")).eqNullSafe(
        2 * layout.id_length
    )
    parsed = lines.withColumns({"song_id": song_id, "track_id": track_id})
    return parsed.withColumn("is_complete", is_complete)


def extract_reported_pairs(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return ``song_id`` and ``track_id`` for each match report line that has a song ID."""
    return (
        parse_match_report(lines, layout)
        .dropna(subset="song_id")
        .select("song_id", "track_id")
    )


def mismatched_songs(
    mismatches: DataFrame,
    accepted: DataFrame | None = None,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Return the distinct song IDs in the mismatch report.

    If the ``accepted`` report is given, exclude songs whose reported pairs were all accepted.
    """
    pairs = extract_reported_pairs(mismatches, layout)
    if accepted is not None:
        statuses = pairs.withColumn("accepted", lit(False)).unionByName(
            extract_reported_pairs(accepted, layout).withColumn("accepted", lit(True))
        )
        statuses = statuses.groupBy("song_id", "track_id").agg(
            F.max("accepted").alias("accepted")
        )
        pairs = statuses.filter(~col("accepted"))
    return pairs.select("song_id").distinct()


def exclude_songs(df: DataFrame, songs: DataFrame) -> DataFrame:
    """Anti join on ``song_id`` against the distinct ``songs``; rows with null IDs are kept."""
    return lookup_join(df, with_size_estimate(songs), "song_id", "anti")
