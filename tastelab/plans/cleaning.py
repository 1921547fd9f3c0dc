"""Jobs that validate, clean and export the listening table.

Some songs were matched to the wrong track, so their plays are linked to unrelated audio. The
mismatch report lists these songs; a second report lists the manually accepted matches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tastelab.frames import union_all
from tastelab.functions.aggregates import count_distinct_with_null
from tastelab.operators import listening
from tastelab.operators.joins import lookup_join
from tastelab.operators.listening import ReportLayout
from tastelab.operators.statistics import count_distinct_values
from tastelab.session import run_in_parallel
from tastelab.sources.files import read_csv, write_csv
from tastelab.sources.tables import read_table, read_tables
from tastelab.storage import JobOutputs, with_size_estimate

__all__ = [
    "clean_listening_data",
    "clean_triplets_keep_accepted",
    "export_triplets_csv",
    "mismatch_impact",
    "parse_mismatch_lines",
    "preview_triplets",
    "validate_triplets",
]

MATCH_REPORTS = ("mismatches", "accepted_matches")


def preview_triplets(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return up to ``n`` full listening rows to check that the table was parsed correctly."""
    return read_table(spark, data_dir, "triplets").limit(n)


def parse_mismatch_lines(
    spark: SparkSession, data_dir: str, *, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Parse the song and track ids from every line of both match reports, flagging malformed lines.

    Ids are extracted by fixed position, regardless of the surrounding text, and are null if absent.
    ``is_complete`` is true when both ids have the expected length. No lines are dropped.
    """
    lines = union_all(
        report.select(lit(source).alias("source"), "raw_line")
        for source, report in read_tables(spark, data_dir, MATCH_REPORTS).items()
    )
    return listening.parse_match_report(lines, layout)


def validate_triplets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the play counts and quarantine rows whose count cannot be parsed.

    Writes ``typed_triplets`` and ``rejected_triplets``, and returns their union.
    """
    outputs = JobOutputs(spark, "validate_triplets", output_dir)
    triplets = read_table(spark, data_dir, "triplets")
    valid, rejected = run_in_parallel(
        spark,
        partial(
            outputs.write, "typed_triplets", listening.filter_valid_triplets(triplets)
        ),
        partial(
            outputs.write,
            "rejected_triplets",
            listening.get_rejected_triplets(triplets),
        ),
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def clean_listening_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Drop all plays of the songs in the mismatch report.

    Accepted matches are ignored. Other rows are unchanged, including those with null ids,
    duplicates and unparseable counts. Writes ``clean_triplets`` and the report's
    ``lines_without_song``, and reports the table's size before and after cleaning.
    """
    outputs = JobOutputs(spark, "clean_listening_data", output_dir)
    triplets = read_table(spark, data_dir, "triplets")
    mismatches = read_table(spark, data_dir, "mismatches")
    filtered = listening.exclude_songs(
        triplets, listening.mismatched_songs(mismatches, None, layout)
    )
    parsed = listening.parse_match_report(mismatches, layout)
    invalid_lines = parsed.filter("song_id IS NULL").select("raw_line")
    cleaned, n_invalid, before = run_in_parallel(
        spark,
        lambda: outputs.write("clean_triplets", filtered),
        lambda: outputs.write("lines_without_song", invalid_lines).count(),
        count_distinct_values(
            triplets, {"n_users": "user_id", "n_songs": "song_id"}
        ).first,
    )
    after = {"n_rows": cleaned.count()}
    outputs.report(
        {"before": before.asDict(), "after": after, "n_lines_without_song": n_invalid}
    )
    return cleaned


def clean_triplets_keep_accepted(
    spark: SparkSession, data_dir: str, *, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Drop the plays of mismatched songs, unless all of a song's reported matches were accepted.

    A less strict variant of ``clean_listening_data``. Matches are accepted per song-track pair, so
    a song reported with two tracks is kept only if both pairs were accepted.
    """
    reports = read_tables(spark, data_dir, MATCH_REPORTS).values()
    excluded_songs = listening.mismatched_songs(*reports, layout)
    return listening.exclude_songs(
        read_table(spark, data_dir, "triplets"), excluded_songs
    )


def mismatch_impact(
    spark: SparkSession, data_dir: str, *, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Count the rows, listeners and plays that cleaning removes for each mismatched song.

    Songs with no plays are included with zero counts. Songs with many plays and ``has_accepted``
    set are worth reviewing manually.
    """
    lines = parse_mismatch_lines(spark, data_dir, layout=layout).dropna(
        subset="song_id"
    )
    is_mismatch = col("source") == "mismatches"
    report_stats = lines.groupBy("song_id").agg(
        count_if(is_mismatch).alias("n_reports"),
        bool_or(~is_mismatch).alias("has_accepted"),
    )
    reported_songs = with_size_estimate(report_stats.filter(col("n_reports") > 0))
    triplets = read_table(spark, data_dir, "triplets")
    removed_counts = (
        listening.with_plays(lookup_join(triplets, reported_songs, "song_id", "semi"))
        .groupBy("song_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct_with_null("user_id").alias("n_users"),
            F.sum("plays").alias("total_plays"),
        )
    )
    return reported_songs.join(removed_counts, "song_id", "left").fillna(0)


def export_triplets_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listening table as headerless CSV files and read them back.

    Values round-trip unchanged, except that empty strings are read back as null. The files are
    written directly to ``output_dir``, which must not already exist.
    """
    output_path = JobOutputs(spark, "export_triplets_csv", output_dir).folder
    triplets = read_table(spark, data_dir, "triplets")
    write_csv(triplets, output_path)
    return read_csv(spark, output_path, triplets.schema, line_breaks_in_values=True)
