"""Data quality checks for malformed ids and duplicate pairs, which other jobs do not correct."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tastelab.frames import union_all
from tastelab.functions.text import is_blank
from tastelab.operators import activity, listening
from tastelab.operators.feature_lines import identified_records
from tastelab.operators.listening import ReportLayout
from tastelab.plans.cleaning import MATCH_REPORTS
from tastelab.plans.inputs import read_moments
from tastelab.sources.catalogue import list_feature_sets
from tastelab.sources.schemas import ID_PATTERNS, LABEL_TABLES
from tastelab.sources.tables import read_table, read_tables

__all__ = ["id_format_report", "repeated_listening_pairs"]


def _classify_id_format(id_column: str) -> Column:
    value = col(id_column)
    pattern = ID_PATTERNS[id_column]
    status = (
        when(value.rlike(rf"^{pattern}\z"), "well_formed")
        .when(value.isNull() | is_blank(value), "missing")
        .when(value.rlike(rf"(?i)^ *{pattern} *\z"), "padded_or_miscased")
        .otherwise("malformed")
    )
    return struct(lit(id_column).alias("id_column"), status.alias("verdict"))


def id_format_report(
    spark: SparkSession, data_dir: str, *, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Count each table's rows by id format: well formed, padded or miscased, missing, or malformed.

    All jobs compare ids exactly, so a padded or miscased id silently drops out of joins and counts
    as a separate user, song or track. This report shows how many rows an upstream fix would
    recover. It covers all eight tables with ids. Match report ids are read from their fixed-width
    positions. Feature lines are checked only if they are non-blank and their feature set is in the
    catalogue.
    """
    tables = read_tables(spark, data_dir, ["triplets", *LABEL_TABLES])
    tables["moment_features"] = read_moments(spark, data_dir, features=())
    for name, report in read_tables(spark, data_dir, MATCH_REPORTS).items():
        tables[name] = listening.parse_match_report(report, layout)
    feature_sets = list_feature_sets(read_table(spark, data_dir, "attribute_catalogue"))
    tables["feature_lines"] = identified_records(
        read_table(spark, data_dir, "feature_lines"), feature_sets
    )
    id_statuses = union_all(
        table.select(
            lit(source).alias("source"),
            inline(
                array(
                    *(_classify_id_format(c) for c in table.columns if c in ID_PATTERNS)
                )
            ),
        )
        for source, table in tables.items()
    )
    return id_statuses.groupBy(*id_statuses.columns).agg(count("*").alias("n_rows"))


def repeated_listening_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-song pairs that have multiple valid rows and are therefore counted more than once.

    Equal ``min_plays`` and ``max_plays`` suggest a redelivered file; different values suggest an
    updated play count.
    """
    triplets = read_table(spark, data_dir, "triplets")
    pair_stats = activity.aggregate_pairs(
        listening.filter_valid_triplets(triplets.dropna(subset=["user_id", "song_id"])),
        count("*").alias("n_rows"),
        F.min("plays").alias("min_plays"),
        F.max("plays").alias("max_plays"),
        keys_like=triplets,
    )
    return pair_stats.filter(col("n_rows") > 1)
