"""Streaming jobs that upsert and score audio features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size, split
from pyspark.sql.streaming import StreamingQuery

from tastelab.functions.text import count_fields, is_blank
from tastelab.models.linear import LogisticModel, fit_logistic
from tastelab.operators.encoding import assemble_features, is_complete
from tastelab.operators.feature_lines import typed_moments
from tastelab.operators.joins import lookup_join
from tastelab.operators.tracks import ClassificationTarget, select_moment_features
from tastelab.plans.inputs import read_examples, read_moments
from tastelab.sources.catalogue import FeatureSet, get_validated_feature_set
from tastelab.sources.delivery import parse_moments
from tastelab.sources.files import parse_tsv_lines
from tastelab.sources.schemas import MOMENT_FEATURES, MOMENTS_SET, SCHEMAS
from tastelab.sources.tables import read_table
from tastelab.storage import JobOutputs, find_finished_attempt, run_once
from tastelab.streaming.arrivals import FileStreamSource
from tastelab.streaming.sinks import (
    KeyedTable,
    read_keyed_table,
    await_all_queries,
    start_appending,
    start_upserting,
)

__all__ = ["stream_moment_upsert", "stream_score_tracks"]


def stream_moment_upsert(
    spark: SparkSession,
    source: FileStreamSource,
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse incoming moments lines and upsert them into a copy of the stored moment features.

    The first run copies the stored table to ``stored_moments``. Incoming rows go to the keyed table
    ``new_moments``, which keeps the highest ``line_id`` regardless of arrival order, and replace
    all stored rows for that track. Lines without a track ID go to ``lines_without_track``, and
    lines with too few fields to ``unreadable_lines``. For 'csv' input the most recently modified
    file takes precedence, with ties going to the last file by name.
    """
    outputs = JobOutputs(spark, "stream_moment_upsert", output_dir)
    lines, malformed_lines = _read_input_stream(
        spark, source, data_dir, "feature_lines"
    )
    parsed_df = typed_moments(lines, _read_moments_layout(spark, data_dir))
    updates_df = parsed_df.dropna(subset="track_id").select(
        "track_id", "line_id", *MOMENT_FEATURES
    )
    run_once(
        spark,
        outputs.path("stored_moments"),
        read_moments(spark, data_dir).write.parquet,
    )

    table = KeyedTable(
        outputs.path("new_moments"), updates_df.schema, "track_id", version="line_id"
    )
    missing_id_df = parsed_df.filter(isnull("track_id")).drop("track_id")
    await_all_queries(
        [
            start_upserting(updates_df, table, source, outputs),
            start_appending(missing_id_df, "lines_without_track", source, outputs),
            *_start_unreadable_lines_sink(malformed_lines, source, outputs),
        ]
    )
    return read_upserted_moments(spark, outputs.folder)


def read_upserted_moments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``stream_moment_upsert`` as of its last completed batch.

    Stored rows that have never been updated have a null ``line_id``.
    """
    updates_df = read_keyed_table(spark, f"{output_dir}/new_moments")
    stored_df = spark.read.parquet(
        find_finished_attempt(spark, f"{output_dir}/stored_moments")
    )
    unchanged_df = lookup_join(
        stored_df, updates_df.select("track_id"), "track_id", "anti"
    )
    return updates_df.unionByName(unchanged_df, allowMissingColumns=True)


def stream_score_tracks(
    spark: SparkSession,
    source: FileStreamSource,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    target: ClassificationTarget = ClassificationTarget(),
) -> DataFrame:
    """Score incoming moment features for the electronic genre and append to ``scored_tracks``.

    Uses the saved model at ``model_path``. If none is given, the first run trains on ``data_dir``
    and saves the model for later runs to reuse. Lines with too few fields go to
    ``unreadable_lines``.
    """
    outputs = JobOutputs(spark, "stream_score_tracks", output_dir)

    def train_and_save(model_dir: str) -> None:
        examples = read_examples(spark, data_dir, target)
        fit_logistic(examples).save(spark, f"{model_dir}/model.json", target.features)

    model_path = (
        model_path
        or f"{run_once(spark, outputs.path('model'), train_and_save)}/model.json"
    )
    model = LogisticModel.load(spark, model_path)
    features = model.features or target.features
    moments, malformed_lines = _read_input_stream(
        spark, source, data_dir, "moment_features"
    )
    tracks = select_moment_features(moments, features).withColumn(
        "is_scored", is_complete(features)
    )
    scored_df = model.score(assemble_features(tracks, features, on_null="keep")).drop(
        "features"
    )
    scoring_query = start_appending(scored_df, "scored_tracks", source, outputs)
    await_all_queries(
        [scoring_query, *_start_unreadable_lines_sink(malformed_lines, source, outputs)]
    )
    return spark.read.schema(scored_df.schema).parquet(outputs.path("scored_tracks"))


def _read_moments_layout(spark: SparkSession, data_dir: str) -> FeatureSet:
    return get_validated_feature_set(
        read_table(spark, data_dir, "attribute_catalogue"), MOMENTS_SET
    )


def _read_input_stream(
    spark: SparkSession, source: FileStreamSource, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return streams of the table's rows and of malformed lines (None for non-text input)."""
    if source.file_format not in ("tsv", "csv"):
        return source.read(spark, table_name), None
    raw_line = col("raw_line")
    lines = source.read_lines(spark).filter(~is_blank(raw_line))
    if source.file_format == "tsv":
        has_required_fields = size(split(raw_line, "\t")) >= len(SCHEMAS[table_name])
        return parse_tsv_lines(
            lines.filter(has_required_fields), SCHEMAS[table_name]
        ), lines.filter(~has_required_fields)

    feature_set = _read_moments_layout(spark, data_dir)
    has_required_fields = count_fields(raw_line) >= feature_set.id_position
    valid_lines = lines.filter(has_required_fields).withColumn(
        "feature_set", lit(feature_set.name)
    )
    table_df = (
        valid_lines
        if table_name == "feature_lines"
        else parse_moments(valid_lines, feature_set)
    )
    return table_df, lines.filter(~has_required_fields)


def _start_unreadable_lines_sink(
    lines: DataFrame | None, source: FileStreamSource, outputs: JobOutputs
) -> list[StreamingQuery]:
    return (
        []
        if lines is None
        else [start_appending(lines, "unreadable_lines", source, outputs)]
    )
