"""Jobs that load, validate and profile the audio feature sets.

Blank lines are skipped; all other lines are split on every comma. A numeric field that is missing,
unparseable or too large for decimal(18,9) becomes null.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tastelab.frames import collect_with_limit, create_local_dataframe
from tastelab.functions.numbers import parse_decimal
from tastelab.operators import feature_lines
from tastelab.operators.correlation import compute_vector_correlations
from tastelab.operators.statistics import describe_values
from tastelab.session import run_in_parallel
from tastelab.sources.catalogue import (
    MAX_ATTRIBUTES,
    list_feature_sets,
    get_validated_feature_set,
)
from tastelab.sources.schemas import CATALOGUE_TYPES, MOMENTS_SET
from tastelab.sources.tables import is_parquet, read_table
from tastelab.storage import JobOutputs, encode_folder_name, materialize

__all__ = [
    "catalogue_schemas",
    "correlated_feature_pairs",
    "describe_feature_sets",
    "feature_line_width_check",
    "feature_set_coverage",
    "load_feature_sets_inferred",
    "load_feature_sets_typed",
    "load_moment_features",
    "merge_feature_sets",
    "typing_loss_report",
]


def _read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_lines")


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attribute_catalogue")


def _write_sets(outputs: JobOutputs, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write each feature set's table under ``sets/`` and return the relative paths by set name."""
    paths = {name: f"sets/{encode_folder_name(name)}" for name in tables}
    write_tasks = (
        partial(outputs.write, paths[name], table) for name, table in tables.items()
    )
    run_in_parallel(outputs.spark, *write_tasks)
    return paths


def catalogue_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feature set's schema from the catalogue and flag sets with an unknown type.

    Returns one row per set, with fields ordered by position. A set whose ``is_valid`` is false
    cannot be loaded until its catalogue entries are corrected.
    """
    type_cases = (
        when(col("attr_type") == name, data_type.simpleString())
        for name, data_type in CATALOGUE_TYPES.items()
    )
    field_type = coalesce(*type_cases, lit("unknown"))
    field = struct("attr_position", "attr_name", field_type.alias("type"))
    grouped = _read_catalogue(spark, data_dir).groupBy("feature_set")
    return grouped.agg(sort_array(collect_list(field)).alias("fields")).selectExpr(
        "feature_set",
        "size(fields) AS n_fields",
        "fields.attr_name AS field_names",
        "fields.type AS field_types",
        "NOT array_contains(fields.type, 'unknown') AS is_valid",
    )


def feature_line_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the field count of each feature set's lines against the catalogue.

    Run this before relying on field positions: a missing or extra comma silently shifts all later
    values into the wrong columns. Sets found only in the data or only in the catalogue are included.
    """
    return feature_lines.line_widths(
        _read_feature_lines(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def typing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each numeric attribute that silently become null when cast.

    ``n_present`` counts non-empty fields, and ``n_lost`` counts those that are unparseable or
    overflow. Rounding does not count as a loss.
    """
    cast_failures = feature_lines.typing_losses(_read_feature_lines(spark, data_dir))
    catalogue = _read_catalogue(spark, data_dir)
    return feature_lines.for_numeric_attributes(
        cast_failures, catalogue, counts=["n_present", "n_lost"]
    )


def feature_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and missing tracks of each feature set.

    ``n_missing`` counts tracks that are absent from this set but present in another catalogued set.
    In a merge, these rows would have nulls for this set's features.
    """
    feature_sets = list_feature_sets(_read_catalogue(spark, data_dir))
    return feature_lines.track_coverage(
        _read_feature_lines(spark, data_dir), feature_sets
    )


def describe_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric attributes of all feature sets in a single scan.

    Returns the count, mean, sample standard deviation, minimum and maximum of the successfully
    parsed values. Attributes with no valid values are included with a count of 0.
    """
    fields = feature_lines.fields(_read_feature_lines(spark, data_dir))
    values = fields.withColumn("value", parse_decimal(col("text")))
    stats = describe_values(values, "value", by=feature_lines.ATTRIBUTE_KEY)
    catalogue = _read_catalogue(spark, data_dir)
    return feature_lines.for_numeric_attributes(stats, catalogue, counts=["n_values"])


def correlated_feature_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """List the strongly correlated attribute pairs within each set, as candidates to drop.

    Pearson's ``r`` is computed over a set's ``n_rows`` records without nulls. A pair is listed once
    if the absolute value of ``r`` exceeds ``threshold``.
    """
    feature_sets = list_feature_sets(_read_catalogue(spark, data_dir))
    typed_df = feature_lines.typed_records(
        _read_feature_lines(spark, data_dir), feature_sets
    )
    pairs = compute_vector_correlations(typed_df, "set_no", "feature_values")
    correlated_pairs = pairs.filter((col("a") < col("b")) & (F.abs("r") > threshold))
    set_metadata = create_local_dataframe(
        spark,
        [
            (
                set_no,
                s.name,
                s.numeric_positions,
                [attribute.name for attribute in s.numeric],
            )
            for set_no, s in enumerate(feature_sets)
        ],
        "set_no int, feature_set string, positions array<int>, names array<string>",
    )
    return correlated_pairs.join(broadcast(set_metadata), "set_no").selectExpr(
        "feature_set",
        "positions[a] AS position_a",
        "positions[b] AS position_b",
        "names[a] AS name_a",
        "names[b] AS name_b",
        "n_rows",
        "r",
    )


def load_moment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the moments set to its catalogue schema and write ``moments`` with short column names.

    Raises ``CatalogueError`` if the set has an unknown type or lacks one of the ten features.
    """
    feature_set = get_validated_feature_set(
        _read_catalogue(spark, data_dir), MOMENTS_SET
    )
    typed_df = feature_lines.typed_moments(
        _read_feature_lines(spark, data_dir), feature_set
    )
    return JobOutputs(spark, "load_moment_features", output_dir).write(
        "moments", typed_df
    )


def load_feature_sets_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast each feature set to its catalogue schema and write it as a table with named columns.

    The lines are parsed once. Sets that are missing from the catalogue or have an unknown type are
    recorded in ``refused_sets`` with a rejection reason; the remaining sets are still loaded.
    """
    outputs = JobOutputs(spark, "load_feature_sets_typed", output_dir)
    lines = _read_feature_lines(spark, data_dir)
    catalogue = _read_catalogue(spark, data_dir)
    feature_sets = list_feature_sets(catalogue)
    valid_sets = [s for s in feature_sets if not s.problem]
    schema_errors = [(s.name, s.problem) for s in feature_sets if s.problem]
    rejected_df = (
        lines.select("feature_set")
        .distinct()
        .join(catalogue, "feature_set", "anti")
        .withColumn("reason", lit("not in the catalogue"))
        .unionByName(
            create_local_dataframe(
                spark, schema_errors, "feature_set string, reason string"
            )
        )
    )
    typed_df, n_rejected = run_in_parallel(
        spark,
        lambda: materialize(
            feature_lines.typed_records(lines, valid_sets), partition_by="set_no"
        ),
        lambda: outputs.write("refused_sets", rejected_df).count(),
    )
    tables = {
        s.name: feature_lines.as_catalogue_columns(
            typed_df.filter(f"set_no = {set_no}"), s
        )
        for set_no, s in enumerate(valid_sets)
    }
    outputs.report(
        {"tables": _write_sets(outputs, tables), "n_refused_sets": n_rejected}
    )
    return typed_df.select("line_id", "feature_set", "track_id", "feature_values")


def load_feature_sets_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each feature set's schema from all of its values and write it as a typed table.

    All schemas are inferred in a single scan, whereas the CSV reader would need one scan per set.
    """
    outputs = JobOutputs(spark, "load_feature_sets_inferred", output_dir)
    lines = _read_feature_lines(spark, data_dir)
    inferred_types = outputs.write("inferred_types", feature_lines.infer_types(lines))
    schemas = defaultdict(dict)
    for row in collect_with_limit(
        inferred_types, MAX_ATTRIBUTES, "columns in all feature sets"
    ):
        schemas[row.feature_set][row.field_position] = row.spark_type

    if is_parquet(spark, data_dir, "feature_lines"):
        set_index = create_local_dataframe(
            spark, enumerate(schemas), "set_no int, feature_set string"
        )
        partitioned = materialize(
            lines.join(broadcast(set_index), "feature_set"), partition_by="set_no"
        )
        lines_by_set = {
            name: partitioned.filter(f"set_no = {set_no}")
            for set_no, name in enumerate(schemas)
        }
    else:
        # Raw input already has one directory per set, so each filter reads only that directory.
        lines_by_set = {
            name: lines.filter(col("feature_set") == name) for name in schemas
        }
    tables = {
        name: feature_lines.as_inferred_columns(lines_by_set[name], schemas[name])
        for name in schemas
    }
    outputs.report({"tables": _write_sets(outputs, tables)})
    return inferred_types.drop("spark_type")


def merge_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all feature sets into one row per track, keeping the track's latest record in each set.

    ``feature_values`` concatenates the numeric values of all sets, ordered by set name, with nulls
    where a track is missing from a set. Writes ``merged_features`` and ``merged_columns``, which
    maps each array index to its attribute.
    """
    outputs = JobOutputs(spark, "merge_feature_sets", output_dir)
    lines = _read_feature_lines(spark, data_dir)
    present_sets = lines.select("feature_set").distinct()
    feature_sets = list_feature_sets(
        _read_catalogue(spark, data_dir).join(present_sets, "feature_set", "semi")
    )
    attributes = [(s.name, a.position, a.name) for s in feature_sets for a in s.numeric]
    column_mapping = create_local_dataframe(
        spark,
        [(index, *attribute) for index, attribute in enumerate(attributes)],
        "value_index int, feature_set string, attr_position int, attr_name string",
    )
    merged, _ = run_in_parallel(
        spark,
        partial(
            outputs.write,
            "merged_features",
            feature_lines.merge_by_track(lines, feature_sets),
        ),
        partial(outputs.write, "merged_columns", column_mapping),
    )
    return merged
