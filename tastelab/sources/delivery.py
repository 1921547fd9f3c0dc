"""Readers that load the input tables from a delivery of raw text files.

A delivery has this layout. Each entry is a file or directory of part files, optionally compressed::

    triplets                 user, song and play count, tab-separated
    mismatches/reported      the fixed-width mismatch report
    mismatches/accepted      manually accepted matches, in the same layout
    genre/genres             track and label, tab-separated; likewise top_genres and styles
    attributes/<set>.csv     name and type of each field of a set; or <set>.attributes.csv
    features/<set>           the set's comma-separated lines; or <set>.csv

An optional ``locations.json`` in the root overrides table paths, which may be relative or absolute.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tastelab.frames import create_local_dataframe, union_all
from tastelab.functions.numbers import parse_decimal
from tastelab.functions.text import (
    empty_to_null,
    field_at,
    fields_at,
    is_blank,
    split_fields,
)
from tastelab.sources.catalogue import FeatureSet, get_validated_feature_set
from tastelab.sources.files import read_csv, read_lines, read_tsv
from tastelab.sources.schemas import MOMENT_ATTRIBUTES, MOMENTS_SET, SCHEMAS
from tastelab.storage import exists, list_names, read_json

TSV_PATHS = {
    "triplets": "triplets",
    "track_genres": "genre/genres",
    "track_top_genres": "genre/top_genres",
    "track_styles": "genre/styles",
}
REPORT_PATHS = {
    "mismatches": "mismatches/reported",
    "accepted_matches": "mismatches/accepted",
}
ATTRIBUTES_DIR = "attributes"
FEATURES_DIR = "features"
# Default path of each table, relative to the delivery root.
TABLE_PATHS = {
    **TSV_PATHS,
    **REPORT_PATHS,
    "attribute_catalogue": ATTRIBUTES_DIR,
    "feature_lines": FEATURES_DIR,
    "moment_features": f"{FEATURES_DIR}/{MOMENTS_SET}",
}

LOCATIONS_FILE = "locations.json"

ATTRIBUTE_COLUMNS = ("attr_name", "attr_type")
ATTRIBUTE_FILE_SCHEMA = StructType(
    [SCHEMAS["attribute_catalogue"][c] for c in ATTRIBUTE_COLUMNS]
)
# Low bits of a line ID that hold the position within the file; the high bits hold the file index.
FILE_POSITION_BITS = 40
# Low bits of monotonically_increasing_id() that hold the row index within a partition.
ROW_BITS = 33
MAX_BROADCAST_FILES = 1_000_000


def read_declared_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the table path overrides declared in ``locations.json``, if any."""
    file = f"{data_dir}/{LOCATIONS_FILE}"
    overrides = read_json(spark, file) if exists(spark, file) else {}
    if unknown := sorted(overrides.keys() - TABLE_PATHS.keys()):
        raise ValueError(f"{file} names unknown tables: {unknown}")
    return {
        table: path if re.match(r"/|\w+:/", path) else f"{data_dir}/{path}"
        for table, path in overrides.items()
    }


def resolve_table_path(spark: SparkSession, delivery: str, table: str) -> str:
    """Return a table's source file or directory, applying any path override."""
    overrides = read_declared_locations(spark, delivery)
    if table == "moment_features" and table not in overrides:
        features_dir = resolve_table_path(spark, delivery, "feature_lines")
        return _find_feature_set_paths(spark, features_dir).get(
            MOMENTS_SET, f"{features_dir}/{MOMENTS_SET}"
        )
    return overrides.get(table, f"{delivery}/{TABLE_PATHS[table]}")


def _find_feature_set_paths(spark: SparkSession, directory: str) -> dict[str, str]:
    names = list_names(spark, directory)
    paths = {
        re.sub(r"(\.attributes)?(\.csv)?(\.gz)?$", "", n): f"{directory}/{n}"
        for n in names
    }
    if len(paths) < len(names):
        raise ValueError(f"{directory} has several entries for one feature set")
    return paths


def list_dataset_folders(spark: SparkSession, delivery: str) -> dict[str, str]:
    """Return the path of each existing or expected dataset in a delivery.

    Includes feature sets that appear only in the catalogue and extra entries that no job reads. If
    the delivery declares path overrides, datasets are listed per table rather than per entry.
    """
    features_dir = resolve_table_path(spark, delivery, "feature_lines")
    attribute_paths = _find_feature_set_paths(
        spark, resolve_table_path(spark, delivery, "attribute_catalogue")
    )
    feature_paths = {
        name: f"{features_dir}/{name}" for name in attribute_paths
    } | _find_feature_set_paths(spark, features_dir)
    if read_declared_locations(spark, delivery):
        tables = (*TSV_PATHS, *REPORT_PATHS, "attribute_catalogue")
        paths = {table: resolve_table_path(spark, delivery, table) for table in tables}
        other_paths = {
            table: path
            for table, path in paths.items()
            if not path.endswith(".parquet")
        }
    else:
        entries = {
            "triplets",
            "mismatches",
            "genre",
            ATTRIBUTES_DIR,
            *list_names(spark, delivery),
        }
        other_paths = {
            name: f"{delivery}/{name}" for name in sorted(entries - {FEATURES_DIR})
        }
    return other_paths | {
        f"{FEATURES_DIR}/{name}": path for name, path in feature_paths.items()
    }


def read_attribute_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read all attribute files as strings without an explicit schema, then name the columns."""
    if not list_names(spark, directory):
        return create_local_dataframe(spark, [], ATTRIBUTE_FILE_SCHEMA)
    raw_df = read_csv(spark, directory, line_breaks_in_values=True)
    return raw_df.select(*raw_df.columns[:2]).toDF(*ATTRIBUTE_COLUMNS)


def read_attribute_file(
    spark: SparkSession, path: str, schema: StructType = ATTRIBUTE_FILE_SCHEMA
) -> DataFrame:
    """Read a feature set's attributes, assigning ``attr_position`` by file name, then row order."""
    sort_keys = {"_file": input_file_name(), "_place": monotonically_increasing_id()}
    records = read_csv(spark, path, schema, line_breaks_in_values=True).withColumns(
        sort_keys
    )
    records = records.coalesce(1).sortWithinPartitions(*sort_keys).drop(*sort_keys)
    position = (monotonically_increasing_id() + 1).cast("int")
    return records.select(position.alias("attr_position"), "*")


def read_catalogue(spark: SparkSession, delivery: str) -> DataFrame:
    """Union the attribute files of all feature sets into one catalogue."""
    attribute_dfs = (
        read_attribute_file(spark, path).withColumn("feature_set", lit(name))
        for name, path in _find_feature_set_paths(
            spark, resolve_table_path(spark, delivery, "attribute_catalogue")
        ).items()
    )
    return union_all(
        [
            create_local_dataframe(spark, [], SCHEMAS["attribute_catalogue"]),
            *attribute_dfs,
        ]
    )


def _with_file_position(lines: DataFrame) -> DataFrame:
    """Add each line's source ``file`` and position in that file (``place``) without a shuffle.

    Positions are increasing but not consecutive: each is the block's starting byte offset plus the
    row index within the task. A task reads at most one full block, so the sum stays below the next
    block's offset.
    """
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    row_index = monotonically_increasing_id() % 2**ROW_BITS
    indexed_df = lines.withColumn("row", row_index).withColumn(
        "file", input_file_name()
    )
    in_bounds = (col("row") < length) | (start + length == col("_metadata.file_size"))
    overflow_error = raise_error(
        "cannot number the lines; raise spark.sql.files.maxPartitionNum"
    )
    position = when(in_bounds, start + col("row")).otherwise(overflow_error)
    return indexed_df.select("raw_line", "file", position.alias("place"))


def read_feature_lines(spark: SparkSession, delivery: str) -> DataFrame:
    """Read all feature set lines. ``line_id`` increases by file name, then position in the file."""
    features_dir = resolve_table_path(spark, delivery, "feature_lines")
    paths = _find_feature_set_paths(spark, features_dir)
    if not paths:
        raise FileNotFoundError(f"no feature sets in {features_dir}")
    scans = {name: read_lines(spark, path) for name, path in paths.items()}
    files = [file for scan in scans.values() for file in sorted(scan.inputFiles())]
    file_index_df = create_local_dataframe(
        spark, enumerate(files), "file_no bigint, file string"
    )
    if len(files) <= MAX_BROADCAST_FILES:
        file_index_df = broadcast(file_index_df)
    lines = union_all(
        _with_file_position(scan).withColumn("feature_set", lit(name))
        for name, scan in scans.items()
    )
    line_id = (shiftleft("file_no", FILE_POSITION_BITS) + col("place")).alias("line_id")
    return lines.join(file_index_df, "file", "left").select(
        line_id, "feature_set", "raw_line"
    )


def parse_moments(lines: DataFrame, layout: FeatureSet) -> DataFrame:
    """Parse raw moments lines into ``moment_features`` rows, without normalising track IDs."""
    positions = lit(layout.positions_of(MOMENT_ATTRIBUTES.values()))
    line = col("raw_line")
    fields = split_fields(line)
    parsed_df = lines.filter(~is_blank(line)).select(
        empty_to_null(field_at(fields, lit(layout.id_position))).alias("raw_track_id"),
        transform(fields_at(fields, positions), parse_decimal).alias("values"),
    )
    values = (col("values")[index] for index in range(len(MOMENT_ATTRIBUTES)))
    return parsed_df.select("raw_track_id", *values).toDF(
        *SCHEMAS["moment_features"].names
    )


def read_moment_features(spark: SparkSession, delivery: str) -> DataFrame:
    """Read the moments feature set using the layout from its attribute file."""
    layout = get_validated_feature_set(read_catalogue(spark, delivery), MOMENTS_SET)
    return parse_moments(
        read_lines(spark, resolve_table_path(spark, delivery, "moment_features")),
        layout,
    )


def read_raw_table(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Read an input table from its raw files."""
    if table in TSV_PATHS:
        return read_tsv(
            spark, resolve_table_path(spark, delivery, table), SCHEMAS[table]
        )
    if table in REPORT_PATHS:
        return read_lines(spark, resolve_table_path(spark, delivery, table))
    readers = {
        "attribute_catalogue": read_catalogue,
        "feature_lines": read_feature_lines,
        "moment_features": read_moment_features,
    }
    return readers[table](spark, delivery)
