"""Schemas of the nine input tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOMENTS_SET = "moments"

# Maps the short names of the ten moment features to their attribute catalogue names.
MOMENT_ATTRIBUTES = {
    **{
        f"sd{n}": f"Method_of_Moments_Overall_Standard_Deviation_{n}"
        for n in range(1, 6)
    },
    **{f"a{n}": f"Method_of_Moments_Overall_Average_{n}" for n in range(1, 6)},
}
MOMENT_FEATURES = tuple(MOMENT_ATTRIBUTES)

# Supported attribute catalogue type names. Matching is exact and case-sensitive.
CATALOGUE_TYPES = {
    "string": StringType(),
    "STRING": StringType(),
    "NUMERIC": DecimalType(18, 9),
    "real": DecimalType(18, 9),
}
NUMERIC_TYPE_NAMES = tuple(
    name
    for name, data_type in CATALOGUE_TYPES.items()
    if isinstance(data_type, DecimalType)
)

# Regex for valid values of each ID column.
ID_PATTERNS = {
    "user_id": "[0-9a-f]{40}",
    "song_id": "SO[0-9A-Z]{16}",
    "track_id": "TR[0-9A-Z]{16}",
}

# Maps each track label table to its label column.
LABEL_TABLES = {
    "track_genres": "genre",
    "track_top_genres": "top_genre",
    "track_styles": "style",
}


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


SCHEMAS = {
    "triplets": _build_string_schema("user_id", "song_id", "play_count"),
    "mismatches": _build_string_schema("raw_line"),
    "accepted_matches": _build_string_schema("raw_line"),
    "attribute_catalogue": StructType(
        [
            StructField("feature_set", StringType()),
            StructField("attr_position", IntegerType()),
            *_build_string_schema("attr_name", "attr_type"),
        ]
    ),
    "feature_lines": StructType(
        [
            StructField("line_id", LongType()),
            *_build_string_schema("feature_set", "raw_line"),
        ]
    ),
    "moment_features": StructType(
        [
            StructField("raw_track_id", StringType()),
            *(
                StructField(name.lower(), DecimalType(18, 9))
                for name in MOMENT_ATTRIBUTES.values()
            ),
        ]
    ),
    **{
        table: _build_string_schema("track_id", label)
        for table, label in LABEL_TABLES.items()
    },
}
