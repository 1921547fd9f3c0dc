"""Column expressions for parsing fixed-width and comma-separated lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    nullif,
    octet_length,
    replace,
    split,
    substring,
    transform,
    trim,
)


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def fixed_width_field(line: Column, start: int, length: int) -> Column:
    """Extract the space-trimmed field at the 1-based position ``start``, or null if it is empty."""
    return empty_to_null(trim(substring(line, start, length)))


def unquote(key: Column) -> Column:
    """Remove all single quotes from an id, then trim spaces."""
    return trim(replace(key, lit("'"), lit("")))


def split_fields(line: Column) -> Column:
    """Split a line on every comma, including commas inside quotes."""
    return split(line, ",")


def count_fields(line: Column) -> Column:
    """Count the fields in a line without splitting it."""
    return octet_length(line) - octet_length(replace(line, lit(","), lit(""))) + 1


def field_at(fields: Column, position: Column) -> Column:
    """Return the space-trimmed field at a 1-based position, or null if out of bounds."""
    return trim(get(fields, position - 1))


def fields_at(fields: Column, positions: Column) -> Column:
    """Return the space-trimmed fields at an array of positions, with null where out of bounds."""

    def select_fields(field_array: Column) -> Column:
        return transform(positions, lambda position: field_at(field_array, position))

    # Bind the fields to a lambda argument so they are evaluated once rather than per position.
    return transform(array(fields), select_fields)[0]
