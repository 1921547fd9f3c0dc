"""Readers for the input tables in a data directory, stored as Parquet or as a raw delivery."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tastelab.sources.delivery import (
    read_declared_locations,
    resolve_table_path,
    read_raw_table,
)
from tastelab.sources.schemas import SCHEMAS
from tastelab.storage import exists, get_modification_time


class InputError(ValueError):
    """Raised when an input table is missing or does not match its expected schema."""


def find_parquet_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the declared path (default ``<table>.parquet``) if it exists as Parquet, else None."""
    path = read_declared_locations(spark, data_dir).get(
        table, f"{data_dir}/{table}.parquet"
    )
    return path if path.endswith(".parquet") and exists(spark, path) else None


def is_parquet(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table is stored as Parquet."""
    return find_parquet_path(spark, data_dir, table) is not None


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from Parquet if available, falling back to its raw text files.

    Raises ``InputError`` if neither exists, or if a column is missing or has the wrong type.
    """
    if not (path := find_parquet_path(spark, data_dir, table)):
        if not exists(spark, raw_path := resolve_table_path(spark, data_dir, table)):
            relative_path = raw_path.removeprefix(f"{data_dir}/")
            raise InputError(
                f"{data_dir} has neither {table}.parquet nor {relative_path}"
            )
        return read_raw_table(spark, str(data_dir), table)
    _validate_schema(spark, table, path, get_modification_time(spark, path))
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, validating all of them up front."""
    return {table: read_table(spark, data_dir, table) for table in tables}


@lru_cache(maxsize=256)
def _validate_schema(spark: SparkSession, table: str, path: str, version: int) -> None:
    """Validate the schema once per table ``version``, since reading a footer runs a Spark job."""
    actual_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    invalid_columns = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType
    ]
    if invalid_columns:
        raise InputError(f"{path} lacks the columns: {', '.join(invalid_columns)}")
