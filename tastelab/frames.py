"""Helpers for creating and collecting small DataFrames and estimating DataFrame sizes."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooManyRowsError(ValueError):
    """A table expected to be small, such as a catalogue or class list, exceeds its row limit."""


def collect_with_limit(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def fill_missing_groups(
    summary: DataFrame,
    group_col: str,
    groups: Iterable[str],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Reindex a summary to ``groups``; missing groups get 0 in ``counts`` and null elsewhere."""
    all_groups = create_local_dataframe(
        summary.sparkSession, [(name,) for name in groups], f"{group_col} string"
    )
    return all_groups.join(summary, group_col, "left").fillna(0, list(counts))


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate, which is close for file scans but far too high after a join."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_broadcast(frame: DataFrame) -> bool:
    """Whether a table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
