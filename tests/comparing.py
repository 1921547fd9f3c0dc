"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import json
import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a statement in an in-process DuckDB with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection.execute(sql)


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and small floating-point differences."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    result = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list | tuple):
            return (1, [sort_key(item) for item in value])
        return (0,) if value is None else (1, value)

    return sorted(rows, key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def get_shuffled_columns(df):
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
