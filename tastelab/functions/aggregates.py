"""Aggregate expressions with well-defined results for nulls and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sqrt,
    var_pop,
    when,
)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def count_distinct_with_null(column: str) -> Column:
    """Count the distinct values in a column, treating null as a value."""
    return count_distinct(column) + (count_if(isnull(column)) > 0).cast("bigint")


def root_mean_squared_error(label_col: str, prediction_col: str) -> Column:
    """Compute the RMSE over rows with a non-null prediction."""
    error = col(label_col).cast("double") - col(prediction_col)
    return sqrt(avg(error * error))


def sum_squared_deviations(values: Column, centre: Column) -> Column:
    """Sum a group's squared deviations from ``centre``, an aggregate over the same group."""
    return count(values) * (var_pop(values) + (avg(values) - centre) ** 2)
