"""Counts, descriptive statistics, histograms and quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tastelab.frames import union_all
from tastelab.functions.aggregates import total
from tastelab.functions.numbers import bin_start, ratio
from tastelab.functions.text import quote_name
from tastelab.operators.ordering import add_running_totals
from tastelab.operators.skew import aggregate_per_key

# SQL templates for a numeric column's descriptive statistics. Min and max keep the column's type.
STATISTICS = {
    "n_values": "count({0})",
    "mean_value": "avg(double({0}))",
    "stddev_value": "stddev_samp(double({0})) * int(min({0}) < max({0}))",
    "min_value": "min({0})",
    "max_value": "max({0})",
}


def _build_statistic_exprs(column: str) -> list[str]:
    return [
        f"{sql.format(quote_name(column))} AS {name}"
        for name, sql in STATISTICS.items()
    ]


def describe_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of a column per group."""
    return df.groupBy(*by).agg(*map(expr, _build_statistic_exprs(column)))


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``STATISTICS`` for same-typed columns in one pass, naming each in ``feature``."""
    structs = [
        struct(lit(column).alias("feature"), *map(expr, _build_statistic_exprs(column)))
        for column in columns
    ]
    stats = df.groupBy(*by).agg(array(*structs).alias("described"))
    return stats.select(*by, inline("described"))


def describe_weighted(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str
) -> DataFrame:
    """Compute the count, mean and sample standard deviation with ``weight`` as a frequency weight.

    Statistics are computed per distinct weight and then pooled, which avoids the precision loss
    of a raw sum of squares.
    """
    stats = describe_columns(df, columns, [*by, weight])
    n = col("n_values") * col(weight)
    mean = col("mean_value")
    window = Window.partitionBy(*by, "feature")
    stats = stats.withColumn(
        "centre", ratio(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    ss_within = zeroifnull("stddev_value") ** 2 * (n - col(weight))
    ss_between = n * (mean - col("centre")) ** 2
    has_variance = (F.min("min_value") < F.max("max_value")).cast("int")
    return stats.groupBy(*by, "feature").agg(
        F.sum(n).alias("n_values"),
        F.max("centre").alias("mean_value"),
        (sqrt(ratio(F.sum(ss_within + ss_between), F.sum(n) - 1)) * has_variance).alias(
            "stddev_value"
        ),
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named table in one query, returning ``source`` and ``n_rows``."""
    return union_all(
        table.agg(lit(name).alias("source"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )


def aggregate_by_each_key(
    df: DataFrame, keys: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each key column separately, using grouping sets for one scan and one shuffle.

    ``keys`` maps names to columns. Rows grouped by a column have the corresponding name in
    ``kind`` and null in the other key columns.
    """
    columns = list(keys.values())
    kind = coalesce(
        *(when(grouping(column) == 0, name) for name, column in keys.items())
    )
    grouped = df.groupingSets([[column] for column in columns], *columns)
    return grouped.agg(kind.alias("kind"), *aggregates)


def count_distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute ``n_rows`` and each column's distinct count, including null, in one pass.

    ``columns`` maps each output name to the column it counts.
    """
    value_counts = aggregate_by_each_key(df, columns, count("*").alias("n_rows"))
    n_rows = total("n_rows", col("kind") == next(iter(columns))).alias("n_rows")
    return value_counts.agg(
        n_rows, *(count_if(col("kind") == name).alias(name) for name in columns)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with total (``n_rows``) and distinct (``n_variants``) counts."""

    def count_variants(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*rows.columns).count().groupBy(key)
        return grouped.agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_variants")
        )

    non_null_df = df.filter(col(key).isNotNull())
    return aggregate_per_key(non_null_df, key, count_variants).filter(col("n_rows") > 1)


def compute_key_coverage(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """For each combination of tables, count the non-null keys in exactly those as ``n_keys``.

    The result has a boolean column for each table, under its name in ``tables``.
    """
    tagged_keys = union_all(
        table.select(key, lit(1 << bit).alias("found_in"))
        for bit, table in enumerate(tables.values())
    )
    key_masks = (
        tagged_keys.dropna(subset=key)
        .groupBy(key)
        .agg(bit_or("found_in").alias("found_in"))
    )
    flags = (
        (bit_get("found_in", lit(bit)) == 1).alias(name)
        for bit, name in enumerate(tables)
    )
    return (
        key_masks.groupBy("found_in")
        .agg(count("*").alias("n_keys"))
        .select(*flags, "n_keys")
    )


def compute_histogram(df: DataFrame, column: str, bin_width: int) -> DataFrame:
    """Return ``bin_start``, ``n_values`` and ``total`` per non-empty bin of an integer column."""
    bins = df.groupBy(bin_start(col(column), bin_width).alias("bin_start"))
    return bins.agg(count("*").alias("n_values"), F.sum(column).alias("total"))


def percentiles(frequencies: DataFrame, by: str, pcts: Sequence[int]) -> DataFrame:
    """Return each group's ``value`` at each percentile ``pct`` (1 to 100), with its ``n_values``.

    ``frequencies`` has each group's distinct values in ``value`` and their counts in ``n``.
    """
    if not all(0 < pct <= 100 for pct in pcts):
        raise ValueError(f"percentiles must lie between 1 and 100, not {list(pcts)}")
    cumulative = add_running_totals(frequencies, ["value"], ["n"], within=[by])
    candidates = cumulative.withColumn("pct", explode(lit(list(pcts))))
    target = col("overall_n") * col("pct")
    running_count = col("running_n")
    contains_target = ((running_count - col("n")) * 100 < target) & (
        target <= running_count * 100
    )
    return candidates.filter(contains_target).select(
        by, "pct", col("overall_n").alias("n_values"), "value"
    )
