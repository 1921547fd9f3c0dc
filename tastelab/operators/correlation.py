"""Pearson and Spearman correlation matrices, and correlation-based feature selection.

Each task reduces its rows to a count, a mean vector and a scatter matrix with one matrix
product. Only those statistics are shuffled, and a two-level tree aggregation merges them, so no
single task becomes a bottleneck as the number of rows or tasks grows.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tastelab.arrays import iter_group_matrices
from tastelab.frames import create_local_dataframe, will_broadcast
from tastelab.operators.joins import lookup_join, multi_lookup_join
from tastelab.operators.ordering import add_running_totals
from tastelab.storage import materialize

MERGE_BUCKETS = 512

_SCATTER_SCHEMA = "group int, n bigint, mean binary, scatter binary"
_MATRIX_SCHEMA = "group int, a int, b int, n_rows bigint, r double"


class _ScatterStats(NamedTuple):
    n: int
    mean: np.ndarray
    scatter: np.ndarray


def _compute_scatter_stats(rows: np.ndarray) -> _ScatterStats:
    # Shift by the first row so that a constant column has a scatter of exactly zero.
    offsets = rows - rows[0]
    mean_offset = offsets.mean(axis=0)
    offsets -= mean_offset
    return _ScatterStats(len(rows), rows[0] + mean_offset, offsets.T @ offsets)


def _merge_scatter_stats(
    partials: Iterable[tuple[int, _ScatterStats]],
) -> dict[int, _ScatterStats]:
    """Merge statistics per group using the pairwise update of Chan, Golub and LeVeque (1979)."""
    merged = {}
    for group, stats in partials:
        if acc := merged.get(group):
            n, delta = acc.n + stats.n, stats.mean - acc.mean
            scatter = (
                acc.scatter
                + stats.scatter
                + np.outer(delta, delta) * (acc.n * stats.n / n)
            )
            stats = _ScatterStats(n, acc.mean + delta * (stats.n / n), scatter)
        merged[group] = stats
    return merged


def _iter_batch_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _ScatterStats]]:
    for group, _, rows in iter_group_matrices(batches, "group", "values"):
        complete_rows = rows[~np.isnan(rows).any(axis=1)]
        if len(complete_rows):
            yield group, _compute_scatter_stats(complete_rows)


def _deserialise_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _ScatterStats]]:
    for batch in batches:
        for record in batch.to_pylist():
            mean = np.frombuffer(record["mean"])
            scatter = np.frombuffer(record["scatter"]).reshape(len(mean), len(mean))
            yield record["group"], _ScatterStats(record["n"], mean, scatter)


def _serialise_stats(
    group_stats: Mapping[int, _ScatterStats],
) -> Iterator[pa.RecordBatch]:
    for group, (n, mean, scatter) in group_stats.items():
        columns = [
            pa.array([group], pa.int32()),
            [n],
            [mean.tobytes()],
            [scatter.tobytes()],
        ]
        yield pa.record_batch(columns, ["group", "n", "mean", "scatter"])


def _to_correlation_batches(
    group_stats: Mapping[int, _ScatterStats],
) -> Iterator[pa.RecordBatch]:
    for group, (n, _, scatter) in group_stats.items():
        scale = np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal())).ravel()
        r = np.clip(scatter.ravel() / np.where(scale > 0, scale, 1), -1, 1)
        a, b = (index.ravel() for index in np.indices(scatter.shape, np.int32))
        columns = [
            np.full_like(a, group),
            a,
            b,
            np.full(len(a), n),
            pa.array(r, mask=scale == 0),
        ]
        yield pa.record_batch(columns, ["group", "a", "b", "n_rows", "r"])


def compute_vector_correlations(
    df: DataFrame, group_col: str, values_col: str
) -> DataFrame:
    """Compute Pearson ``r`` for all index pairs ``a``, ``b`` of an array column, per integer group.

    Arrays within a group must have the same length. Arrays containing nulls are skipped, and
    ``n_rows`` counts the rest. ``r`` is null where either variable is constant.
    """
    vectors = df.select(
        col(group_col).cast("int").alias("group"),
        col(values_col).cast("array<double>").alias("values"),
    )
    partition_stats = vectors.mapInArrow(
        lambda b: _serialise_stats(_merge_scatter_stats(_iter_batch_stats(b))),
        _SCATTER_SCHEMA,
    )
    bucket_stats = (
        partition_stats.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .repartition("group", "lane")
        .mapInArrow(
            lambda b: _serialise_stats(_merge_scatter_stats(_deserialise_stats(b))),
            _SCATTER_SCHEMA,
        )
    )
    matrices = bucket_stats.repartition("group").mapInArrow(
        lambda b: _to_correlation_batches(_merge_scatter_stats(_deserialise_stats(b))),
        _MATRIX_SCHEMA,
    )
    return matrices.withColumnRenamed("group", group_col)


def compute_average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with nulls and replace each value with its rank in its column, averaging ties.

    Distinct values are ranked rather than rows, so a very common value is never sorted in one
    task, and rows need no shuffle while the rank table is small enough to broadcast. Otherwise it
    takes one join and one aggregation, regardless of the number of columns.
    """
    complete_df = df.select(*columns).dropna()
    counts = (
        complete_df.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    running_counts = add_running_totals(counts, ["value"], ["count"], within=["column"])
    rank = col("running_count") - (col("count") - 1) / 2
    ranks = materialize(running_counts.select("column", "value", rank.alias("rank")))
    if not will_broadcast(ranks):
        return _apply_ranks_in_single_join(complete_df, ranks)
    rank_tables = {
        column: ranks.filter(col("column") == column)
        .drop("column")
        .toDF(column, f"_rank_{i}")
        for i, column in enumerate(columns)
    }
    return multi_lookup_join(complete_df, rank_tables).drop(*columns).toDF(*columns)


def _apply_ranks_in_single_join(df: DataFrame, ranks: DataFrame) -> DataFrame:
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    # Adding zero normalises -0.0 to 0.0, so its string key matches the one in the rank table.
    join_key = concat_ws(":", "column", col("value") + 0).alias("cell")
    unpivoted = indexed.unpivot("_row", df.columns, "column", "value").select(
        "_row", join_key
    )
    ranked = lookup_join(unpivoted, ranks.select(join_key, "column", "rank"), "cell")
    rank_columns = (
        F.max(when(col("column") == c, col("rank"))).alias(c) for c in df.columns
    )
    return ranked.groupBy("_row").agg(*rank_columns).drop("_row")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n_rows`` and ``r``, ignoring rows with nulls."""
    if method not in ("pearson", "spearman"):
        raise ValueError(f"the method must be 'pearson' or 'spearman', not {method!r}")
    if method == "spearman":
        df = compute_average_ranks(df, columns)
    vectors = df.select(lit(0).alias("group"), array(*columns).alias("values"))
    feature_pairs = create_local_dataframe(
        df.sparkSession,
        [
            (*first, *second)
            for first in enumerate(columns)
            for second in enumerate(columns)
        ],
        "a int, feature_a string, b int, feature_b string",
    )
    matrix = feature_pairs.join(
        compute_vector_correlations(vectors, "group", "values"), ["a", "b"], "left"
    )
    return matrix.select(
        "feature_a", "feature_b", zeroifnull("n_rows").alias("n_rows"), "r"
    )


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> dict[str, tuple[str, float]]:
    """Find columns whose absolute correlation with an earlier selected one exceeds ``threshold``.

    Map each redundant column to the first such selected column and their correlation.
    """
    matrix = {(a, b): r for a, b, _, r in correlation_matrix(df, columns).collect()}
    selected, redundant = [], {}
    for column in columns:
        correlated = next(
            (c for c in selected if abs(matrix[c, column] or 0) > threshold), None
        )
        if correlated is None:
            selected.append(column)
        else:
            redundant[column] = (correlated, matrix[correlated, column])
    return redundant
