"""Sampling, train/test splits, bootstrapping and class balancing."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from tastelab.frames import collect_with_limit, union_all
from tastelab.functions.labels import (
    NUM_BUCKETS,
    hash_bucket,
    in_hash_sample,
    split_name,
)
from tastelab.operators.encoding import MAX_CLASSES
from tastelab.operators.ordering import add_row_numbers

DRAWS_PER_TASK = 5_000_000
# Broadcast inputs up to this size: each row matches a large share of the draws, causing join skew.
MAX_BROADCAST_ROWS = 10_000


def class_sizes(frame: DataFrame, label: str = "label") -> dict[Any, int]:
    """Return the row count of each observed class, sorted by label. Null labels are ignored."""
    sizes = frame.dropna(subset=label).groupBy(label).count()
    return dict(sorted(collect_with_limit(sizes, MAX_CLASSES, "classes")))


def _select_by_class(label: str, predicates: Mapping[Any, Column]) -> Column:
    cases = (
        when(col(label) == value, predicate) for value, predicate in predicates.items()
    )
    return coalesce(*cases, lit(False))


def random_split(frame: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Add a ``split`` column, assigned randomly and independently for each row.

    The assignment depends on partitioning, so write the result before using both splits.
    ``HashSplit`` does not have this limitation.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {train_fraction}")
    return frame.withColumn("split", split_name(rand(seed) < train_fraction))


def sample_by_class(
    frame: DataFrame, fractions: Mapping[Any, float], seed: int, label: str = "label"
) -> DataFrame:
    """Take a stratified sample using per-class fractions. Unlisted classes are dropped."""
    # Row order after a shuffle is nondeterministic. Sort so a retried task samples the same rows.
    return frame.sortWithinPartitions(*frame.columns).sampleBy(
        label, dict(fractions), seed
    )


def hash_sample_by_class(
    frame: DataFrame,
    fractions: Mapping[Any, float],
    key: str,
    seed: int,
    label: str = "label",
) -> DataFrame:
    """Sample a fraction of each class's keys, deterministically across runs and partitionings."""
    predicates = {
        value: in_hash_sample(fraction, seed, key)
        for value, fraction in fractions.items()
    }
    return frame.filter(_select_by_class(label, predicates))


def undersample(
    frame: DataFrame, key: str, seed: int, label: str = "label"
) -> DataFrame:
    """Keep the minority class and downsample the others to about the same size by key hash.

    The input is scanned twice, so it should be materialized.
    """
    sizes = class_sizes(frame, label)
    threshold = NUM_BUCKETS * min(sizes.values(), default=0)
    predicates = {
        value: hash_bucket(seed, key) * size < threshold
        for value, size in sizes.items()
    }
    return frame.filter(_select_by_class(label, predicates))


def bootstrap(frame: DataFrame, n_draws: int, seed: int) -> DataFrame:
    """Sample exactly ``n_draws`` rows independently with replacement. Empty input stays empty.

    Rows are numbered by their content and each draw hashes to a row number, so the sample does not
    depend on the order or partitioning of the input.
    """
    spark = frame.sparkSession
    # Duplicate rows are interchangeable; the partition id is only a salt to spread them over ranges.
    salted = frame.withColumn("_origin", spark_partition_id())
    numbered, n_rows = add_row_numbers(salted, salted.columns, "_row")
    if not n_rows:
        return frame.limit(0)
    n_tasks = max(spark.sparkContext.defaultParallelism, n_draws // DRAWS_PER_TASK)
    draws = spark.range(n_draws, numPartitions=n_tasks).select(
        pmod(xxhash64(lit(seed), "id"), lit(n_rows)).alias("_row")
    )
    if n_rows <= MAX_BROADCAST_ROWS:
        numbered = broadcast(numbered)
    return draws.join(numbered, "_row").select(*frame.columns)


def poisson_bootstrap(frame: DataFrame, mean_copies: float, seed: int) -> DataFrame:
    """Bootstrap without a shuffle by repeating each row a Poisson-distributed number of times."""
    ordered = frame.sortWithinPartitions(*frame.columns)
    return ordered.sample(withReplacement=True, fraction=float(mean_copies), seed=seed)


def oversample(frame: DataFrame, seed: int, label: str = "label") -> DataFrame:
    """Keep the majority class and resample the others with replacement to the same size.

    If several classes tie for the majority, the one with the smallest label is used. The input is
    scanned several times, so it should be materialized.
    """
    sizes = class_sizes(frame, label)
    if len(sizes) < 2:
        return frame
    majority_class = max(sizes, key=sizes.get)
    rows_by_class = {value: frame.filter(col(label) == value) for value in sizes}
    return union_all(
        (
            class_rows
            if value == majority_class
            else bootstrap(class_rows, sizes[majority_class], seed)
        )
        for value, class_rows in rows_by_class.items()
    )
