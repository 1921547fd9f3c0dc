"""Hot key detection and skew-aware aggregation.

Hot keys are detected from a small sample. The sample affects only how rows are partitioned, never
which rows are aggregated, so results do not depend on it. If given, ``keys_like`` is sampled
instead of the input: a table with the same keys that is cheaper to scan.
"""

import math
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from tastelab.frames import estimated_bytes, union_all

# A key is hot if it reaches both this row count and this fraction of an average shuffle partition.
HOT_KEY_ROWS = 5_000
HOT_KEY_PARTITION_FRACTION = 0.1
SAMPLED_ROWS_PER_HOT_KEY = 15
MAX_HOT_KEYS = 1_000
# Below this size, a second shuffle is cheaper than the extra scans needed to avoid it.
MIN_BYTES_TO_GATHER = 64 * 2**20
# Compressed ids expand to about 20 times this size in a task's aggregation hash table.
SHUFFLE_BYTES_PER_TASK = 4 * 2**20
MAX_SHUFFLE_TASKS = 20_000
# Spark's size estimate exceeds this value when a table has no statistics.
UNKNOWN_BYTES = 2**55


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(
    tables: Sequence[DataFrame], key: str, n_tasks: int | None = None
) -> dict[Any, int]:
    """Map the hottest keys (up to ``MAX_HOT_KEYS``) to the index of the table each occurs in most.

    ``n_tasks`` is the target partition count, defaulting to the session's shuffle partitions.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sample = union_all(
        table.select(col(key).alias("key"), lit(index).alias("owner")).sample(
            fraction, index
        )
        for index, table in enumerate(tables)
    )
    counts = sample.groupBy("key", "owner").count()
    n_tasks = n_tasks or get_shuffle_partitions(sample)
    avg_partition_rows = counts.agg(F.sum("count")).scalar() / n_tasks
    threshold = greatest(
        HOT_KEY_PARTITION_FRACTION * avg_partition_rows, lit(fraction * HOT_KEY_ROWS)
    )
    hottest = counts.filter(col("count") >= threshold).orderBy(desc("count"), "owner")
    return {
        row.key: row.owner for row in reversed(hottest.limit(MAX_HOT_KEYS).collect())
    }


def null_safe_isin(key: str, values: Collection[Any]) -> Column:
    """Test whether ``key`` is in ``values``, which may include null. The result is never null."""
    is_match = col(key).isNotNull() & col(key).isin(
        [v for v in values if v is not None]
    )
    return is_match | col(key).isNull() if None in values else is_match


def aggregate_per_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate(df)``, a chain of aggregations whose grouping keys all include ``key``.

    When map-side aggregation is ineffective, as with user-song pairs, Spark would shuffle the
    whole table at every step. Instead, rows with non-hot keys are repartitioned by ``key`` once.
    Hot keys use the default plan: partial aggregation followed by a shuffle. So do small tables
    and tables with too many hot keys to list. The partition count scales with the table size to
    keep task size bounded.
    """
    key_source = df if keys_like is None else keys_like
    n_bytes = estimated_bytes(key_source)
    n_tasks = get_shuffle_partitions(df)
    if n_bytes < UNKNOWN_BYTES:
        n_tasks = max(
            n_tasks, min(math.ceil(n_bytes / SHUFFLE_BYTES_PER_TASK), MAX_SHUFFLE_TASKS)
        )
    if (
        n_bytes < MIN_BYTES_TO_GATHER
        or len(hot := hot_keys([key_source], key, n_tasks)) >= MAX_HOT_KEYS
    ):
        return aggregate(df)
    is_hot = null_safe_isin(key, hot)
    non_hot_result = aggregate(df.filter(~is_hot).repartition(n_tasks, key))
    return (
        non_hot_result.unionByName(aggregate(df.filter(is_hot)))
        if hot
        else non_hot_result
    )
