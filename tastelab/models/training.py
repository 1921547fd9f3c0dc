"""Partition sizing for Spark ML estimators."""

import math

# Small inputs use small partitions, up to a capped count; large inputs use full-size partitions.
SMALL_PARTITION_ROWS = 40_000
SMALL_PARTITION_COUNT = 8
FULL_PARTITION_ROWS = 2_000_000


def choose_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for training.

    Spark ML seeds its random number generator per partition. Deriving the count from the data
    alone makes the model reproducible across clusters.
    """
    n_small_partitions = min(
        SMALL_PARTITION_COUNT, math.ceil(n_rows / SMALL_PARTITION_ROWS)
    )
    return max(1, n_small_partitions, math.ceil(n_rows / FULL_PARTITION_ROWS))
