"""Helpers for processing Arrow batches with bounded memory and summing per-partition results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``max_bytes`` of ``column``, never splitting a value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = np.cumsum(sizes, dtype=np.int64) // max_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak allocation.
        pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string."""
    return texts.cast(pa.large_binary()).to_pylist()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def as_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each consecutive segment of an array as one Arrow binary value."""
    offsets = sizes_to_offsets(sizes) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def sum_partition_vectors(
    frame: DataFrame,
    compute_vectors: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors yielded by ``compute_vectors`` across all partitions.

    Spark aggregates them element-wise, so the driver collects at most ``size`` values regardless
    of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(compute_vectors(batches), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = frame.mapInArrow(sum_partition, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
