"""Executor-side conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, mapping nulls to NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def iter_group_matrices(
    batches: Iterable[pa.RecordBatch], group_col: str, vector_col: str
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield the group id, rows and vector matrix for each group within each batch."""
    for batch in batches:
        group_ids = batch[group_col].to_numpy()
        for group_id in pc.unique(batch[group_col]).to_pylist():
            in_group = group_ids == group_id
            rows = batch if in_group.all() else batch.filter(in_group)
            yield group_id, rows, as_matrix(rows[vector_col])
