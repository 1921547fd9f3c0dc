"""Streaming top-k reranking of candidate batches by exact inner product."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tastelab.llm.batches import places

MATCH_SCHEMA = "query_no long, query_id long, vec_id long, score double"
SCORE_BATCH_SIZE = 2**20
# Bound on the rounding difference between a matrix product and a sequential sum, relative to the
# product of the vector norms.
ROUNDING_TOLERANCE = 1e-12


class TopKAccumulator:
    """Track the top ``k`` candidates for each query, breaking ties by smaller id.

    Matrix products are only used to prefilter candidates. Final scores are summed sequentially, so
    identical vectors get exactly the same score regardless of batching.
    """

    def __init__(
        self, query_nos: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._query_nos = query_nos
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._slack = ROUNDING_TOLERANCE * np.linalg.norm(queries, axis=1)
        self._floor = np.full(len(queries), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._n_unranked = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidates against the queries at ``query_indices``, excluding self-matches by id."""
        batch_size = max(
            1, SCORE_BATCH_SIZE // max(len(ids), self._k * vectors.shape[1])
        )
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for start in range(0, len(query_indices), batch_size):
            batch_indices = query_indices[start : start + batch_size]
            approx_scores = self._queries[batch_indices] @ vectors.T
            is_not_self = self._query_ids[batch_indices, None] != ids
            thresholds = self._floor[batch_indices]
            if len(ids) > self._k:
                partitioned = np.partition(
                    np.where(is_not_self, approx_scores, -np.inf), -self._k, axis=1
                )
                thresholds = np.maximum(thresholds, partitioned[:, -self._k])
            meets_threshold = (
                approx_scores
                >= (thresholds - self._slack[batch_indices] * max_norm)[:, None]
            )
            rows, columns = np.nonzero(meets_threshold & is_not_self)
            scores = (
                (self._queries[batch_indices[rows]] * vectors[columns])
                .cumsum(axis=1)[:, -1]
                .copy()
            )
            self._found.append((batch_indices[rows], ids[columns], scores))
            self._n_unranked += len(scores)
            if self._n_unranked > self._k * len(self._queries):
                self._rank()

    def result(self) -> pa.RecordBatch:
        """Return the top ``k`` matches per query as a record batch with ``MATCH_SCHEMA``."""
        self._rank()
        query_indices, ids, scores = self._found[0]
        columns = [
            self._query_nos[query_indices],
            self._query_ids[query_indices],
            ids,
            scores,
        ]
        return pa.record_batch(columns, ["query_no", "query_id", "vec_id", "score"])

    def _rank(self) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = places(np.bincount(query_indices))
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self._floor[query_indices[kth_best]] = scores[kth_best]
        self._found, self._n_unranked = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0


def prune_duplicate_vectors(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return row indices to keep, dropping duplicate vectors always outranked by ``k`` smaller ids."""
    vector_bytes = np.ascontiguousarray(vectors).view(
        f"V{vectors.shape[1] * vectors.itemsize}"
    )
    rows = pd.DataFrame(
        {"vector": np.unique(vector_bytes.ravel(), return_inverse=True)[1], "id": ids}
    )
    # A query excludes its own id, which accounts for at most k of the 2k rows kept per vector.
    rows = (
        rows.sort_values("id")
        .groupby(["vector", "id"])
        .head(k)
        .groupby("vector")
        .head(2 * k)
    )
    return rows.index.to_numpy()
