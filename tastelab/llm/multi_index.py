"""The inverted multi-index (Babenko and Lempitsky, 2012): codebooks, cells and cell traversal.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's cell. The distance from a query to a centroid is their negated inner product, so the
distance to a cell is the sum of the distances to its two centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

K_MEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit k-means on each half of the vectors. The sample must already be shuffled."""
        return cls(
            *(
                _fit_k_means(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing distance, keeping only the frontier pairs in the heap."""
        halves = np.array_split(query, 2)
        first_ranked = _rank_centroids(halves[0], self.first)
        second_ranked = _rank_centroids(halves[1], self.second)
        n_centroids = len(second_ranked)
        frontier = [
            (first_dist + second_ranked[0][0], first_id, first_dist, 0)
            for first_dist, first_id in first_ranked
        ]
        heapq.heapify(frontier)
        while frontier:
            _, first_id, first_dist, rank = frontier[0]
            yield first_id * n_centroids + second_ranked[rank][1]
            rank += 1
            if rank < n_centroids:
                heapq.heapreplace(
                    frontier,
                    (first_dist + second_ranked[rank][0], first_id, first_dist, rank),
                )
            else:
                heapq.heappop(frontier)


def _rank_centroids(
    subvector: np.ndarray, centroids: np.ndarray
) -> list[tuple[float, int]]:
    return sorted(
        zip((-(centroids @ subvector)).tolist(), range(len(centroids)), strict=True)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
