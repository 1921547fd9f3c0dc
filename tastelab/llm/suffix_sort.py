"""Hash-based suffix sorting with byte-level verification.

Polynomial hashes are computed for every prefix of each suffix. Two suffixes are compared by binary
searching those hashes for their longest common prefix (LCP), then comparing the next byte.
A bottom-up merge sort vectorises these comparisons across all runs. Adjacent suffixes are then
verified byte by byte, and the sort is retried with another base if a hash collision corrupted it.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from tastelab.llm.batches import places

MODULUS = 2**31 - 1
FIRST_BASE = 1_000_003


class _PrefixHashes:
    """Prefix hashes for comparing rows in O(log width) time."""

    def __init__(self, rows: np.ndarray, base: int):
        self._rows = rows
        self._longest = rows.shape[1] - 1
        powers = np.array(
            [pow(base, n, MODULUS) for n in range(self._longest)], np.int64
        )
        self._hashes = np.zeros(rows.shape, np.int32)
        self._hashes[:, 1:] = (rows[:, :-1] * powers).cumsum(axis=1) % MODULUS

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows, based on hash equality."""
        length = np.zeros(len(a), np.intp)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(length + (1 << bit), self._longest)
            length = np.where(
                self._hashes[a, candidate] == self._hashes[b, candidate],
                candidate,
                length,
            )
        return length

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare rows pairwise: negative if ``a`` sorts first, zero if equal, else positive."""
        length = self.extension(a, b)
        return self._rows[a, length] - self._rows[b, length]


def sort_suffixes(
    suffixes: list[bytes], group_sizes: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each group of consecutive suffixes.

    The LCP array holds the number of leading bytes each sorted suffix shares with its predecessor,
    or -1 at the start of a group. The sort is stable. Hash ``bases`` are tried in order.
    """
    lengths = np.fromiter(map(len, suffixes), np.intp, len(suffixes))
    rows = np.full((len(suffixes), lengths.max(initial=0) + 1), -1, np.int16)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.frombuffer(
        b"".join(suffixes), np.uint8
    )
    successor_indices = np.flatnonzero(places(group_sizes))
    for base in bases or count(FIRST_BASE):
        hashes = _PrefixHashes(rows, base)
        order = _merge_sort(hashes, group_sizes)
        a = order[successor_indices - 1]
        b = order[successor_indices]
        lcp_lengths = hashes.extension(a, b)
        if len(np.unique(order)) == len(order) and _verify_order(
            rows[a], rows[b], lcp_lengths
        ):
            lcp_array = np.full(len(order), -1)
            lcp_array[successor_indices] = np.minimum(lcp_lengths, lengths[a])
            return order, lcp_array
    raise ValueError("every base had a hash collision")


def _merge_sort(hashes: _PrefixHashes, group_sizes: np.ndarray) -> np.ndarray:
    """Merge sort each group, using binary search to rank each suffix within the other run."""
    position = places(group_sizes)
    group_size = np.repeat(group_sizes, group_sizes)
    order = np.arange(len(position))
    for level in range(int(group_sizes.max(initial=1) - 1).bit_length()):
        width = 1 << level
        is_right_run = (position & width) > 0
        other_start = (position ^ width) & -width
        other_size = np.clip(group_size - other_start, 0, width)
        other_start += np.arange(len(position)) - position

        low, high = np.zeros_like(position), other_size
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sign = hashes.compare(order[other_start[active] + middle], order[active])
            precedes = (sign < 0) | ((sign == 0) & is_right_run[active])
            low[active[precedes]] = middle[precedes] + 1
            high[active[~precedes]] = middle[~precedes]

        merged = order.copy()
        merged[np.arange(len(position)) - is_right_run * width + low] = order
        order = merged
    return order


def _verify_order(a: np.ndarray, b: np.ndarray, lcp_lengths: np.ndarray) -> bool:
    """Check that each pair of rows is ordered and first differs at its hash-based LCP length."""
    differs = a != b
    differs[:, -1] = True
    pair_indices = np.arange(len(a))
    is_ordered = a[pair_indices, lcp_lengths] <= b[pair_indices, lcp_lengths]
    return bool((is_ordered & (differs.argmax(axis=1) == lcp_lengths)).all())
