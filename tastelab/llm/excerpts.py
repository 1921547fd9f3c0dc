"""Split text into excerpts around minimizers and find repeated substrings across excerpts.

A window is a substring of the minimum repeat length. Its anchor is the position of its minimizer,
the k-gram with the smallest hash, so identical windows have the same anchor offset. Consecutive
windows with the same anchor form an excerpt, and only suffixes starting at anchors need sorting.
"""

from collections.abc import Iterator

import numpy as np

from tastelab.llm.batches import find_run_starts
from tastelab.llm.suffix_sort import sort_suffixes

WINDOWS_AT_ONCE = 2**16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


def locate_excerpts(text: bytes, window: int) -> Iterator[np.ndarray]:
    """Yield arrays of (anchor hash, start, anchor offset, length, repeat end), one row per excerpt.

    Periodic text produces runs of identical excerpts. Only the first of each run is emitted, with
    its repeat end set to the end of the last. The repeat end is 0 for all other excerpts.
    """
    for offset in range(0, len(text) - window + 1, WINDOWS_AT_ONCE):
        hashes, span = _compute_anchor_hashes(
            text[offset : offset + WINDOWS_AT_ONCE + window - 1], window
        )
        anchors = _find_minimizer_positions(hashes, span)
        starts = find_run_starts(anchors)
        rows = np.zeros((len(starts), 5), np.int64)
        rows[:, 0] = hashes.view(np.int64)[anchors[starts]]
        rows[:, 1] = offset + starts
        rows[:, 2] = anchors[starts] - starts
        rows[:, 3] = np.append(starts[1:], len(anchors)) - starts + window - 1
        yield _collapse_periodic_repeats(text, rows)


def find_repeated_spans(
    excerpts: list[bytes], offsets: np.ndarray, group_sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each excerpt's span of windows repeated within its group.

    Sorts both the suffixes starting at the anchors and the reversed prefixes before them. Two
    windows with the same anchor offset are equal if and only if, in both orders, they fall in the
    same run of sufficiently long common prefixes. Excerpts with no repeats have ``end <= start``.
    """
    pairs = list(zip(excerpts, offsets.tolist(), strict=True))
    backward = sort_suffixes(
        [excerpt[:offset][::-1] for excerpt, offset in pairs], group_sizes
    )
    forward = sort_suffixes(
        [excerpt[offset:] for excerpt, offset in pairs], group_sizes
    )
    starts = offsets.copy()
    ends = np.zeros_like(offsets)
    for left_len in range(offsets.max(initial=-1) + 1):
        keys = _assign_prefix_classes(*backward, left_len) * (
            len(pairs) + 1
        ) + _assign_prefix_classes(*forward, window - left_len)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[inverse] > 1
        starts[is_repeated] = offsets[is_repeated] - left_len
        ends[is_repeated] = np.maximum(ends[is_repeated], starts[is_repeated] + window)
    return starts, ends


def _assign_prefix_classes(
    order: np.ndarray, lcp: np.ndarray, length: int
) -> np.ndarray:
    """Assign the same class id to suffixes in a group that share their first ``length`` bytes."""
    classes = np.empty_like(order)
    classes[order] = np.cumsum(lcp < length)
    return classes


def _compute_anchor_hashes(text: bytes, window: int) -> tuple[np.ndarray, int]:
    """Return all k-gram hashes, with k up to a quarter window, and the k-gram count per window."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64)
    length = 1
    while 8 * length <= window:
        hashes = (
            hashes[:-length] * np.uint64(pow(_HASH_MULTIPLIER, length, 2**64))
            + hashes[length:]
        )
        length *= 2
    return hashes * np.uint64(_HASH_MULTIPLIER), window - length + 1


def _find_minimizer_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``span`` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, span - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def _collapse_periodic_repeats(text: bytes, rows: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(rows[1:, 0] == rows[:-1, 0])
    if not len(candidates):
        return rows
    starts = rows[:, 1].tolist()
    ends = (rows[:, 1] + rows[:, 3]).tolist()
    is_repeat = np.zeros(len(rows), bool)
    is_repeat[candidates + 1] = [
        text[starts[i] : ends[i]] == text[starts[i + 1] : ends[i + 1]]
        for i in candidates.tolist()
    ]
    run_starts = np.flatnonzero(~is_repeat)
    run_ends = np.append(run_starts[1:], len(rows)) - 1
    collapsed = rows[run_starts]
    collapsed[:, 4] = np.where(
        run_ends > run_starts, rows[run_ends, 1] + rows[run_ends, 3], 0
    )
    return collapsed
