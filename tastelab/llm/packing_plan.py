"""Plan which piece lengths share a sequence, using only a histogram of lengths.

Sequences with the same layout are planned together, so running time and plan size depend on the
sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Layout(NamedTuple):
    """Piece counts by length, shared by ``repeats`` sequences with ``room`` unused tokens each."""

    room: int
    lengths: Counter
    repeats: int


class _PieceInventory:
    """Unassigned pieces, indexed by the sums of one, two and three of their lengths.

    Index entries are built lazily for each sum. Counts only decrease, so exhausted entries are
    removed permanently. The most balanced combinations are tried first, which saves short pieces
    for gaps that nothing else can fill.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self._shortest_of_pair: dict[int, list[int]] = {}
        self._shortest_of_triple: dict[int, list[int]] = {}

    def complement(self, gap: int, selected: Counter) -> Counter | None:
        """Return ``selected`` plus the fewest available lengths summing to ``gap``, or ``None``."""
        for combinations in (self._singles, self._pairs, self._triples):
            for lengths in combinations(gap):
                if all(
                    self.counts[n] >= selected[n] + lengths.count(n) for n in lengths
                ):
                    return selected + Counter(lengths)
        return None

    def take(self, lengths: Counter, max_repeats: int | None = None) -> int:
        """Remove all available copies of a combination, up to ``max_repeats``; return the count."""
        repeats = min(self.counts[length] // n for length, n in lengths.items())
        repeats = repeats if max_repeats is None else min(repeats, max_repeats)
        for length, n in lengths.items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                del self.counts[length]
        return repeats

    def _singles(self, total: int) -> Iterator[tuple[int, ...]]:
        yield (total,) if total else ()

    def _pairs(self, total: int) -> Iterator[tuple[int, ...]]:
        if total not in self._shortest_of_pair:
            self._shortest_of_pair[total] = list(range(1, total // 2 + 1))
        candidates = self._shortest_of_pair[total]
        for index in reversed(range(len(candidates))):
            pair = candidates[index], total - candidates[index]
            if pair[0] in self.counts and pair[1] in self.counts:
                yield pair
            else:
                del candidates[index]

    def _triples(self, total: int) -> Iterator[tuple[int, ...]]:
        if total not in self._shortest_of_triple:
            self._shortest_of_triple[total] = list(range(1, total // 3 + 1))
        candidates = self._shortest_of_triple[total]
        for index in reversed(range(len(candidates))):
            first = candidates[index]
            if first in self.counts and any(self._pairs(total - first)):
                yield from ((first, *pair) for pair in self._pairs(total - first))
            else:
                del candidates[index]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts for all pieces, using exact fits first and best fit for the remainder.

    Pieces longer than half the capacity each need their own sequence, so their gaps are filled
    before shorter pieces are combined. Filling gaps with pairs and triples can consume pieces that
    the remainder needs. Single-piece complements never do, so a second plan uses only those and is
    chosen if it needs fewer sequences.
    """
    inventory, layouts = _PieceInventory(counts), []
    for threshold in (capacity // 2, 0):
        layouts += _pack_exact_fit(inventory, capacity, threshold)
        layouts += _pack_best_fit(inventory, capacity, threshold)

    inventory = _PieceInventory(counts)
    fallback_layouts = _pack_complementary_pairs(inventory, capacity) + _pack_best_fit(
        inventory, capacity, 0
    )
    return min(layouts, fallback_layouts, key=count_sequences)


def count_sequences(layouts: list[Layout]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(layout.repeats for layout in layouts)


def _pack_exact_fit(
    inventory: _PieceInventory, capacity: int, threshold: int
) -> list[Layout]:
    """Pack pieces longer than ``threshold`` into full sequences where possible, longest first."""
    layouts = []
    for length in sorted((n for n in inventory.counts if n > threshold), reverse=True):
        while length in inventory.counts and (
            lengths := _complete_sequence(inventory, length, capacity)
        ):
            layouts.append(Layout(0, lengths, inventory.take(lengths)))
    return layouts


def _pack_complementary_pairs(
    inventory: _PieceInventory, capacity: int
) -> list[Layout]:
    matched = (
        n
        for n in sorted(inventory.counts)
        if 2 * n > capacity and capacity - n in inventory.counts
    )
    pairs = [Counter([length, capacity - length]) for length in matched]
    return [Layout(0, lengths, inventory.take(lengths)) for lengths in pairs]


def _complete_sequence(
    inventory: _PieceInventory, length: int, capacity: int
) -> Counter | None:
    """Find an exact fit containing ``length``, greedily adding pieces to narrow a large gap."""
    selected, gap = Counter(), capacity
    while length:
        if length > gap or selected[length] == inventory.counts[length]:
            length = min(length - 1, gap)
            continue
        selected[length] += 1
        gap -= length
        if gap <= 3 * length and (lengths := inventory.complement(gap, selected)):
            return lengths
    return None


def _pack_best_fit(
    inventory: _PieceInventory, capacity: int, threshold: int
) -> list[Layout]:
    """Pack by best-fit decreasing; only pieces longer than ``threshold`` start new sequences."""
    layouts: list[Layout] = []
    for length in sorted(inventory.counts, reverse=True):
        while length in inventory.counts:
            index = bisect_left(layouts, length, key=_get_remaining_capacity)
            if index < len(layouts):
                gap, lengths, max_repeats = layouts.pop(index)
            elif length > threshold:
                gap = capacity
                lengths = Counter()
                max_repeats = None
            else:
                break
            added = Counter({length: min(gap // length, inventory.counts[length])})
            repeats = inventory.take(added, max_repeats)
            insort(
                layouts,
                Layout(gap - length * added[length], lengths + added, repeats),
                key=_get_remaining_capacity,
            )
            if max_repeats and repeats < max_repeats:
                insort(
                    layouts,
                    Layout(gap, lengths, max_repeats - repeats),
                    key=_get_remaining_capacity,
                )
    return layouts


def _get_remaining_capacity(layout: Layout) -> int:
    return layout.room
