"""Build a bin-packing plan for sequences from a histogram of piece lengths.

The histogram has one entry per length regardless of corpus size, and each pattern is repeated until
one of its lengths runs out, so the plan's size and cost depend only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

MAX_FILL_PIECES = 3


class Pattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack every piece once: exact fits first, then best fit for the rest.

    Pairing two pieces that exactly fill a sequence is always optimal, so those pairs go first.
    Then, longest first, each piece's gap is filled exactly with the fewest pieces possible. The best
    pair or triple depends on the length distribution: even splits save short pieces for small gaps,
    uneven splits consume long pieces, and either can take pieces that best fit would have placed
    better. The strategies are therefore tried in turn until one wastes less than a full sequence,
    and the plan with the fewest sequences is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for most, even in (
        (MAX_FILL_PIECES, True),
        (MAX_FILL_PIECES, False),
        (2, False),
        (1, False),
    ):
        plans.append(_plan_patterns(_PieceInventory(histogram, capacity, even), most))
        if sequence_count(plans[-1]) == lower_bound:
            break
    return min(plans, key=sequence_count)


def sequence_count(patterns: Iterable[Pattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces in batches, longest first, each into the fullest sequence that has room."""
    by_gap: list[tuple[int, Pattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            best_fit = bisect_left(by_gap, (length,))
            has_room = best_fit < len(by_gap)
            gap, pattern = (
                by_gap.pop(best_fit) if has_room else (capacity, Pattern((), remaining))
            )
            per_seq = min(gap // length, remaining)
            filled = min(pattern.sequences, remaining // per_seq)
            insort(
                by_gap,
                (
                    gap - per_seq * length,
                    Pattern(pattern.lengths + (length,) * per_seq, filled),
                ),
            )
            if has_room and filled < pattern.sequences:
                insort(
                    by_gap, (gap, Pattern(pattern.lengths, pattern.sequences - filled))
                )
            remaining -= filled * per_seq
    return [pattern for _, pattern in by_gap]


def _plan_patterns(inventory: _PieceInventory, most: int) -> list[Pattern]:
    """Fill gaps exactly with up to ``most`` pieces, then pack the rest by best-fit decreasing."""
    patterns = []
    longest_first = range(inventory.capacity, 0, -1)
    for length in longest_first:
        while (complement := inventory.complement((length,), most=1)) is not None:
            patterns.append(inventory.consume((length, *complement)))
    for length in longest_first if most > 1 else ():
        while inventory.counts[length] and (
            lengths := _find_exact_fill(inventory, length, most)
        ):
            patterns.append(inventory.consume(lengths))
    residuals = {
        int(n): int(inventory.counts[n]) for n in np.flatnonzero(inventory.counts)
    }
    return patterns + best_fit_decreasing(residuals, inventory.capacity)


def _find_exact_fill(
    inventory: _PieceInventory, length: int, most: int
) -> tuple[int, ...] | None:
    """Return lengths that exactly fill a sequence, starting with ``length``, or None if not found.

    While the gap has no exact complement, greedily add the longest piece that fits.
    """
    chosen = (length,)
    while (complement := inventory.complement(chosen, most)) is None:
        candidates = np.flatnonzero(
            inventory.left_after(chosen)[: inventory.capacity - sum(chosen) + 1]
        )
        if not len(candidates):
            return None
        chosen += (int(candidates[-1]),)
    return chosen + complement


class _PieceInventory:
    """Counts of unassigned pieces by length, with an index of the sums those lengths can form.

    ``_sums[k][total]`` counts the ordered choices of ``k`` available lengths that sum to ``total``.
    Sums are small integers, so they index the arrays directly.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int, prefers_even: bool):
        self.capacity = capacity
        self._direction = 1 if prefers_even else -1
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        available = (self.counts > 0).astype(np.int64)
        self._sums = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_FILL_PIECES):
            self._sums.append(np.convolve(self._sums[-1], available)[: capacity + 1])

    def left_after(self, chosen: tuple[int, ...]) -> np.ndarray:
        return self.counts - np.bincount(chosen, minlength=self.capacity + 1)

    def complement(self, chosen: tuple[int, ...], most: int) -> tuple[int, ...] | None:
        """Find the fewest available lengths, up to ``most``, that fill the gap after ``chosen``."""
        remaining = self.left_after(chosen)
        gap = self.capacity - sum(chosen)
        if remaining.min() < 0:
            return None
        splits = (self._split(gap, n_parts, remaining) for n_parts in range(most + 1))
        return next((lengths for lengths in splits if lengths is not None), None)

    def consume(self, lengths: tuple[int, ...]) -> Pattern:
        """Remove as many copies of ``lengths`` as the inventory allows and return the pattern."""
        required = Counter(lengths)
        n_sequences = min(
            int(self.counts[length]) // n for length, n in required.items()
        )
        for length, n in required.items():
            self.counts[length] -= n * n_sequences
            if not self.counts[length]:
                self._unindex(length)
        return Pattern(lengths, n_sequences)

    def _split(
        self, gap: int, n_parts: int, remaining: np.ndarray
    ) -> tuple[int, ...] | None:
        """Split ``gap`` into exactly ``n_parts`` lengths, as evenly or unevenly as possible."""
        if not self._sums[n_parts][gap]:
            return None
        if not n_parts:
            return ()
        options = np.flatnonzero(
            (remaining[: gap + 1] > 0) & (self._sums[n_parts - 1][gap::-1] > 0)
        )
        for longest in options[options * n_parts >= gap][:: self._direction].tolist():
            remaining[longest] -= 1
            rest = self._split(gap - longest, n_parts - 1, remaining)
            remaining[longest] += 1
            if rest is not None:
                return (longest, *rest)
        return None

    def _unindex(self, length: int) -> None:
        """Remove choices that use ``length`` from the sum index, by inclusion-exclusion."""

        def shift(sums: np.ndarray, times: int) -> np.ndarray:
            return np.pad(sums, (times * length, 0))[: self.capacity + 1]

        empty, singles, pairs, triples = self._sums
        triples -= 3 * shift(pairs, 1) - 3 * shift(singles, 2) + shift(empty, 3)
        pairs -= 2 * shift(singles, 1) - shift(empty, 2)
        singles -= shift(empty, 1)
