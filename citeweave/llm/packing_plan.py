"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

A *pattern* is a tuple of lengths. A plan gives the number of sequences that use each pattern, so
its size and the time to compute it depend on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]
Plan = list[tuple[Pattern, int]]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Plan:
    """Fill sequences exactly, longest pieces first, then pack the rest with best-fit decreasing."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    inventory = PieceInventory(counts, capacity)
    plan = []
    leftovers = {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            if pattern := inventory.exact_pattern(length):
                plan.append((pattern, inventory.consume(pattern)))
            else:
                leftovers[length] = inventory.consume((length,))
    return plan + best_fit_decreasing(leftovers, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Plan:
    """Pack pieces with best-fit decreasing, processing all sequences that share a pattern at once."""
    bins_by_gap = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern, n_sequences = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins_by_gap, (gap, pattern, n_sequences - n_filled))
            remaining -= n_filled * per_sequence
    return [
        (pattern, n_sequences) for _, pattern, n_sequences in bins_by_gap if pattern
    ]


class PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two and three lengths.

    ``ways[k][total]`` is the number of ordered choices of ``k`` available lengths that sum to
    ``total``. It is indexed directly by sum, so one lookup tells whether a gap could be filled.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def exact_pattern(self, first_length: int) -> Pattern | None:
        """Find a pattern of available pieces that starts with ``first_length`` and fills a sequence.

        Adds the longest piece that leaves room for another until up to three pieces fill the gap
        exactly. Returns ``None`` if no such pattern is found.
        """
        available = self.counts.copy()
        pattern = []
        gap = self.capacity
        length = first_length
        while True:
            pattern.append(length)
            available[length] -= 1
            gap -= length
            for n_pieces in range(len(self.ways)):
                if (
                    complement := self._complement(gap, n_pieces, available)
                ) is not None:
                    return (*pattern, *complement)
            lengths = np.flatnonzero(available[:gap])
            lengths = lengths[lengths + lengths[:1] <= gap]
            if not len(lengths):
                return None
            length = int(lengths[-1])

    def consume(self, pattern: Pattern) -> int:
        """Remove as many copies of the pattern as the counts allow, and return the number removed."""
        required_counts = Counter(pattern)
        n_sequences = min(
            int(self.counts[length]) // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            self.counts[length] -= n_sequences * required
            if not self.counts[length]:
                self._unindex(length)
        return n_sequences

    def _complement(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> Pattern | None:
        """Find ``n_pieces`` available pieces that sum to ``gap``, preferring frequent lengths."""
        if not self.ways[n_pieces][gap]:
            return None
        if n_pieces == 0:
            return ()
        candidates = np.flatnonzero(
            (available[: gap + 1] > 0) & (self.ways[n_pieces - 1][gap::-1] > 0)
        )[::-1]
        frequencies = (
            np.minimum(available[candidates], available[gap - candidates])
            if n_pieces == 2
            else available[candidates]
        )
        for length in candidates[np.argsort(-frequencies, kind="stable")].tolist():
            available[length] -= 1
            rest = self._complement(gap - length, n_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
        return None

    def _unindex(self, length: int) -> None:
        """Remove from the index all choices that use ``length`` once, twice or three times."""
        for n_pieces, binomial_coefficients in enumerate([(1,), (2, 1), (3, 3, 1)], 1):
            for n_uses, coefficient in enumerate(binomial_coefficients, 1):
                affected = self.ways[n_pieces][n_uses * length :]
                affected -= coefficient * self.ways[n_pieces - n_uses][: len(affected)]
