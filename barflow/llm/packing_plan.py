"""Plan the bin packing of piece lengths into sequences.

Pieces of equal length are interchangeable, so the plan only needs the length histogram. Every step exhausts or nearly
exhausts one length, so the plan's size and cost depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NEAR_FIT_FRACTIONS = (0, 0.004, 0.016, 0.064, 0.25)


class Pattern(NamedTuple):
    """A combination of piece `lengths` and the number of sequences (`times`) that use it."""

    lengths: tuple[int, ...]
    times: int


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack `counts[n]` pieces of each length n >= 1 into sequences of capacity `len(counts) - 1`.

    Each sequence starts with the longest available piece, and a subset-sum index finds pieces that fill it exactly.
    Pieces without an exact fit are packed by best fit at the end.

    When small pieces are scarce, using two or three on a gap that one piece nearly fills leaves none to pair with large
    pieces. Several near-fit tolerances are therefore tried, and the plan with the fewest sequences is returned.
    """
    plans = (
        _fill_exactly(counts, near=int(fraction * len(counts)))
        for fraction in _NEAR_FIT_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


def _fill_exactly(counts: np.ndarray, near: int) -> list[Pattern]:
    inventory = _PieceInventory(counts)
    exact_patterns = []
    residual_counts = np.zeros_like(counts)
    for longest in range(inventory.capacity, 0, -1):
        while inventory.counts[longest]:
            lengths = inventory.fill(longest, near)
            n_sequences = inventory.consume(lengths)
            if sum(lengths) == inventory.capacity:
                exact_patterns.append(Pattern(lengths, n_sequences))
            else:
                np.add.at(residual_counts, list(lengths), n_sequences)
    return exact_patterns + best_fit(residual_counts)


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack using best-fit decreasing, processing equal-length pieces and identical sequences in bulk."""
    capacity = len(counts) - 1
    by_gap = [(capacity, Pattern((), int(counts.sum())))]
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            gap, (lengths, n_sequences) = by_gap.pop(bisect_left(by_gap, (length,)))
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    Pattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < n_sequences:
                insort(by_gap, (gap, Pattern(lengths, n_sequences - n_filled)))
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in by_gap if pattern.lengths]


class _PieceInventory:
    """Unassigned pieces, with an index of the sums of one, two and three of their lengths.

    `sums[k][total]` counts the ordered k-tuples of available lengths that sum to `total`. Sums never exceed the
    capacity, so they are used directly as array indices.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()
        self.capacity = len(counts) - 1
        self.sums = [(np.arange(len(counts)) == 0).astype(np.int64)]
        for _ in range(3):
            self.sums.append(np.convolve(self.sums[-1], counts > 0)[: len(counts)])

    def fill(self, first_length: int, near: int) -> tuple[int, ...]:
        """Return available lengths, starting with `first_length`, that sum to the capacity, or else a partial fill.

        While no single piece, pair or triple fills the gap exactly, the longest piece that fits is added. It is also
        added if it leaves a gap of at most `near`.
        """
        available = self.counts.copy()
        lengths = []
        gap = self.capacity
        length = first_length
        while length:
            lengths.append(length)
            available[length] -= 1
            gap -= length
            length = int(np.flatnonzero(available[: gap + 1]).max(initial=0))
            for size in (1,) if gap - length <= near else (1, 2, 3):
                for complement in self._complements(gap, size, available):
                    return (*lengths, *complement)
        return tuple(lengths)

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove this combination from the inventory as many times as possible and return that count."""
        required = Counter(lengths)
        n_sequences = int(
            min(
                self.counts[length] // per_sequence
                for length, per_sequence in required.items()
            )
        )
        for length, per_sequence in required.items():
            self.counts[length] -= n_sequences * per_sequence
            if not self.counts[length]:
                self._forget(length)
        return n_sequences

    def _complements(
        self, gap: int, size: int, available: np.ndarray, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield sorted tuples of `size` available lengths that sum to `gap`.

        The most balanced tuples come first, to conserve small pieces.
        """
        if not self.sums[size][gap]:
            return
        if not size:
            yield ()
            return
        candidates = np.arange(gap // size, min_length - 1, -1)
        for length in candidates[
            (available[candidates] > 0) & (self.sums[size - 1][gap - candidates] > 0)
        ].tolist():
            for rest in self._complements(gap - length, size - 1, available, length):
                if rest.count(length) < available[length]:
                    yield (length, *rest)

    def _forget(self, length: int) -> None:
        """Remove all combinations containing `length` from the index."""
        for size, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                if (shift := multiplicity * length) <= self.capacity:
                    self.sums[size][shift:] -= (
                        coefficient * self.sums[size - multiplicity][:-shift]
                    )
