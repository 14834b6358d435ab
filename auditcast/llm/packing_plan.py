"""Bin packing plans computed from a histogram of piece lengths.

A plan is a list of patterns, each a combination of lengths and the number of sequences that use it. Each step repeats
a combination as often as the counts allow, so the plan's size depends on the capacity rather than the data volume.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """An ordered combination of piece ``lengths`` shared by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Build a plan from ``counts`` by length: find exact fits, longest piece first, then best-fit the remainder."""
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest] and (
            lengths := inventory.exact_filling(longest)
        ):
            exact_patterns.append(PackingPattern(lengths, inventory.consume(lengths)))
        if inventory.counts[longest]:
            residual_counts[longest] = inventory.consume((longest,))
    return exact_patterns + _best_fit_decreasing(residual_counts, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable using one, two or three of their lengths.

    ``_ways[k][total]`` is the number of ordered k-tuples of available lengths that sum to ``total``. Sums are small
    integers, so they are used directly as array indices.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_COMPLEMENT_PIECES):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def exact_filling(self, length: int) -> tuple[int, ...]:
        """Return available lengths, starting with ``length``, that sum to the capacity, or ``()`` if none are found.

        While the remaining gap has no exact complement, greedily add the longest piece that fits.
        """
        available = self.counts.copy()
        lengths = []
        gap = self.capacity
        while length:
            lengths.append(length)
            available[length] -= 1
            gap -= length
            for n_pieces in range(MAX_COMPLEMENT_PIECES + 1):
                if (
                    complement := self._complement(gap, n_pieces, available)
                ) is not None:
                    return (*lengths, *complement)
            length = int(np.flatnonzero(available[:gap]).max(initial=0))
        return ()

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove this combination from the inventory as many times as possible and return that count."""
        unique_lengths, required_counts = np.unique(lengths, return_counts=True)
        n_repeats = int((self.counts[unique_lengths] // required_counts).min())
        self.counts[unique_lengths] -= n_repeats * required_counts
        for length in unique_lengths[self.counts[unique_lengths] == 0]:
            self._unlist(int(length))
        return n_repeats

    def _complement(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> tuple[int, ...] | None:
        """Find ``n_pieces`` available lengths summing to ``gap``. Prefer even splits to save short pieces for later."""
        if not self._ways[n_pieces][gap]:
            return None
        if not n_pieces:
            return ()
        candidates = np.flatnonzero(available[: gap // n_pieces + 1])[::-1]
        for length in candidates[
            self._ways[n_pieces - 1][gap - candidates] > 0
        ].tolist():
            available[length] -= 1
            rest = self._complement(gap - length, n_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return (*rest, length)
        return None

    def _unlist(self, length: int) -> None:
        """Remove ``length`` from the sum index by subtracting the tuples that contain it one, two or three times."""
        for n_pieces, ways in enumerate(self._ways):
            for multiplicity in range(1, min(n_pieces, self.capacity // length) + 1):
                remainder_ways = self._ways[n_pieces - multiplicity][
                    : len(ways) - multiplicity * length
                ]
                ways[multiplicity * length :] -= (
                    math.comb(n_pieces, multiplicity) * remainder_ways
                )


def _best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identically filled sequences as a group."""
    patterns_by_gap = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern = patterns_by_gap.pop(bisect_left(patterns_by_gap, (length,)))
            n_pieces = min(gap // length, remaining)
            n_extended = min(pattern.n_sequences, remaining // n_pieces)
            remaining -= n_extended * n_pieces
            insort(
                patterns_by_gap,
                (
                    gap - n_pieces * length,
                    PackingPattern(pattern.lengths + (length,) * n_pieces, n_extended),
                ),
            )
            if n_extended < pattern.n_sequences:
                insort(
                    patterns_by_gap,
                    (
                        gap,
                        PackingPattern(
                            pattern.lengths, pattern.n_sequences - n_extended
                        ),
                    ),
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.lengths]
