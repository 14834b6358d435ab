"""Sets of 64-bit tokens stored as sorted NumPy arrays, with Jaccard threshold bounds and verification."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from auditcast.llm.texts import lengths_to_offsets, split_at
from auditcast.operators.batches import to_vector


def to_column(sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert token sets to an ``array<long>`` column."""
    tokens = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(tokens) for tokens in sets]).astype(np.int32), tokens
    )


def from_column(column: pa.ListArray) -> list[np.ndarray]:
    """Convert an ``array<long>`` column to token sets."""
    return split_at(
        to_vector(column.flatten()).view(np.uint64),
        lengths_to_offsets(to_vector(column.value_lengths())),
    )


def digest(tokens: np.ndarray) -> bytes | None:
    """Return a 128-bit hash for identifying equal sets, or ``None`` for the empty set, which matches nothing."""
    return xxhash.xxh3_128_digest(tokens) if len(tokens) else None


def get_set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the number of tokens in each set."""
    return np.array([len(tokens) for tokens in sets], np.int64)


class JaccardThreshold:
    """Exact arithmetic for ``intersection >= similarity * union``.

    Sets are partitioned by size: band b holds sizes in ``(2 ** (b - 1), 2 ** b]``.
    """

    def __init__(self, similarity: float | Fraction):
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be in (0, 1]")
        ratio = (
            similarity
            if isinstance(similarity, Fraction)
            else Fraction(similarity).limit_denominator(1_000_000)
        )
        self._shared, self._whole = ratio.as_integer_ratio()

    def halfway(self) -> JaccardThreshold:
        """Return the threshold at half the Jaccard distance.

        By the triangle inequality, two sets that match a third at that threshold match each other at this one.
        """
        return JaccardThreshold(Fraction(self._shared + self._whole, 2 * self._whole))

    def bands(self, size: int) -> range:
        """Return a set's band and those of larger potential matches. Pairs are compared in the larger set's band."""
        max_size = size * self._whole // self._shared
        return (
            range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def min_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of tokens that a set of this size must share with any match."""
        return -(-size * self._shared // self._whole)

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to ``total_size``."""
        return total_size * (self._whole - self._shared) // (self._whole + self._shared)

    def max_difference_in(self, band: int, size: int) -> int:
        """Return the maximum symmetric difference between a set and any match compared in ``band``."""
        return self.max_difference(
            size + min(1 << band, size * self._whole // self._shared)
        )

    def sizes_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the left and right size pairs that could meet the threshold (length filter)."""
        return np.minimum.outer(left, right) >= self.min_overlap(
            np.maximum.outer(left, right)
        )

    def verify(
        self, left: pa.ListArray, right: pa.ListArray, pairs: np.ndarray
    ) -> np.ndarray:
        """Run :meth:`similar_pairs` on two columns of sets, skipping pairs that fail the length filter."""
        lhs, rhs = from_column(left), from_column(right)
        return self.similar_pairs(
            lhs, rhs, pairs & self.sizes_agree(get_set_sizes(lhs), get_set_sizes(rhs))
        )

    def similar_pairs(
        self, left: list[np.ndarray], right: list[np.ndarray], pairs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate ``pairs`` that meet the threshold, using exact intersection counts."""
        similar = np.zeros_like(pairs)
        if not pairs.any():
            return similar
        encoded = pa.array(np.concatenate(left + right)).dictionary_encode()
        sizes = get_set_sizes(left + right)
        codes = split_at(to_vector(encoded.indices), lengths_to_offsets(sizes))
        in_left_set = np.zeros(len(encoded.dictionary), bool)
        for row in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[row]) + len(left)
            in_left_set[codes[row]] = True
            hits = in_left_set.take(
                np.concatenate([codes[candidate] for candidate in candidates.tolist()])
            )
            in_left_set[codes[row]] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            similar[row, candidates - len(left)] = overlaps >= self.min_overlap(
                sizes[row] + sizes[candidates] - overlaps
            )
        return similar
