"""Sparse histograms of training statistics per node and bin, and histogram-based split finding."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple, TypeVar

import numpy as np

from auditcast.models.blocks import BlockPassRunner, SparseRows
from auditcast.models.trees.binning import Binning

Verdict = TypeVar("Verdict")

MAX_HISTOGRAM_ENTRIES = 1 << 20


class Histogram(NamedTuple):
    """Sorted ``keys``, encoded as ``node * n_bins + bin``, and their ``sums`` of shape (statistics, keys)."""

    keys: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """The best split per node, with its gain and the summed statistics of the node and its right child."""

    node: np.ndarray
    split: np.ndarray
    gain: np.ndarray
    total: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Criterion:
    """Split criterion over sums of (gradient, Hessian) or (fraud weight, weight), with an optional row count.

    Both use the same formula: when ``l2`` is 0, the second-order gain on class weights equals the Gini gain.
    """

    l2: float = 0.0
    min_weight: float = 1e-12
    min_rows: int = 0
    min_gain: float = 1e-12
    entropy: bool = False

    def quality(self, sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction of a leaf with the given sums."""
        if not self.entropy:
            return sums[0] ** 2 / (
                sums[1] + self.l2 if self.l2 else np.maximum(sums[1], self.min_weight)
            )
        weights = (sums[0], sums[1] - sums[0], sums[1])
        fraud_term, ok_term, total_term = (
            weight * np.log(np.maximum(weight, 1e-300)) for weight in weights
        )
        return fraud_term + ok_term - total_term

    def gain(
        self, left: np.ndarray, right: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return the gain from splitting a node's ``total`` sums into ``left`` and ``right``."""
        return self.quality(left) + self.quality(right) - self.quality(total)

    def cut(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return the midpoint split. Splits across empty bins are equivalent, and the midpoint generalises best."""
        return (lower + upper) // 2

    def can_fill(self, sums: np.ndarray, n_leaves: int) -> np.ndarray:
        """Check whether ``sums`` meets the minimum weight and row count for ``n_leaves`` leaves."""
        has_min_weight = sums[1] >= n_leaves * self.min_weight
        return (
            has_min_weight & (sums[2] >= n_leaves * self.min_rows)
            if self.min_rows
            else has_min_weight
        )


def tally(
    node: np.ndarray, bins: np.ndarray, stats: np.ndarray, n_nodes: int, n_bins: int
) -> Histogram:
    """Sum ``stats`` by node and bin. ``stats`` has shape (statistics, rows) and ``bins`` (features, rows)."""
    return _sum_by_key(node * n_bins + bins, stats, n_nodes * n_bins)


def merge_histograms(histograms: Iterable[Histogram], n_stats: int) -> Histogram:
    """Sum any number of histograms, merging in batches to limit memory use."""

    def merge_batch(batch: list[Histogram]) -> Histogram:
        keys, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*batch))
        return _sum_by_key(keys[None], sums, keys.max(initial=-1) + 1)

    buffer = [Histogram(np.empty(0, np.intp), np.empty((n_stats, 0)))]
    n_pending = 0
    for histogram in histograms:
        buffer.append(histogram)
        n_pending += len(histogram.keys)
        if n_pending > max(MAX_HISTOGRAM_ENTRIES, len(buffer[0].keys)):
            buffer, n_pending = [merge_batch(buffer)], 0
    return merge_batch(buffer)


def _sum_by_key(keys: np.ndarray, stats: np.ndarray, n_keys: int) -> Histogram:
    if n_keys <= keys.size:
        unique_keys, indices = np.arange(n_keys), keys
    elif n_keys <= 256 * keys.size:
        seen = np.zeros(n_keys, dtype=bool)
        key_to_index = np.empty(n_keys, dtype=np.int32)
        seen[keys.ravel()] = True
        unique_keys = seen.nonzero()[0]
        key_to_index[unique_keys] = np.arange(len(unique_keys), dtype=np.int32)
        indices = key_to_index.take(keys).astype(np.intp)
    else:
        unique_keys, indices = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(stats), len(unique_keys)))
    for row, stat in zip(sums, stats):
        np.add.at(row, indices.ravel(), np.concatenate([stat] * len(keys)))
    nonzero = sums.any(axis=0).nonzero()[0]
    return (
        Histogram(unique_keys, sums)
        if len(nonzero) == len(unique_keys)
        else Histogram(unique_keys[nonzero], sums.take(nonzero, 1))
    )


def best_splits(histogram: Histogram, binning: Binning, criterion: Criterion) -> Splits:
    """Return the highest-gain split for each node in the histogram. The gain is 0 if no split is valid."""
    node, upper, lower, total, right = _compute_split_sums(histogram, binning)
    left = total - right
    gain = criterion.gain(left, right, total)
    gain = np.where(
        criterion.can_fill(left, 1) & criterion.can_fill(right, 1), gain, 0.0
    )
    starts, lengths = _runs(node)
    max_gain_indices = np.flatnonzero(
        gain == np.maximum.reduceat(gain, starts).repeat(lengths)
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, starts)]
    return Splits(
        node[best],
        criterion.cut(lower[best], upper[best]),
        gain[best],
        total[:, best],
        right[:, best],
    )


def nodes_per_group(n_bins: int) -> int:
    """Return the number of nodes evaluated per task."""
    return max(MAX_HISTOGRAM_ENTRIES // n_bins, 1)


def aggregate_and_evaluate(
    runner: BlockPassRunner,
    build_histograms: Callable[[Any, int], Iterable[Histogram]],
    evaluate: Callable[[Histogram], Verdict],
    shape: tuple[int, int, int],
) -> list[Verdict]:
    """Sum ``build_histograms(block, index)`` over all blocks and apply ``evaluate`` to the result.

    ``shape`` is ``(n_stats, n_nodes, n_bins)``. Histograms from the same block must have disjoint keys. Evaluation
    runs on the driver only for a small histogram over a few blocks. Otherwise, whole nodes are shuffled into groups
    of up to ``MAX_HISTOGRAM_ENTRIES`` entries and evaluated on the executors, so only the results are collected.
    """
    n_stats, n_nodes, n_bins = shape
    boundaries = np.arange(0, n_nodes, nodes_per_group(n_bins))[1:] * n_bins

    def to_sparse_rows(block: Any, _request: None, index: int) -> list[SparseRows]:
        keys, sums = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*build_histograms(block, index))
        )
        return [SparseRows(keys, sums.T)]

    if runner.are_few and not len(boundaries):
        ((total,),) = runner.totals(
            to_sparse_rows, [None], 8 * (n_stats + 1) * n_nodes * n_bins
        )
        order = np.argsort(total.rows)
        return [evaluate(Histogram(total.rows[order], total.values[order].T.copy()))]

    def aggregate_partition(
        indexed_blocks: Iterator[tuple[Any, int]],
    ) -> Iterator[tuple[int, Histogram]]:
        keys, sums = merge_histograms(
            (
                part
                for block, index in indexed_blocks
                for part in build_histograms(block, index)
            ),
            n_stats,
        )
        offsets = np.searchsorted(keys, boundaries)
        parts = map(Histogram, np.split(keys, offsets), np.split(sums, offsets, axis=1))
        return ((group, part) for group, part in enumerate(parts) if len(part.keys))

    return runner.exchange(
        aggregate_partition,
        lambda parts: evaluate(merge_histograms(parts, n_stats)),
        len(boundaries) + 1,
    )


def _compute_split_sums(
    histogram: Histogram, binning: Binning
) -> tuple[np.ndarray, ...]:
    """Return each entry's node, the range of splits whose right child starts at it, and total and right sums."""
    keys, sums = histogram
    node = keys // binning.n_bins
    upper = keys - node * binning.n_bins
    starts, lengths = _runs(node * binning.n_features + binning.feature_of[upper])
    cumulative = sums.cumsum(axis=1)
    right = (
        cumulative.take(starts + lengths - 1, 1).repeat(lengths, axis=1)
        - cumulative
        + sums
    )
    total = right.take(starts, 1).repeat(lengths, axis=1)
    lower = np.empty_like(upper)
    lower[1:] = upper[:-1] + 1
    lower[starts] = upper[starts]
    if binning.has_indicators:
        is_indicator = binning.is_indicator[upper]
        lower = np.where(is_indicator, upper, lower)
        right = np.where(is_indicator, sums, right)
    return node, upper, lower, total, right


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
