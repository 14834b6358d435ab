"""Gradient boosting of symmetric trees, in which all nodes of a level share one split (Prokhorenkova et al., 2018).

Finding a level's best split requires every node's gain at every bin, so histograms are dense, with one row per
non-empty node. Gradients and Hessians are packed into complex numbers so that one operation sums both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np

from auditcast.models.trees.binning import Binning
from auditcast.models.trees.boosting import Booster, Ensemble
from auditcast.models.trees.cells import BinnedBlock, BinnedDataset, snap_to_grid
from auditcast.models.trees.growth import SymmetricTree, compute_leaf_indices

MAX_ENTRIES_PER_PASS = 1 << 20


class _Level(NamedTuple):
    """A tree's ``splits`` so far, and some or all of the non-empty ``nodes`` at that depth."""

    splits: tuple[int, ...]
    nodes: np.ndarray


@dataclass(frozen=True)
class SymmetricBoosting(Booster):
    """Boosted symmetric trees that minimise log loss. Leaf values are fitted with up to ``leaf_steps`` Newton steps.

    With ``overlap``, each pass starts a new tree and grows all unfinished trees by one level, so a tree costs one
    pass instead of one per level. Its last split and leaf values account for all earlier trees. Its upper splits
    use gradients that lag by a few trees, which has little effect at a low learning rate.
    """

    n_rounds: int = 1_000
    depth: int = 6
    learning_rate: float = 0.03
    l2: float = 3.0
    leaf_steps: int = 1
    max_bins: int = 64
    overlap: bool = True
    fit_rows: int | None = None

    def boost(self, dataset: BinnedDataset) -> Ensemble:
        if self.l2 <= 0:
            raise ZeroDivisionError(
                "Symmetric trees have empty leaves, so l2 must be positive"
            )
        trees, active = [], []
        while len(trees) < self.n_rounds:
            if len(trees) + len(active) < self.n_rounds and (
                self.overlap or not active
            ):
                active.append(_Level((), np.zeros(1, dtype=np.intp)))
            next_levels = [
                self._deepen(level, sums)
                for level, sums in zip(
                    active, _compute_split_sums_by_level(dataset, active)
                )
            ]
            active, (oldest, leaf_sums) = [
                level for level, _ in next_levels
            ], next_levels[0]
            if len(oldest.splits) == self.depth:
                values = self._leaf_values(dataset, active.pop(0), leaf_sums)
                trees.append(SymmetricTree(oldest.splits, self.learning_rate * values))
                dataset.add(trees[-1])
        return Ensemble(dataset.binning, trees)

    def _deepen(
        self, level: _Level, split_sums: Iterator[np.ndarray]
    ) -> tuple[_Level, np.ndarray]:
        """Apply the best split and return the next level with its per-node sums."""
        batches = list(split_sums)
        quality = sum(
            np.einsum("snb,snb->b", batch.real / (batch.imag + self.l2), batch.real)
            for batch in batches
        )
        split = int(quality.argmax())
        sums = np.concatenate([batch[:, :, split].T for batch in batches])
        node, side = sums.nonzero() if sums.any() else ([0], [0])
        return (
            _Level((*level.splits, split), 2 * level.nodes[node] + side),
            sums[node, side],
        )

    def _leaf_values(
        self, dataset: BinnedDataset, leaves: _Level, initial_sums: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(2**self.depth)
        sums = np.zeros(2**self.depth, complex)
        sums[leaves.nodes] = initial_sums
        for iteration in range(self.leaf_steps):
            if iteration:
                compute_sums = partial(
                    _compute_leaf_sums,
                    dataset.binning,
                    dataset.n_rows,
                    leaves.splits,
                    value,
                )
                sums = dataset.total(compute_sums, sums.nbytes)
            step = (sums.real + self.l2 * value) / (sums.imag + self.l2)
            value = value - step
            # Newton's method converges quadratically, so further steps would be lost to rounding error.
            if np.abs(step).max() < 1e-6:
                break
        return value


def _compute_split_sums_by_level(
    dataset: BinnedDataset, levels: list[_Level]
) -> Iterator[Iterator[np.ndarray]]:
    """Return :func:`_compute_split_sums` per level and node batch. Batches share a pass when their size allows."""
    binning = dataset.binning
    batch_size = max(MAX_ENTRIES_PER_PASS // dataset.binning.n_bins, 1)
    batch_starts = [range(0, len(level.nodes), batch_size) for level in levels]
    batches = [
        _Level(splits, nodes[i : i + batch_size])
        for (splits, nodes), starts in zip(levels, batch_starts)
        for i in starts
    ]
    pass_ids = (np.cumsum([len(batch.nodes) for batch in batches]) - 1) // batch_size

    def iter_split_sums() -> Iterator[np.ndarray]:
        for _, group in groupby(zip(pass_ids, batches), key=lambda pair: pair[0]):
            pass_batches = [batch for _, batch in group]
            ends = np.cumsum([len(batch.nodes) for batch in pass_batches])
            histogram = dataset.total(
                partial(_build_histogram, binning, dataset.n_rows, pass_batches),
                16 * ends[-1] * binning.n_bins,
            )
            yield from np.split(
                _compute_split_sums(histogram, binning), ends[:-1], axis=1
            )

    split_sums = iter_split_sums()
    return (islice(split_sums, len(starts)) for starts in batch_starts)


def _compute_split_sums(histogram: np.ndarray, binning: Binning) -> np.ndarray:
    """Return the left and right child sums with shape (2, nodes, splits). Modifies ``histogram`` in place."""
    split_sums = np.zeros((2, *histogram.shape), complex)
    n_ordered = binning.starts[len(binning.edges)]
    total = histogram[:, : binning.starts[1]].sum(axis=1, keepdims=True)
    # Each feature's bins sum to the total, so subtracting it from the last bin resets the cumulative sum.
    histogram[:, binning.starts[1 : len(binning.edges)] - 1] -= total
    histogram[:, : n_ordered - 1].cumsum(axis=1, out=split_sums[0, :, 1:n_ordered])
    if binning.has_indicators:
        split_sums[0, :, n_ordered:] = total - histogram[:, n_ordered:]
    np.subtract(total, split_sums[0], out=split_sums[1])
    return split_sums


def _compute_derivatives(
    block: BinnedBlock, n_rows: int, odds_factor: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each binned row's gradient and Hessian, with its odds against fraud scaled by ``odds_factor``."""
    if block.memo is None:
        block.memo = np.exp(np.clip(-block.margin, -300, 300))
    prob = 1 / (1 + block.memo * odds_factor)
    derivatives = np.empty(len(block.label), complex)
    derivatives.real, derivatives.imag = block.weight * (
        prob - block.label
    ), block.weight * prob * (1 - prob)
    return snap_to_grid(derivatives.view(float), n_rows).view(complex)


def _build_histogram(
    binning: Binning, n_rows: int, runs: list[_Level], block: BinnedBlock
) -> np.ndarray:
    """Build a dense histogram of shape (nodes, bins) for the node batches in ``runs``."""
    derivatives = np.tile(_compute_derivatives(block, n_rows), len(block.bins))
    n_nodes = sum(len(run.nodes) for run in runs)
    # Nodes outside these batches accumulate in an extra last row, which is discarded.
    sums = np.zeros((n_nodes + 1) * binning.n_bins, complex)
    offset = 0
    for splits, nodes in runs:
        node_to_row = np.full(2 ** len(splits), n_nodes)
        node_to_row[nodes], offset = offset + np.arange(len(nodes)), offset + len(nodes)
        row_starts = (node_to_row * binning.n_bins)[
            compute_leaf_indices(binning, block.bins, splits)
        ]
        np.add.at(sums, (row_starts + block.bins).ravel(), derivatives)
    return sums.reshape(-1, binning.n_bins)[:n_nodes]


def _compute_leaf_sums(
    binning: Binning,
    n_rows: int,
    splits: tuple[int, ...],
    value: np.ndarray,
    block: BinnedBlock,
):
    leaf = compute_leaf_indices(binning, block.bins, splits)
    sums = np.zeros(len(value), complex)
    np.add.at(
        sums,
        leaf,
        _compute_derivatives(block, n_rows, np.exp(np.minimum(-value, 300))[leaf]),
    )
    return sums
