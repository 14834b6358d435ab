"""Binned training data and running margins for boosting, distributed across executors or held in one local block."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa

from auditcast.models.blocks import Blocks, BlockPassRunner
from auditcast.models.trees.binning import Binning, BinnedTable
from auditcast.models.trees.growth import (
    BoostedTreeBuilder,
    SymmetricTree,
    Tree,
    ActiveRows,
)
from auditcast.models.trees.histograms import (
    Histogram,
    best_splits,
    merge_histograms,
    aggregate_and_evaluate,
    nodes_per_group,
    tally,
)
from auditcast.operators.batches import to_matrix, to_vector
from auditcast.runtime import materialize

TREES_PER_CHECKPOINT = 16
# Re-caching the margins costs about as much as applying this many trees once.
MAX_REPLAYS_BEFORE_CACHE = 6
# A tree's frontier is split across at most SUBTREE_TASKS tasks. They finish their subtrees locally once each task
# needs no more than FINISHING_CELLS cells.
SUBTREE_TASKS = 6
FINISHING_CELLS = 1 << 19


class BinnedBlock:
    """A block of cells stored as NumPy arrays. ``memo`` caches state that a booster derived from the current margins."""

    def __init__(self, cells: pa.Table | pa.RecordBatch):
        self.bins = np.ascontiguousarray(to_matrix(cells["bins"]).T)
        self.label, self.weight = (
            to_vector(cells[name]).astype(float) for name in ("label", "weight")
        )
        self.margin = np.zeros(cells.num_rows)
        self.memo = None

    def add(self, binning: Binning, *trees: Tree | SymmetricTree) -> BinnedBlock:
        """Add the trees' predictions to the margins."""
        for tree in trees:
            self.margin = self.margin + tree.predict(binning, self.bins)
        self.memo = None
        return self


Statistics = Callable[[BinnedBlock], np.ndarray]


class BinnedDataset(ABC):
    """Interface between a booster and its binned training data. ``n_rows`` is the total weight of the cells."""

    def __init__(self, binning: Binning, n_rows: int):
        self.binning, self.n_rows = binning, n_rows

    @abstractmethod
    def total(
        self, block_fn: Callable[[BinnedBlock], np.ndarray], n_bytes: int
    ) -> np.ndarray:
        """Sum the result of ``block_fn``, an array of about ``n_bytes``, over all blocks."""

    @abstractmethod
    def deepen(self, sapling: BoostedTreeBuilder, stats_fn: Statistics) -> None:
        """Grow the tree by at least one level, choosing splits from ``stats_fn`` applied to all blocks."""

    @abstractmethod
    def add(self, tree: Tree | SymmetricTree) -> None:
        """Add a finished tree's predictions to the margins."""


class DistributedBinnedDataset(BinnedDataset):
    """A binned dataset kept on the executors. Every aggregation is one Spark job.

    Passes apply the latest trees on the fly only while that is cheaper than caching new margins. Every
    ``TREES_PER_CHECKPOINT`` trees, the margins are checkpointed, which bounds the lineage to recompute when an
    executor is lost.
    """

    def __init__(self, table: BinnedTable, n_rows: int):
        super().__init__(table.binning, n_rows)
        self._cached, self._revisions = ExitStack(), []
        self._store(Blocks.pack([table.cells], BinnedBlock))

    def close(self) -> None:
        """Release the cached blocks."""
        self._cached.close()
        self._revisions.clear()

    def total(self, block_fn, n_bytes):
        def evaluate_block(
            block: BinnedBlock, binning_and_trees: tuple, _index: int
        ) -> list[np.ndarray]:
            return [block_fn(block.add(*binning_and_trees))]

        ((result,),) = self._next_pass().totals(
            evaluate_block, [(self.binning, *self._pending)], n_bytes, exact=True
        )
        return result

    def deepen(self, sapling, stats_fn):
        binning = self.binning
        pending = self._pending
        blocks = self._next_pass()

        def get_active_rows(block: BinnedBlock) -> ActiveRows:
            return _get_active_rows(block.add(binning, *pending), stats_fn)

        def build_histograms(block: BinnedBlock, _index: int) -> list[Histogram]:
            return [
                get_active_rows(block).tally(binning, sapling.tree, sapling.frontier)
            ]

        if blocks.are_few or len(sapling.frontier) > nodes_per_group(binning.n_bins):
            find_splits = partial(
                best_splits, binning=binning, criterion=sapling.criterion
            )
            shape = (len(sapling.sums), len(sapling.frontier), binning.n_bins)
            sapling.extend(
                aggregate_and_evaluate(blocks, build_histograms, find_splits, shape)
            )
        else:
            # Leaf-wise growth ranks leaves across the whole frontier, so it needs a single group.
            n_groups = (
                1 if sapling.max_leaves else min(SUBTREE_TASKS, len(sapling.frontier))
            )
            max_cells = FINISHING_CELLS // blocks.n_blocks
            collect_stats = partial(
                _collect_frontier_stats,
                binning,
                sapling,
                get_active_rows,
                n_groups,
                max_cells,
            )
            sapling.follow(
                blocks.exchange(
                    collect_stats, partial(sapling.plan_levels, binning), n_groups
                )
            )

    def add(self, tree):
        binning = self.binning
        pending = (*self._pending, tree)
        since_checkpoint = (*self._unstored, tree)
        n_replays, self._n_passes = self._n_passes * len(pending), 0
        self._pending, self._unstored = pending, since_checkpoint
        if len(since_checkpoint) == TREES_PER_CHECKPOINT:
            self._store(
                self._stored.map(
                    lambda block, *_: block.add(binning, *since_checkpoint)
                )
            )
        elif n_replays >= MAX_REPLAYS_BEFORE_CACHE:
            # The new margins are computed from the latest cached revision, so only older ones can be unpersisted.
            if len(self._revisions) == 2:
                self._revisions.pop(0).entries.unpersist()
            updated_blocks = self._blocks.revise(
                lambda block: block.add(binning, *pending)
            )
            self._blocks, self._pending = self._cached.enter_context(updated_blocks), ()
            self._revisions.append(updated_blocks)

    def _next_pass(self) -> BlockPassRunner:
        self._n_passes += 1
        return self._blocks

    def _store(self, blocks: Blocks) -> None:
        checkpointed = replace(blocks, frame=materialize(blocks.frame))
        self.close()
        self._stored = self._blocks = self._cached.enter_context(checkpointed)
        self._pending, self._unstored, self._n_passes = (), (), 0


class LocalBinnedDataset(BinnedDataset):
    """A bounded sample held in a single in-memory block, for use inside a task."""

    def __init__(self, binning: Binning, cells: pa.Table | pa.RecordBatch):
        self._block = BinnedBlock(cells)
        super().__init__(binning, int(self._block.weight.sum()))

    def total(self, block_fn, n_bytes):
        return block_fn(self._block)

    def deepen(self, sapling, stats_fn):
        self._block.memo = self._block.memo or _get_active_rows(self._block, stats_fn)
        histogram = self._block.memo.tally(self.binning, sapling.tree, sapling.frontier)
        sapling.extend([best_splits(histogram, self.binning, sapling.criterion)])

    def add(self, tree):
        self._block.add(self.binning, tree)


def snap_to_grid(values: np.ndarray, max_sum: int) -> np.ndarray:
    """Round ``values`` in place to a binary grid on which sums are exact, so trees don't depend on summation order."""
    offset = 1.5 * 2.0 ** (max_sum.bit_length() + 4)
    values += offset
    values -= offset
    return values


def _get_active_rows(block: BinnedBlock, stats_fn: Statistics) -> ActiveRows:
    """Filter out cells whose statistics are all zero, since they don't affect any sum."""
    stats = stats_fn(block)
    is_active = stats.any(axis=0)
    return ActiveRows(
        *(
            array if is_active.all() else array.compress(is_active, 1)
            for array in (block.bins, stats)
        )
    )


def _collect_frontier_stats(
    binning: Binning,
    sapling: BoostedTreeBuilder,
    walkers_of: Callable[[BinnedBlock], ActiveRows],
    n_groups: int,
    allowance: int,
    numbered: Iterator[tuple[BinnedBlock, int]],
) -> Iterator[tuple[int, Histogram | ActiveRows]]:
    """For each group of frontier nodes, yield the active rows of some blocks and a merged histogram of the rest.

    A block emits its active rows only if no group would get more than ``allowance`` of them, or more than half of
    the block.
    """
    histograms = []
    for block, _ in numbered:
        active = walkers_of(block)
        frontier_indices = active.advance(binning, sapling.tree, sapling.frontier)
        group_ids = (np.arange(len(sapling.frontier)) % n_groups)[frontier_indices]
        if np.bincount(group_ids, minlength=1).max() > min(
            allowance, len(block.label) // 2
        ):
            histograms.append(
                tally(
                    frontier_indices,
                    active.bins,
                    active.stats,
                    len(sapling.frontier),
                    binning.n_bins,
                )
            )
            continue
        for group in range(n_groups):
            indices = np.flatnonzero(group_ids == group)
            yield group, ActiveRows(
                active.bins.take(indices, 1),
                active.stats.take(indices, 1),
                active.node[indices],
            )
    if histograms:
        keys, sums = merge_histograms(histograms, len(sapling.sums))
        for group in range(n_groups):
            indices = keys // binning.n_bins % n_groups == group
            yield group, Histogram(keys[indices], sums[:, indices])
