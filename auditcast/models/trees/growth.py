"""Decision trees stored as flat arrays, and level-wise tree builders."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from auditcast.models.trees.binning import Binning
from auditcast.models.trees.histograms import (
    Criterion,
    Histogram,
    Splits,
    best_splits,
    merge_histograms,
    tally,
)

PATHS_PER_CHUNK = 1 << 15


class Tree(NamedTuple):
    """One or more binary trees, roots first. A leaf's ``left`` is 0; a right child is stored at ``left + 1``."""

    split: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def descend(
        self, binning: Binning, bins: np.ndarray, start: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the leaf each row reaches from its ``start`` node. A column vector of roots gives shape (roots, rows)."""
        leaves = np.zeros(bins.shape[1], dtype=np.intp) + start
        node = leaves.ravel()
        flat_bins = bins.ravel()
        is_internal = self.left > 0
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        next_node = np.where(is_internal, self.left, np.arange(len(is_internal)))
        lower_bound = np.where(is_internal, self.split, binning.n_bins).astype(
            bins.dtype
        )
        upper_bound = binning.top_of[self.split]
        feature_offset = binning.feature_of[self.split] * bins.shape[1]
        for offset in range(0, len(node), PATHS_PER_CHUNK):
            active = np.arange(offset, min(offset + PATHS_PER_CHUNK, len(node)))
            level = 0
            current = node[offset : offset + PATHS_PER_CHUNK]
            row = active if leaves.ndim == 1 else active % bins.shape[1]
            while len(active):
                value = flat_bins[feature_offset[current] + row]
                goes_right = value >= lower_bound[current]
                current = next_node[current] + (
                    goes_right & (value <= upper_bound[current])
                    if binning.has_indicators
                    else goes_right
                )
                if level % 5 == 0:
                    node[active], unfinished = (
                        current,
                        is_internal[current].nonzero()[0],
                    )
                    active = active[unfinished]
                    row = row[unfinished]
                    current = current[unfinished]
                level += 1
        return leaves

    def leads_to(self, leaves: np.ndarray) -> np.ndarray:
        """Return a boolean node mask that selects ``leaves`` and their ancestors."""
        is_on_path = np.isin(np.arange(len(self.left)), leaves)
        internal = np.flatnonzero(self.left)
        while len(
            parents := internal[
                ~is_on_path[internal]
                & (
                    is_on_path[self.left[internal]]
                    | is_on_path[self.left[internal] + 1]
                )
            ]
        ):
            is_on_path[parents] = True
        return is_on_path

    def deal(
        self,
        binning: Binning,
        bins: np.ndarray,
        rows: np.ndarray,
        root: int,
        is_active: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Partition ``rows`` by active leaf. Traversal is node by node, which suits few nodes with many rows each."""
        rows_by_leaf, stack = {}, [(root, rows)]
        while stack:
            node, rows = stack.pop()
            if not (left := int(self.left[node])):
                rows_by_leaf[node] = rows
                continue
            split = int(self.split[node])
            goes_right = binning.goes_right(
                bins[binning.feature_of[split]].take(rows), split
            )
            stack += [
                (left + side, rows.compress(mask))
                for side, mask in enumerate((~goes_right, goes_right))
                if is_active[left + side]
            ]
        return rows_by_leaf

    def predict(
        self, binning: Binning, bins: np.ndarray, start: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value[self.descend(binning, bins, start)]

    def ancestors(
        self, nodes: np.ndarray, max_depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last node on each path to ``nodes`` when truncated at ``max_depths``, and the depths of ``nodes``.

        ``max_depths`` and the first result have one row per truncation.
        """
        parent = np.arange(len(self.left))
        internal = np.flatnonzero(self.left)
        parent[self.left[internal]] = parent[self.left[internal] + 1] = internal
        ancestor_levels = [nodes]
        while (
            (next_level := parent[ancestor_levels[-1]]) != ancestor_levels[-1]
        ).any():
            ancestor_levels.append(next_level)
        paths = np.array(ancestor_levels)
        depths = np.count_nonzero(paths != paths[-1], axis=0)
        return (
            np.take_along_axis(paths, np.clip(depths - max_depths, 0, depths), axis=0),
            depths,
        )


@dataclass(frozen=True)
class SymmetricTree:
    """An oblivious tree with one split per level, so a row's split outcomes form the bits of its leaf index."""

    splits: tuple[int, ...]
    value: np.ndarray

    def predict(self, binning: Binning, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value[compute_leaf_indices(binning, bins, self.splits)]


def compute_leaf_indices(
    binning: Binning, bins: np.ndarray, splits: tuple[int, ...]
) -> np.ndarray:
    """Return each row's leaf index, encoding the outcome of each of the ``splits`` as one bit."""
    reversed_splits = np.array(splits[::-1], bins.dtype)
    bits = binning.goes_right(
        bins[binning.feature_of[reversed_splits]], reversed_splits[:, None]
    )
    return (np.exp2(np.arange(len(reversed_splits))) @ bits).astype(np.intp)


class TreeBuilder:
    """Level-wise tree builder. The ``frontier`` lists the leaves to try splitting next, in ascending order."""

    def __init__(
        self,
        criterion: Criterion,
        max_depth: int,
        n_roots: int = 1,
        depth: np.ndarray | int = 0,
    ):
        self.criterion = criterion
        self.max_depth = max_depth
        self.frontier = np.arange(n_roots)
        self.tree = Tree(
            np.zeros_like(self.frontier), np.zeros_like(self.frontier), np.empty(0)
        )
        self.depth = np.zeros_like(self.frontier) + depth
        self.gain = np.zeros(n_roots)
        self.sums = np.zeros((3 if criterion.min_rows else 2, n_roots))

    def extend(self, candidate_splits: list[Splits]) -> None:
        """Apply the splits that exceed ``min_gain`` and replace the frontier with the splittable children."""
        splits = Splits(
            *(np.concatenate(parts, axis=-1) for parts in zip(*candidate_splits))
        )
        self.sums[:, self.frontier[splits.node]] = splits.total
        accepted = np.flatnonzero(splits.gain > self.criterion.min_gain)
        accepted = accepted[np.argsort(splits.node[accepted])]
        parents = self.frontier[splits.node[accepted]]
        children = len(self.depth) + np.arange(2 * len(accepted))
        self.tree.split[parents] = splits.split[accepted]
        self.tree.left[parents] = children[::2]
        self.gain[parents] = splits.gain[accepted]

        sums = splits.right[:, accepted].repeat(2, axis=1)
        sums[:, ::2] = splits.total[:, accepted] - sums[:, ::2]
        depths = self.depth[parents].repeat(2) + 1
        zeros = np.zeros_like(children)
        split, left, self.gain = (
            np.concatenate([array, zeros])
            for array in (self.tree.split, self.tree.left, self.gain)
        )
        self.tree = Tree(split, left, self.tree.value)
        self.sums = np.concatenate([self.sums, sums], axis=1)
        self.depth = np.concatenate([self.depth, depths])
        self.frontier = children[
            (depths < self.max_depth) & self.criterion.can_fill(sums, 2)
        ]

    def keep_best_first(self, max_leaves: int) -> None:
        """Prune the splits that best-first (leaf-wise) growth wouldn't reach within ``max_leaves``.

        Deeper splits can only move existing ones later in best-first order. Pruning after every level therefore gives
        exactly the best-first tree, in one pass per level instead of one per leaf.
        """
        left = self.tree.left
        if np.count_nonzero(left) < max_leaves:
            return
        heap = [(-self.gain[0], 0)]
        keep_mask = np.zeros(len(left), dtype=bool)
        for _ in range(max_leaves - 1):
            _, node = heapq.heappop(heap)
            keep_mask[node] = True
            for child in (left[node], left[node] + 1):
                if left[child]:
                    heapq.heappush(heap, (-self.gain[child], child))
        left[~keep_mask] = 0
        is_reachable = np.zeros(len(left), dtype=bool)
        is_reachable[left[keep_mask]] = is_reachable[left[keep_mask] + 1] = True
        self.frontier = self.frontier[is_reachable[self.frontier]]

    def finish(self, value: np.ndarray) -> Tree:
        """Return the built trees with the given per-node values."""
        return Tree(self.tree.split, self.tree.left, value)


@dataclass
class ActiveRows:
    """Rows still being routed during training. Each has a column in ``bins`` and ``stats``, and a current ``node``."""

    bins: np.ndarray
    stats: np.ndarray
    node: np.ndarray | int = 0

    def advance(self, binning: Binning, tree: Tree, frontier: np.ndarray) -> np.ndarray:
        """Route rows to the ``frontier`` and return their positions in it, dropping rows that reach other leaves."""
        position_by_node = np.full(len(tree.left), -1)
        position_by_node[frontier] = np.arange(len(frontier))
        positions = position_by_node[tree.descend(binning, self.bins, self.node)]
        active = np.flatnonzero(positions >= 0)
        if len(active) < len(positions):
            positions, self.bins, self.stats = (
                positions[active],
                self.bins.take(active, 1),
                self.stats.take(active, 1),
            )
        self.node = frontier[positions]
        return positions

    def tally(
        self,
        binning: Binning,
        tree: Tree,
        frontier: np.ndarray,
        candidate_features: np.ndarray | None = None,
    ) -> Histogram:
        """:meth:`advance` to the ``frontier``, and build its histogram.

        ``candidate_features`` lists the features to include, with shape (candidates, frontier nodes). Defaults to all.
        """
        positions = self.advance(binning, tree, frontier)
        bins = (
            self.bins
            if candidate_features is None
            else self.bins.take(
                candidate_features.take(positions, 1) * len(positions)
                + np.arange(len(positions))
            )
        )
        return tally(positions, bins, self.stats, len(frontier), binning.n_bins)


class BoostedTreeBuilder(TreeBuilder):
    """Builder for a single tree that considers all features, optionally pruned best-first to ``max_leaves``."""

    def __init__(
        self, criterion: Criterion, max_depth: int, max_leaves: int | None = None
    ):
        super().__init__(criterion, max_depth)
        self.max_leaves = max_leaves

    def extend(self, candidate_splits: list[Splits]) -> None:
        super().extend(candidate_splits)
        if self.max_leaves:
            self.keep_best_first(self.max_leaves)

    def plan_levels(
        self, binning: Binning, block_results: Iterable[Histogram | ActiveRows]
    ) -> list[Splits]:
        """Return the next splits for the frontier nodes covered by the results from all blocks.

        If ``block_results`` contains only rows and no histograms, also return the splits for every deeper level.
        """
        row_batches, has_all_rows = [], True

        def iter_histograms() -> Iterator[Histogram]:
            nonlocal has_all_rows
            for result in block_results:
                if isinstance(result, ActiveRows):
                    row_batches.append((result.bins, result.stats, result.node))
                    yield result.tally(binning, self.tree, self.frontier)
                else:
                    has_all_rows = False
                    yield result

        levels = [
            best_splits(
                merge_histograms(iter_histograms(), len(self.sums)),
                binning,
                self.criterion,
            )
        ]
        if has_all_rows:
            builder, active_rows = deepcopy(self), ActiveRows(
                *(np.concatenate(arrays, axis=-1) for arrays in zip(*row_batches))
            )
            builder.extend(levels)
            while len(builder.frontier):
                levels.append(
                    best_splits(
                        active_rows.tally(binning, builder.tree, builder.frontier),
                        binning,
                        self.criterion,
                    )
                )
                builder.extend(levels[-1:])
        return levels

    def follow(self, plans: list[list[Splits]]) -> None:
        """Apply each group's :meth:`plan_levels` result, where frontier nodes were assigned to groups round-robin."""
        group_by_node = np.zeros(len(self.depth), dtype=int)
        group_by_node[self.frontier] = np.arange(len(self.frontier)) % len(plans)
        for level in range(max(map(len, plans))):
            evaluated_nodes = self.frontier
            candidate_splits = []
            for group, plan in enumerate(plans):
                if level < len(plan):
                    # Below the first level, node indices are local to each group.
                    positions = (
                        np.flatnonzero(group_by_node[evaluated_nodes] == group)
                        if level
                        else np.arange(len(evaluated_nodes))
                    )
                    candidate_splits.append(
                        plan[level]._replace(node=positions[plan[level].node])
                    )
            self.extend(candidate_splits)
            group_by_node = np.append(
                group_by_node,
                group_by_node[evaluated_nodes[self.gain[evaluated_nodes] > 0]].repeat(
                    2
                ),
            )
