"""Distributed training of random forests with unpruned trees (based on PLANET; Panda et al., 2009).

Unpruned trees grow with the data, and MLlib holds all their nodes in one place. Here only each tree's *top*, the
nodes with more than ``SUBTREE_ROWS`` rows, is built from Spark histograms. Below it, the rows are shuffled by
node, and tasks build the remaining subtrees, which stay in a distributed table.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditcast.models.base import (
    Classifier,
    TrainingData,
    explode_candidate_scores,
    stored_held_out,
)
from auditcast.models.blocks import Blocks
from auditcast.models.trees.binning import Binning, training_cells
from auditcast.models.trees.cells import BinnedBlock
from auditcast.models.trees.groves import (
    NEUTRAL_SCORE,
    TreeTops,
    ForestTruncation,
    ForestModel,
    TreeGroup,
)
from auditcast.models.trees.growth import TreeBuilder, Tree, ActiveRows
from auditcast.models.trees.histograms import (
    Criterion,
    Histogram,
    Splits,
    best_splits,
    aggregate_and_evaluate,
    tally,
)
from auditcast.runtime import run_concurrently, materialize, repartition_by_key

SUBTREE_ROWS = 1 << 17
SUBTREES_PER_TREE_GROUP = 1 << 18
ROW_TREES_PER_GROVE = 1 << 25


@dataclass(frozen=True)
class RandomForest(Classifier):
    """Random forest that uses Poisson bootstrap samples and considers ``sqrt`` or ``log2`` features per split."""

    n_trees: int = 100
    max_depth: int = 64
    min_leaf_rows: int = 1
    max_features: str = "sqrt"
    criterion: str = "gini"
    max_bins: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.max_features not in ("sqrt", "log2") or self.criterion not in (
            "gini",
            "entropy",
        ):
            raise ValueError(
                "max_features must be sqrt or log2, and criterion gini or entropy"
            )

    def n_tried(self, n_features: int) -> int:
        """Return the number of candidate features per split."""
        return (
            math.isqrt(n_features)
            if self.max_features == "sqrt"
            else max(int(math.log2(n_features)), 1)
        )

    def fit(self, data: TrainingData) -> ForestModel:
        return self._complete(_create_empty_forest(data, self), data)

    @classmethod
    def held_out_scores(
        cls, splits: Sequence[TrainingData], candidates: Sequence[RandomForest]
    ) -> DataFrame:
        """Score held-out rows, training one shared forest for candidates that differ only in tree count and depth.

        The forest is cached with the split, so later search rounds only train the missing trees.
        """
        families = defaultdict(dict)
        for (split_idx, data), (candidate_idx, forest) in product(
            enumerate(splits), enumerate(candidates)
        ):
            families[split_idx, forest._family(data)][candidate_idx] = ForestTruncation(
                forest.n_trees, forest.max_depth
            )

        def score_family(key: tuple[int, RandomForest]) -> DataFrame:
            split_idx, family = key
            data = splits[split_idx]
            truncations = list(families[key].values())
            model = replace(family, n_trees=max(truncations).n_trees)._complete(
                data.view(_create_empty_forest, family), data
            )
            return explode_candidate_scores(
                model.score_cuts(data.view(stored_held_out), truncations),
                split_idx,
                list(families[key]),
            )

        return reduce(
            DataFrame.union,
            run_concurrently(splits[0].train.sparkSession, score_family, families),
        )

    def _family(self, data: TrainingData) -> RandomForest:
        """Return the settings of the shared forest that can be truncated to this one."""
        n_features = data.view(training_cells, self.max_bins).binning.n_features
        max_features = (
            "sqrt" if self.n_tried(n_features) == math.isqrt(n_features) else "log2"
        )
        return replace(
            self,
            n_trees=0,
            max_depth=max(self.max_depth, RandomForest.max_depth),
            max_features=max_features,
        )

    def _complete(self, model: ForestModel, data: TrainingData) -> ForestModel:
        """Train the missing trees and add them to ``model``.

        Trees share passes over the data, in batches limited by the size of their tops. Each batch is then divided
        into groups small enough for every task to read, unless even a single tree is too large.
        """
        trees_per_batch = SUBTREES_PER_TREE_GROUP * SUBTREE_ROWS // data.n_rows or 1
        blocks = Blocks.pack(
            [data.view(training_cells, self.max_bins).cells], BinnedBlock
        )
        with blocks if data.n_rows > SUBTREE_ROWS else nullcontext():
            for start in range(model.n_trees, self.n_trees, trees_per_batch):
                trainer = TreeGroupTrainer(
                    self,
                    model.binning,
                    range(start, min(start + trees_per_batch, self.n_trees)),
                )
                model.groves.extend(trainer.grow(blocks, data.n_rows))
        return model


def _create_empty_forest(data: TrainingData, settings: RandomForest) -> ForestModel:
    return ForestModel(data.view(training_cells, settings.max_bins).binning, [])


class RandomTreeBuilder(TreeBuilder):
    """Tree builder with per-node feature sampling. ``sums`` holds fraud weight and total weight.

    A node's feature order is seeded by its ``key``, which is derived from its parent's. The resulting tree is
    therefore the same regardless of where its parts are built.
    """

    def __init__(
        self,
        settings: RandomForest,
        binning: Binning,
        seeds: np.ndarray,
        depth: np.ndarray | int = 0,
    ):
        criterion = Criterion(
            min_weight=settings.min_leaf_rows,
            min_gain=1e-9,
            entropy=settings.criterion == "entropy",
        )
        super().__init__(criterion, settings.max_depth, len(seeds), depth)
        self.n_features = binning.n_features
        self.n_tried = settings.n_tried(binning.n_features)
        self.key, self.root = seeds, np.arange(len(seeds))
        self.n_rejected = np.zeros(len(seeds), dtype=int)

    def tried(self) -> np.ndarray:
        """Return the next candidate features for each frontier node, with shape (candidates, nodes)."""
        hashes = _splitmix64(
            self.key[self.frontier, None]
            + np.arange(2, self.n_features + 2, dtype=np.uint64)
        )
        positions = (
            self.n_rejected[:, None] + np.arange(self.n_tried)
        ) % self.n_features
        return np.ascontiguousarray(
            np.take_along_axis(hashes.argsort(axis=1), positions, axis=1).T
        )

    def extend(self, candidate_splits: list[Splits]) -> None:
        """Apply splits, drop pure nodes from the frontier, and requeue unsplit nodes that have untried features."""
        evaluated_nodes = self.frontier
        super().extend(candidate_splits)
        was_split = self.tree.left[evaluated_nodes] > 0
        child_seeds = self.key[evaluated_nodes[was_split], None] + np.arange(
            2, dtype=np.uint64
        )
        self.key = np.append(self.key, _splitmix64(child_seeds))
        self.root = np.append(
            self.root, self.root[evaluated_nodes[was_split]].repeat(2)
        )

        n_rejected = np.append(
            self.n_rejected[~was_split] + self.n_tried, np.zeros_like(self.frontier)
        )
        pending_nodes = np.append(evaluated_nodes[~was_split], self.frontier)
        fraud_weight, total_weight = self.sums[:, pending_nodes]
        is_active = (
            (fraud_weight > 0)
            & (fraud_weight < total_weight)
            & (n_rejected < self.n_features)
        )
        self.frontier, self.n_rejected = pending_nodes[is_active], n_rejected[is_active]

    def set_aside(self, max_rows: int) -> np.ndarray:
        """Remove and return the frontier nodes with at most ``max_rows`` rows."""
        is_small = self.sums[1, self.frontier] <= max_rows
        small_nodes = self.frontier[is_small]
        self.frontier, self.n_rejected = (
            self.frontier[~is_small],
            self.n_rejected[~is_small],
        )
        return small_nodes

    def with_fraud_shares(self) -> Tree:
        fraud_weight, total_weight = self.sums
        return self.finish(
            np.where(
                total_weight > 0,
                fraud_weight / np.maximum(total_weight, 1),
                NEUTRAL_SCORE,
            )
        )


@dataclass(frozen=True)
class TreeGroupTrainer:
    """Trainer for a contiguous range of a forest's trees."""

    sapling: ClassVar[type[RandomTreeBuilder]] = RandomTreeBuilder

    settings: RandomForest
    binning: Binning
    tree_nos: range

    def grow(self, blocks: Blocks, n_rows: int) -> list[TreeGroup]:
        """Build all tree tops in shared passes, then build the tree groups concurrently."""
        top_builder, subtree_roots = self._grow_crowns(blocks, n_rows)
        trees_per_group = ROW_TREES_PER_GROVE // n_rows or len(self.tree_nos)

        def build_group(start: int) -> TreeGroup:
            tree_ids = self.tree_nos[start : start + trees_per_group]
            in_group = top_builder.root // trees_per_group == start // trees_per_group
            return replace(self, tree_nos=tree_ids)._grow_grove(
                blocks,
                top_builder,
                np.flatnonzero(in_group),
                subtree_roots[in_group[subtree_roots]],
            )

        return run_concurrently(
            blocks.frame.sparkSession,
            build_group,
            range(0, len(self.tree_nos), trees_per_group),
        )

    def _grow_grove(
        self,
        blocks: Blocks,
        top_builder: RandomTreeBuilder,
        nodes: np.ndarray,
        subtree_roots: np.ndarray,
    ) -> TreeGroup:
        """Build one tree group, given its ``nodes`` and ``subtree_roots`` in ``top_builder``."""
        # Bundle small subtrees so that a task can build many of them in the same arrays.
        sizes = top_builder.sums[1, subtree_roots].astype(np.int64)
        positions = np.searchsorted(nodes, subtree_roots)
        bundle_ids = (np.cumsum(sizes) - sizes) // SUBTREE_ROWS
        bundle_of, root_of = np.full((2, len(nodes)), -1)
        bundle_of[positions] = bundle_ids
        root_of[positions] = np.arange(len(subtree_roots)) - np.searchsorted(
            bundle_ids, bundle_ids
        )
        split, left, value = (array[nodes] for array in top_builder.with_fraud_shares())
        tree_tops = TreeTops(
            len(self.tree_nos),
            Tree(split, np.searchsorted(nodes, left), value),
            bundle_of,
            root_of,
        )
        seeds = top_builder.key[subtree_roots]
        depths = top_builder.depth[subtree_roots]

        def build_bundle(key: tuple[pa.Scalar], packed_rows: pa.Table) -> pa.Table:
            bundle_id = key[0].as_py()
            bundle_slice = slice(
                *np.searchsorted(bundle_ids, [bundle_id, bundle_id + 1])
            )
            subtrees = self._grow_subtrees(
                packed_rows, seeds[bundle_slice], depths[bundle_slice]
            )
            return pa.table({"cell": [bundle_id], "subtrees": [pickle.dumps(subtrees)]})

        packed_df = blocks.flat_map(
            partial(self._parcels, tree_tops), "cell bigint, rows binary"
        )
        bundles = repartition_by_key(
            packed_df, "cell", n_keys=len(np.unique(bundle_ids))
        ).groupBy("cell")
        return TreeGroup(
            tree_tops,
            materialize(
                bundles.applyInArrow(build_bundle, "cell bigint, subtrees binary")
            ),
        )

    def _grow_crowns(
        self, blocks: Blocks, n_rows: int
    ) -> tuple[RandomTreeBuilder, np.ndarray]:
        """Build the tree tops in one pass per level. Return the builder and the roots of the remaining subtrees."""
        seeds = _splitmix64(
            np.array(self.tree_nos, dtype=np.uint64)
            + np.uint64(self.settings.seed << 32)
        )
        builder = self.sapling(self.settings, self.binning, seeds)
        builder.sums[1] = n_rows
        find_splits = partial(
            best_splits, binning=self.binning, criterion=builder.criterion
        )
        subtree_roots = [builder.set_aside(SUBTREE_ROWS)]
        while len(builder.frontier):
            build_histograms = partial(
                self._tallies, builder.tree, builder.frontier, builder.tried()
            )
            builder.extend(
                aggregate_and_evaluate(
                    blocks,
                    build_histograms,
                    find_splits,
                    (len(builder.sums), len(builder.frontier), self.binning.n_bins),
                )
            )
            subtree_roots.append(builder.set_aside(SUBTREE_ROWS))
        return builder, np.concatenate(subtree_roots)

    def _grow_subtrees(
        self, packed_rows: pa.Table, seeds: np.ndarray, depths: np.ndarray
    ) -> Tree:
        rows = np.frombuffer(b"".join(packed_rows["rows"].to_pylist()), self._record())
        active_rows = ActiveRows(
            rows["bins"].T.copy(),
            rows["stats"].T.astype(float, order="C"),
            rows["root"],
        )
        builder = self.sapling(self.settings, self.binning, seeds, depths)
        while len(builder.frontier):
            histogram = active_rows.tally(
                self.binning, builder.tree, builder.frontier, builder.tried()
            )
            builder.extend([best_splits(histogram, self.binning, builder.criterion)])
        split, left, value = builder.with_fraud_shares()
        return Tree(
            split.astype(np.min_scalar_type(self.binning.n_bins)),
            left.astype(np.int32),
            value,
        )

    def _weights(self, block: BinnedBlock, block_idx: int, root: int) -> np.ndarray:
        """Return a tree's bootstrap count for each row of a block. The counts are deterministic across passes."""
        return np.random.default_rng(
            [self.settings.seed, self.tree_nos[root], block_idx]
        ).poisson(block.weight)

    def _tallies(
        self,
        trees: Tree,
        frontier: np.ndarray,
        candidate_features: np.ndarray | None,
        block: BinnedBlock,
        block_idx: int,
    ) -> Iterator[Histogram]:
        """Yield a histogram per unfinished tree, routing rows only along branches that lead to the frontier."""
        is_active = trees.leads_to(frontier)
        n_bins = self.binning.n_bins
        for root in np.flatnonzero(is_active[: len(self.tree_nos)]):
            weight = self._weights(block, block_idx, root)
            rows_by_leaf = trees.deal(
                self.binning, block.bins, np.flatnonzero(weight > 0), root, is_active
            )
            nodes, node_rows = zip(*sorted(rows_by_leaf.items()))
            positions = np.searchsorted(frontier, nodes)
            row_indices = np.concatenate(node_rows)
            node_indices = np.repeat(np.arange(len(nodes)), list(map(len, node_rows)))
            weight = weight[row_indices]
            features = (
                np.arange(len(block.bins))[:, None]
                if candidate_features is None
                else candidate_features[:, positions].take(node_indices, 1)
            )
            bins = block.bins.take(features * len(block.label) + row_indices)
            keys, sums = tally(
                node_indices,
                bins,
                np.array([weight * block.label[row_indices], weight]),
                len(nodes),
                n_bins,
            )
            yield Histogram(positions[keys // n_bins] * n_bins + keys % n_bins, sums)

    def _parcels(
        self, tree_tops: TreeTops, block: BinnedBlock, _source: int, block_idx: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack the sampled rows for each bundle into one binary value, which shuffles far faster than separate rows."""
        for root in range(tree_tops.n_trees):
            weight = self._weights(block, block_idx, root)
            sampled_indices = np.flatnonzero(weight)
            sample = ActiveRows(
                block.bins.take(sampled_indices, 1),
                np.array([weight * block.label, weight]).take(sampled_indices, 1),
                root,
            )
            node = tree_tops.trees.descend(self.binning, sample.bins, sample.node)
            rows = np.empty(len(node), self._record())
            bundle_ids = tree_tops.bundle_of[node]
            rows["root"], rows["bins"], rows["stats"] = (
                tree_tops.root_of[node],
                sample.bins.T,
                sample.stats.T,
            )
            order = np.argsort(bundle_ids, kind="stable")[
                np.count_nonzero(bundle_ids < 0) :
            ]
            unique_ids, starts = np.unique(bundle_ids[order], return_index=True)
            offsets = (np.append(starts, len(order)) * rows.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows[order].tobytes())]
            yield pa.record_batch(
                {
                    "cell": unique_ids,
                    "rows": pa.Array.from_buffers(
                        pa.binary(), len(unique_ids), buffers
                    ),
                }
            )

    def _record(self) -> np.dtype:
        return np.dtype(
            [
                ("root", "i4"),
                ("bins", "i4", self.binning.n_features),
                ("stats", "f4", 2),
            ]
        )


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
