"""Boosting methods whose trees choose a separate split for each node.

Two minimise the log loss with second-order steps, growing trees depth-wise (Chen and Guestrin, 2016) or
leaf-wise (Ke et al., 2017). The third is real-valued AdaBoost (Zhu et al., 2009).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np

from auditcast.models.scoring import require_broadcastable
from auditcast.models.trees.binning import Binning
from auditcast.models.trees.boosting import Booster, Ensemble
from auditcast.models.trees.cells import (
    BinnedBlock,
    BinnedDataset,
    Statistics,
    snap_to_grid,
)
from auditcast.models.trees.growth import BoostedTreeBuilder, Tree
from auditcast.models.trees.histograms import Criterion


@dataclass(frozen=True)
class DepthwiseBoosting(Booster):
    """Gradient boosting that grows trees level by level. A leaf needs a Hessian sum of at least ``min_leaf_weight``."""

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 1e-12
    min_leaf_weight: float = 1.0
    max_bins: int = 256
    fit_rows: int | None = None

    def boost(self, dataset: BinnedDataset) -> Ensemble:
        criterion = Criterion(
            l2=self.l2, min_weight=self.min_leaf_weight, min_gain=self.min_gain
        )
        return _newton_boost(
            dataset, criterion, self.n_rounds, self.learning_rate, self.max_depth
        )


@dataclass(frozen=True)
class LeafwiseBoosting(Booster):
    """Gradient boosting that always splits the leaf with the highest gain, up to ``max_leaves`` per tree."""

    n_rounds: int = 100
    max_leaves: int = 31
    min_leaf_rows: int = 20
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_bins: int = 256
    fit_rows: int | None = None

    def boost(self, dataset: BinnedDataset) -> Ensemble:
        criterion = Criterion(min_weight=1e-3, min_rows=self.min_leaf_rows)
        depth = self.max_depth or self.max_leaves
        return _newton_boost(
            dataset,
            criterion,
            self.n_rounds,
            self.learning_rate,
            depth,
            self.max_leaves,
        )


@dataclass(frozen=True)
class AdaBoost(Booster):
    """SAMME.R on Gini trees. Stops early only when a single tree classifies every training row correctly."""

    n_rounds: int = 200
    max_depth: int = 10
    learning_rate: float = 1.0
    max_bins: int = 256
    fit_rows: int | None = None

    def boost(self, dataset: BinnedDataset) -> Ensemble:
        trees, log_total = [], math.log(dataset.n_rows)
        for _ in range(self.n_rounds):
            builder = _grow_tree(
                dataset,
                partial(_gini_statistics, log_total),
                Criterion(),
                self.max_depth,
            )
            leaf_totals_fn = partial(
                _leaf_class_totals,
                dataset.binning,
                builder.tree,
                log_total,
                dataset.n_rows,
            )
            coarse, fine, row_counts = dataset.total(
                leaf_totals_fn, 3 * builder.sums.nbytes
            )
            neg_weights, pos_weights = weights = coarse + fine
            class_probs = np.maximum(
                weights / np.maximum(neg_weights + pos_weights, 1e-300),
                np.finfo(float).eps,
            )
            leaf_values = (
                self.learning_rate * np.log(class_probs[1] / class_probs[0]) / 2
            )
            trees.append(builder.finish(leaf_values))
            if not np.where(leaf_values > 0, row_counts[0], row_counts[1]).any():
                break
            dataset.add(trees[-1])
            # The new total weight can be derived from the leaves, so normalising needs no extra pass.
            log_total += math.log(
                pos_weights @ np.exp(-leaf_values) + neg_weights @ np.exp(leaf_values)
            )
        return Ensemble(
            dataset.binning, trees, scale=2 / (self.learning_rate * len(trees))
        )


def _newton_boost(
    dataset: BinnedDataset,
    criterion: Criterion,
    n_rounds: int,
    learning_rate: float,
    max_depth: int,
    max_leaves: int | None = None,
) -> Ensemble:
    trees = []
    stats_fn = partial(_newton_statistics, dataset.n_rows, criterion.min_rows > 0)
    for _ in range(n_rounds):
        builder = _grow_tree(dataset, stats_fn, criterion, max_depth, max_leaves)
        gradient, hessian = builder.sums[:2]
        trees.append(
            builder.finish(
                -learning_rate
                * gradient
                / np.maximum(hessian + criterion.l2, criterion.min_weight)
            )
        )
        dataset.add(trees[-1])
    return Ensemble(dataset.binning, trees)


def _grow_tree(
    dataset: BinnedDataset,
    stats_fn: Statistics,
    criterion: Criterion,
    max_depth: int,
    max_leaves: int | None = None,
) -> BoostedTreeBuilder:
    builder = BoostedTreeBuilder(criterion, max_depth, max_leaves)
    while len(builder.frontier):
        require_broadcastable(
            sum(array.nbytes for array in builder.tree) + builder.sums.nbytes
        )
        dataset.deepen(builder, stats_fn)
    return builder


def _newton_statistics(n_rows: int, with_rows: bool, block: BinnedBlock) -> np.ndarray:
    """Return the gradient and Hessian of each cell's log loss, and optionally its row count."""
    probability = 1 / (1 + np.exp(np.minimum(-block.margin, 700)))
    statistics = [
        probability - block.label,
        probability * (1 - probability),
        np.ones_like(probability),
    ]
    return snap_to_grid(block.weight * statistics[: 3 if with_rows else 2], n_rows)


def _exponential_weights(log_total: float, block: BinnedBlock) -> np.ndarray:
    """Return each cell's AdaBoost weight, normalised to sum to 1 across all blocks."""
    return block.weight * np.exp((1 - 2 * block.label) * block.margin - log_total)


def _gini_statistics(log_total: float, block: BinnedBlock) -> np.ndarray:
    weight = snap_to_grid(_exponential_weights(log_total, block), 1)
    return np.array([weight * block.label, weight])


def _leaf_class_totals(
    binning: Binning, tree: Tree, log_total: float, n_rows: int, block: BinnedBlock
) -> np.ndarray:
    """Sum weights and row counts by class and leaf.

    Weights span many orders of magnitude, so they are split into coarse and fine parts that each sum exactly.
    """
    weight = _exponential_weights(log_total, block)
    n_nodes = len(tree.left)
    coarse = snap_to_grid(weight.copy(), 1)
    fine = snap_to_grid((weight - coarse) * 2.0**47, n_rows) / 2.0**47
    keys = block.label.astype(np.intp) * n_nodes + tree.descend(binning, block.bins)
    return np.array(
        [
            np.bincount(keys, values, 2 * n_nodes).reshape(2, -1)
            for values in (coarse, fine, block.weight)
        ]
    )
