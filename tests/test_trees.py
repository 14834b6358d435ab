"""Test tree learners against naive reference implementations and check that their distributed code paths agree."""

from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from auditcast.models import blocks
from auditcast.models.experiment import Experiment
from auditcast.models.trees import (
    boosters,
    cells,
    forest,
    groves,
    histograms,
    symmetric,
)
from auditcast.models.trees.binning import Binning, sampled_cells, training_cells
from auditcast.models.trees.boosters import (
    AdaBoost,
    DepthwiseBoosting,
    LeafwiseBoosting,
)
from auditcast.models.trees.cells import (
    LocalBinnedDataset,
    BinnedBlock,
    DistributedBinnedDataset,
)
from auditcast.models.trees.forest import RandomForest
from auditcast.models.trees.growth import Tree
from auditcast.models.trees.symmetric import SymmetricBoosting
from auditcast.runtime import create_small_df
from auditcast.sources.tables import SCHEMAS
from tests.support import dense, held_out_scores, to_pandas

N_BINS = 16


@pytest.fixture(scope="module", params=["numeric_data", "indicator_data"])
def problem(request):
    return ReferenceTreeProblem(
        request.getfixturevalue(request.param).view(training_cells, N_BINS)
    )


class ReferenceTreeProblem:
    def __init__(self, table):
        self.binning = table.binning
        self.cells = table.cells.toArrow()
        block = BinnedBlock(self.cells)
        self.bins = block.bins
        self.label = block.label
        self.weight = block.weight
        split_bins = np.arange(self.binning.n_bins)[:, None]
        row_bins = self.bins[self.binning.feature_of]
        self.goes_right = np.where(
            self.binning.is_indicator[:, None],
            row_bins == split_bins,
            row_bins >= split_bins,
        )

    def probabilities(self, booster):
        return booster.boost(
            LocalBinnedDataset(self.binning, self.cells)
        ).probabilities(self.bins)

    def derivatives(self, margin):
        probability = 1 / (1 + np.exp(-margin))
        return self.weight * (probability - self.label), self.weight * probability * (
            1 - probability
        )

    def gains(self, mask, gradient, hessian, l2, min_hessian=0.0, min_rows=0):
        sides = (self.goes_right & mask, ~self.goes_right & mask)
        split_score = sum(
            (side @ gradient) ** 2 / (side @ hessian + l2 + 1e-100) for side in sides
        )
        valid = np.all(
            [
                (side @ hessian >= min_hessian) & (side @ self.weight >= min_rows)
                for side in sides
            ],
            axis=0,
        )
        return np.where(
            valid,
            split_score - gradient[mask].sum() ** 2 / (hessian[mask].sum() + l2),
            0,
        ).round(12)

    def leaves(self, gain_fn, max_depth, max_leaves=np.inf):
        """Grow a tree by repeatedly splitting the highest-gain leaf, and return a row mask for each leaf."""
        root_mask = np.ones(len(self.label), dtype=bool)
        leaves = [(root_mask, 0, gain_fn(root_mask))]
        while len(leaves) < max_leaves:
            best = int(
                np.argmax(
                    [gains.max() * (depth < max_depth) for _, depth, gains in leaves]
                )
            )
            mask, depth, gains = leaves[best]
            if depth == max_depth or gains.max() <= 0:
                break
            right = self.goes_right[gains.argmax()]
            leaves[best : best + 1] = [
                (mask & side, depth + 1, gain_fn(mask & side))
                for side in (right, ~right)
            ]
        return [mask for mask, _, _ in leaves]


@pytest.mark.parametrize(
    ("booster", "l2", "limits", "shape"),
    [
        (
            DepthwiseBoosting(n_rounds=3, max_depth=3, learning_rate=0.3),
            1.0,
            (1.0, 0),
            (3,),
        ),
        (
            LeafwiseBoosting(
                n_rounds=3, max_leaves=9, min_leaf_rows=40, learning_rate=0.3
            ),
            0.0,
            (1e-3, 40),
            (99, 9),
        ),
    ],
)
def test_newton_boosting_matches_reference(problem, booster, l2, limits, shape):
    margin = np.zeros(len(problem.label))
    for _ in range(3):
        gradient, hessian = problem.derivatives(margin)
        for mask in problem.leaves(
            lambda mask: problem.gains(mask, gradient, hessian, l2, *limits), *shape
        ):
            margin[mask] -= 0.3 * gradient[mask].sum() / (hessian[mask].sum() + l2)
    assert np.allclose(problem.probabilities(booster), 1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize("overlap", [False, True])
@pytest.mark.parametrize("entries_per_pass", [symmetric.MAX_ENTRIES_PER_PASS, 1])
def test_symmetric_boosting_matches_reference(
    problem, monkeypatch, entries_per_pass, overlap
):
    monkeypatch.setattr(symmetric, "MAX_ENTRIES_PER_PASS", entries_per_pass)
    margin = np.zeros(len(problem.label))
    margin_history = []
    for tree_no in range(5):
        leaves = [np.ones(len(margin), dtype=bool)]
        margin_history.append(margin.copy())
        for remaining_levels in (2, 1, 0):
            split_margin = margin_history[max(tree_no - remaining_levels * overlap, 0)]
            gains = sum(
                problem.gains(mask, *problem.derivatives(split_margin), 3.0)
                for mask in leaves
            )
            right = problem.goes_right[gains.argmax()]
            leaves = [mask & side for mask in leaves for side in (right, ~right)]
        for mask in leaves:
            leaf_value = 0.0
            for _ in range(10):
                gradient, hessian = problem.derivatives(margin + leaf_value)
                leaf_value -= (gradient[mask].sum() + 3 * leaf_value) / (
                    hessian[mask].sum() + 3
                )
            margin[mask] += 0.2 * leaf_value
    booster = SymmetricBoosting(
        n_rounds=5, depth=3, learning_rate=0.2, leaf_steps=10, overlap=overlap
    )
    assert np.allclose(problem.probabilities(booster), 1 / (1 + np.exp(-margin)))


def test_adaboost_matches_reference(problem):
    weight, log_odds = problem.weight.copy(), np.zeros((4, len(problem.label)))
    for tree_log_odds in log_odds:
        weight /= weight.sum()
        for mask in problem.leaves(
            lambda mask: problem.gains(
                mask, weight * problem.label, weight, 0.0, 1e-12
            ),
            2,
        ):
            fraud, ok = (
                max(
                    weight[mask & (problem.label == c)].sum() / weight[mask].sum(),
                    2.0**-52,
                )
                for c in (1, 0)
            )
            tree_log_odds[mask] = np.log(fraud / ok)
        weight *= np.exp((0.5 - problem.label) * tree_log_odds)
    expected = 1 / (1 + np.exp(-log_odds.mean(axis=0)))
    assert np.allclose(
        problem.probabilities(AdaBoost(n_rounds=4, max_depth=2)), expected
    )


def test_adaboost_stops_early_on_perfect_fit(problem):
    separable = problem.cells.set_column(
        1, "label", [problem.goes_right[5].astype(int)]
    )
    assert (
        len(AdaBoost().boost(LocalBinnedDataset(problem.binning, separable)).trees) == 1
    )


@pytest.mark.parametrize(
    "booster",
    [
        DepthwiseBoosting(n_rounds=3, max_depth=3, max_bins=N_BINS),
        LeafwiseBoosting(n_rounds=3, max_leaves=4, max_bins=N_BINS),
        SymmetricBoosting(n_rounds=3, depth=3, leaf_steps=2, max_bins=N_BINS),
        AdaBoost(n_rounds=3, max_depth=2, max_bins=N_BINS),
    ],
    ids=lambda booster: type(booster).__name__,
)
def test_distributed_boosting_matches_single_block_fit(
    indicator_data, monkeypatch, booster
):
    single_block_scores = held_out_scores(
        replace(booster, fit_rows=10**6).fit(indicator_data), indicator_data
    )
    monkeypatch.setattr(cells, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(histograms, "MAX_HISTOGRAM_ENTRIES", 1000)
    assert np.array_equal(
        held_out_scores(booster.fit(indicator_data), indicator_data),
        single_block_scores,
    )


def test_each_pass_aggregates_all_rows_across_tasks_by_default(
    numeric_data, monkeypatch
):
    original_total = DistributedBinnedDataset.total
    counts_per_pass = []

    def count_partition_rows(block):
        return np.bincount([TaskContext.get().partitionId()], [block.weight.sum()], 99)

    def total_spy(self, *args):
        counts_per_pass.append(original_total(self, count_partition_rows, 0))
        return original_total(self, *args)

    monkeypatch.setattr(DistributedBinnedDataset, "total", total_spy)
    SymmetricBoosting(n_rounds=4).fit(numeric_data)
    assert len(counts_per_pass) == 4 + 5
    assert all(
        counts.sum() == numeric_data.n_rows and counts.max() < counts.sum()
        for counts in counts_per_pass
    )


def test_fit_rows_subsamples_training_set_but_not_validation_set(numeric_data):
    assert (
        sum(
            cell.weight
            for cell in sampled_cells(numeric_data, N_BINS, 500).first().cells
        )
        == 500
    )
    candidates = [
        DepthwiseBoosting(n_rounds=n, max_bins=N_BINS, fit_rows=500) for n in (1, 2)
    ]
    scored = to_pandas(DepthwiseBoosting.held_out_scores([numeric_data], candidates))
    assert (
        scored.groupby("candidate_no").weight.sum().tolist()
        == [numeric_data.held_out.count()] * 2
    )


def test_bin_edges_are_exact_quantiles_of_training_set(numeric_data, many_partitions):
    sorted_features = np.sort(dense(numeric_data.train, 0)[0], axis=0)
    expected = map(
        np.unique, sorted_features[np.arange(1, 50) * len(sorted_features) // 50].T
    )
    assert all(map(np.array_equal, Binning.fit(numeric_data, 50).edges, expected))


def test_loss_history_ends_at_final_training_loss(numeric_data):
    model = SymmetricBoosting(n_rounds=20).fit(numeric_data)
    history = to_pandas(model.history(), "round_no")
    scored = to_pandas(model.score(numeric_data.train))
    assert (
        history.round_no.tolist() == list(range(20))
        and history.logloss.is_monotonic_decreasing
    )
    assert history.logloss.iloc[-1] == pytest.approx(
        -np.log(np.abs(1 - scored.label - scored.score)).mean()
    )


def test_forest_scores_are_unchanged_by_subtrees_tree_groups_and_shuffle_scoring(
    numeric_data, monkeypatch, capsys
):
    def get_scores(model):
        truncations = [
            groves.ForestTruncation(5),
            groves.ForestTruncation(1, 1),
            groves.ForestTruncation(4, 7),
        ]
        return np.stack(
            to_pandas(
                model.score_cuts(numeric_data.held_out, truncations), "row_id"
            ).score
        )

    estimator = RandomForest(n_trees=5)
    expected = get_scores(estimator.fit(numeric_data))
    monkeypatch.setattr(forest, "SUBTREE_ROWS", 700)
    monkeypatch.setattr(forest, "ROW_TREES_PER_GROVE", 3 * numeric_data.n_rows)
    model = estimator.fit(numeric_data)
    assert len(model.groves) == 2 and all(
        len(group.crowns.trees.left) > 10 for group in model.groves
    )
    assert np.allclose(get_scores(model), expected)
    assert np.allclose(held_out_scores(model, numeric_data), expected[:, 0])
    model.score(numeric_data.held_out).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan") == plan.count("MapInArrow") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )

    monkeypatch.setattr(groves, "GROVE_BYTES_PER_SCAN", 1)
    assert np.allclose(get_scores(model), expected)
    monkeypatch.setattr(groves, "BROADCAST_GROVE_BYTES", model.groves[1].n_bytes)
    monkeypatch.setattr(groves, "TREES_PER_SHUFFLE", 2)
    assert [group.is_small for group in model.groves] == [False, True]
    assert np.allclose(get_scores(model), expected)


def test_unpruned_trees_fit_training_set(numeric_data):
    scored = to_pandas(
        RandomForest(n_trees=30).fit(numeric_data).score(numeric_data.train)
    )
    assert ((scored.score > 0.5) == scored.label).mean() > 0.995


def test_split_search_skips_constant_features(spark):
    rows = [
        (n, 7.0, 7.0, 1.0, float(n % 10), "fraud" if n % 2 else "ok")
        for n in range(400)
    ]
    data = Experiment(
        create_small_df(spark, rows, SCHEMAS["coded_reports"])
    ).training_data()
    scored = to_pandas(RandomForest(n_trees=10).fit(data).score(data.held_out))
    assert (scored.score == scored.label).all()


def test_truncated_shared_forest_matches_independently_fitted_forests(numeric_data):
    second_batch = [
        RandomForest(7, 2, max_features="log2"),
        RandomForest(2, 5, 4, criterion="entropy"),
    ]
    for candidates in ([RandomForest(3, 9)], second_batch):
        shared_scores = to_pandas(
            RandomForest.held_out_scores([numeric_data], candidates)
        )
        for i, candidate in enumerate(candidates):
            expected = held_out_scores(candidate.fit(numeric_data), numeric_data)
            assert np.allclose(
                np.sort(shared_scores.score[shared_scores.candidate_no == i]),
                np.sort(expected),
            )


@pytest.mark.parametrize("entries_per_group", [histograms.MAX_HISTOGRAM_ENTRIES, 100])
def test_driver_collects_only_best_splits_with_many_blocks(
    numeric_data, monkeypatch, collected, entries_per_group
):
    monkeypatch.setattr(blocks, "FEW_BLOCKS", 1)
    monkeypatch.setattr(histograms, "MAX_HISTOGRAM_ENTRIES", entries_per_group)
    booster = DepthwiseBoosting(n_rounds=2, max_depth=3, max_bins=N_BINS)
    model = booster.fit(numeric_data)
    reference = ReferenceTreeProblem(model.table)
    assert np.array_equal(
        model.ensemble.probabilities(reference.bins), reference.probabilities(booster)
    )
    plans = [
        result if isinstance(result, list) else [result]
        for pass_results in collected
        for result in pass_results
    ]
    assert plans and all(len(splits.gain) < 16 for plan in plans for splits in plan)


def test_each_tree_is_applied_once_across_passes(spark, numeric_data):
    n_predicted = spark.sparkContext.accumulator(0)

    class CountingTree(Tree):
        def predict(self, binning, bins):
            n_predicted.add(bins.shape[1])
            return Tree.predict(self, binning, bins)

    table = numeric_data.view(training_cells, N_BINS)
    with closing(DistributedBinnedDataset(table, numeric_data.n_rows)) as dataset:
        for n_trees in range(4):
            for _ in range(6):
                assert (
                    dataset.total(lambda block: block.weight @ block.margin, 8)
                    == n_trees * numeric_data.n_rows
                )
            dataset.add(CountingTree(np.zeros(1, int), np.zeros(1, int), np.ones(1)))
    assert n_predicted.value == 3 * table.cells.count()


@pytest.mark.parametrize("finishing_cells", [cells.FINISHING_CELLS, 0])
def test_tree_finishes_in_one_pass_when_few_binned_rows_remain(
    numeric_data, monkeypatch, collected, finishing_cells
):
    def compute_subset_stats(block):
        weight = block.weight * (block.bins[0] % 4 == 0)
        return np.array([weight * block.label, weight])

    monkeypatch.setattr(blocks, "FEW_BLOCKS", 1)
    monkeypatch.setattr(cells, "FINISHING_CELLS", finishing_cells)
    table = numeric_data.view(training_cells, N_BINS)
    grow_args = (compute_subset_stats, histograms.Criterion(), 5)
    with closing(DistributedBinnedDataset(table, numeric_data.n_rows)) as dataset:
        actual = boosters._grow_tree(dataset, *grow_args)
    expected = boosters._grow_tree(
        LocalBinnedDataset(table.binning, table.cells.toArrow()), *grow_args
    )
    np.testing.assert_equal(
        [*actual.tree, actual.sums], [*expected.tree, expected.sums]
    )
    assert len(collected) == (1 if finishing_cells else 5)


def test_large_forest_is_scored_without_collecting_subtrees(numeric_data, monkeypatch):
    def get_scores(truncations):
        return np.stack(
            to_pandas(
                model.score_cuts(numeric_data.held_out, truncations), "row_id"
            ).score
        )

    monkeypatch.setattr(blocks, "FEW_BLOCKS", 1)
    monkeypatch.setattr(forest, "SUBTREE_ROWS", 700)
    monkeypatch.setattr(forest, "ROW_TREES_PER_GROVE", 2 * numeric_data.n_rows)
    model = RandomForest(n_trees=3).fit(numeric_data)
    truncations = [
        groves.ForestTruncation(3),
        groves.ForestTruncation(1),
        groves.ForestTruncation(1, 1),
        groves.ForestTruncation(3, 7),
    ]
    expected = get_scores(truncations)
    monkeypatch.setattr(groves, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(groves, "CRATE_BYTES", model.groves[0].n_bytes // 2)
    monkeypatch.delattr(groves.TreeGroup, "graft")
    assert np.allclose(get_scores(truncations), expected)
    monkeypatch.setattr(groves, "GROVE_BYTES_PER_SCAN", 1)
    assert np.allclose(get_scores(truncations[:2]), expected[:, :2])
    assert model.score(numeric_data.held_out.limit(0)).count() == 0


def test_hyperparameter_search_collects_each_tree_group_once(numeric_data, monkeypatch):
    data = replace(numeric_data)
    original_graft = groves.TreeGroup.graft
    group_sizes = []
    monkeypatch.setattr(
        groves.TreeGroup,
        "graft",
        lambda g: group_sizes.append(g.crowns.n_trees) or original_graft(g),
    )
    for n_trees in (3, 2, 4):
        assert (
            RandomForest.held_out_scores([data], [RandomForest(n_trees)]).count()
            == data.held_out.count()
        )
    assert group_sizes == [3, 1]


def test_pass_count_is_independent_of_tree_group_count(
    numeric_data, monkeypatch, collected
):
    monkeypatch.setattr(forest, "SUBTREE_ROWS", 1500)
    one_group_model = RandomForest(n_trees=3).fit(numeric_data)
    n_passes = len(collected)
    monkeypatch.setattr(forest, "ROW_TREES_PER_GROVE", numeric_data.n_rows)
    three_group_model = RandomForest(n_trees=3).fit(numeric_data)
    assert len(three_group_model.groves) == 3 and len(collected) == 2 * n_passes > 0
    assert np.allclose(
        held_out_scores(three_group_model, numeric_data),
        held_out_scores(one_group_model, numeric_data),
    )
