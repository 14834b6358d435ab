import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditcast.operators import joins, kdtree, neighbors, spatial
from auditcast.operators.kdtree import KdTree
from auditcast.plans.fraud import cleaning, similarity
from auditcast.runtime import create_small_df
from tests.support import (
    assert_matches_sql,
    load,
    standardise,
    to_pandas,
    get_usable_reports_pandas,
)

POINTS = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.integers(-3, 3),
        st.sampled_from([0.0, 0.1, 0.3, 2.0, -1e9, 1e200]),
    ),
    min_size=1,
    max_size=80,
)


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_COORDINATES", 150)
    monkeypatch.setattr(spatial, "SAMPLES_PER_CELL", 16)
    monkeypatch.setattr(joins, "VISITS_PER_LANE", 40)


def brute_force_neighbors(queries, candidates, k):
    """Return (query index, rank, candidate index) for each query's k nearest neighbors in its group.

    The first coordinate of each point is its group key.
    """
    matches = []
    for query_idx, query in enumerate(queries):
        with np.errstate(over="ignore"):
            distances = ((candidates[:, 1:] - query[1:]) ** 2).sum(axis=1)
        ranked = sorted(
            np.flatnonzero(candidates[:, 0] == query[0]),
            key=lambda i: (distances[i], i),
        )
        matches += [
            (query_idx, rank, candidate_idx)
            for rank, candidate_idx in enumerate(ranked[:k])
        ]
    return matches


@settings(deadline=None, max_examples=150, database=None)
@given(POINTS, POINTS, st.integers(1, 6), st.integers(1, 8))
def test_kdtree_matches_brute_force(queries, candidates, k, leaf_size):
    queries = np.array(queries)
    candidates = np.array(candidates)
    actual = KdTree(candidates, 1, k, leaf_size).nearest(queries)
    assert list(zip(*actual[:3])) == brute_force_neighbors(queries, candidates, k)


def test_kdtree_search_is_exact_when_max_pairs_is_exceeded(monkeypatch):
    monkeypatch.setattr(kdtree, "MAX_PAIRS", 50)
    points = np.random.default_rng(0).normal(size=(200, 12)) * (np.arange(12) > 0)
    assert list(
        zip(*KdTree(points, 1, 3).nearest(points[:30])[:3])
    ) == brute_force_neighbors(points[:30], points, 3)


@pytest.mark.parametrize("n_levels", [1, 2])
def test_knn_join_is_exact_across_cells_with_many_duplicates(
    spark, small_cells, monkeypatch, n_levels
):
    if n_levels == 2:
        monkeypatch.setattr(spatial, "SAMPLE_COORDINATES", 200)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(1)

    def generate_points(n):
        points = np.column_stack(
            [rng.geometric(0.6, n), np.round(rng.standard_cauchy((n, 2)) * 3)]
        )
        points[rng.random(n) < 1 / 3] = (1, 2, 2)
        return points

    def to_df(points, id_col):
        rows = [(i, int(row[0]), row[1:].tolist()) for i, row in enumerate(points)]
        return create_small_df(
            spark, rows, f"{id_col} bigint, kind int, point array<double>"
        ).repartition(3)

    queries = np.vstack([generate_points(400), (99, 0, 0)])
    candidates = generate_points(900)
    matches_df = neighbors.nearest_neighbors(
        to_df(queries, "row_id"), to_df(candidates, "neighbor_id"), 5, ["kind"]
    )
    actual = to_pandas(matches_df, "row_id", "neighbor_no")
    assert list(
        zip(actual.row_id, actual.neighbor_no - 1, actual.neighbor_id)
    ) == brute_force_neighbors(queries, candidates, 5)


@pytest.mark.parametrize(
    "job", [cleaning.clean_reports, cleaning.impute_within_product, similarity.knn_join]
)
def test_jobs_match_sql_with_spatial_partitioning(spark, awkward_dir, small_cells, job):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize("cell_coordinates", [neighbors.CELL_COORDINATES, 1500])
def test_approx_knn_join_has_high_recall(
    spark, medium_dir, monkeypatch, cell_coordinates
):
    monkeypatch.setattr(neighbors, "CELL_COORDINATES", cell_coordinates)
    monkeypatch.setattr(spatial, "SAMPLES_PER_CELL", 16)
    reports = (
        get_usable_reports_pandas(load(medium_dir, "coded_reports"))
        .dropna(subset="label")
        .reset_index(drop=True)
    )
    points = standardise(reports[["id", "prod", "quant", "val", "price"]])
    labels = reports.label.to_numpy()
    distances = np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T))
    distances[(labels[:, None] != labels) | np.eye(len(labels), dtype=bool)] = np.inf

    actual = to_pandas(
        similarity.approx_knn_join(spark, medium_dir), "row_id", "neighbor_no"
    )
    row_idx, neighbor_idx = (
        reports.row_id.searchsorted(actual[name]) for name in ("row_id", "neighbor_id")
    )
    assert actual.neighbor_no.tolist() == [1, 2, 3, 4, 5] * len(reports)
    assert np.allclose(actual.distance, distances[row_idx, neighbor_idx])
    is_true_neighbor = (
        distances[row_idx, neighbor_idx] <= np.sort(distances)[row_idx, 4]
    )
    assert (
        min(is_true_neighbor[labels[row_idx] == label].mean() for label in (0, 1))
        >= 0.9
    )


def test_kdtree_splits_each_level_in_one_call(monkeypatch):
    original_cut, calls = KdTree._cut, []
    monkeypatch.setattr(
        KdTree, "_cut", lambda *args: calls.append(1) or original_cut(*args)
    )
    points = np.random.default_rng(0).normal(size=(1024, 4)) * (np.arange(4) > 0)
    assert list(
        zip(*KdTree(points, 1, 3, 4).nearest(points[:20] * 3)[:3])
    ) == brute_force_neighbors(points[:20] * 3, points, 3)
    assert len(calls) == 9
