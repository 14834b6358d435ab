"""Tests with hand-computed expected results, for jobs otherwise only validated against SQL."""

import math

import pytest

from auditcast.plans.forecast import logged_runs, reshaping
from auditcast.plans.fraud import monitoring, similarity
from tests.support import write_tables


def reports(*labels):
    return [
        (row_id, f"v{row_id}", "p", 1.0, 1.0, insp)
        for row_id, insp in enumerate(labels)
    ]


def test_review_queue_uses_lowest_cost_model(spark, tmp_path):
    """``wary`` flags two reports, costing 2,000. ``lax`` flags none and misses a fraud, costing 20,000."""
    validation_rows = [
        (0, "wary", "valid", 0.9),
        (1, "wary", "valid", 0.8),
        (0, "lax", "valid", 0.4),
        (1, "lax", "valid", 0.1),
    ]
    scoring_rows = [
        (2, "wary", "score", 0.2),
        (3, "wary", "score", 0.7),
        (4, "wary", "score", 0.7),
        (2, "lax", "score", 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        reports=reports("fraud", "ok", *["unkn"] * 3),
        model_scores=validation_rows + scoring_rows * 2,
        candidate_models=[],
    )
    queue_df = monitoring.review_queue(spark, data_dir).select(
        "place", "row_id", "model_name"
    )
    assert sorted(queue_df.collect()) == [
        (1, 3, "wary"),
        (2, 4, "wary"),
        (3, 2, "wary"),
    ]


def test_logloss_curve_averages_over_rows_scored_in_each_round(spark, tmp_path):
    staged_scores = [(0, "m", "train", [0.5, 0.8, 0.9])] * 2 + [
        (1, "m", "train", [0.5, 0.4]),
        (2, "m", "train", [0.1]),
    ]
    data_dir = write_tables(
        tmp_path, reports=reports("fraud", "ok", "unkn"), staged_scores=staged_scores
    )
    curve = sorted(
        monitoring.logloss_curve(spark, data_dir)
        .select("round_no", "n_rows", "logloss")
        .collect()
    )
    assert [row.n_rows for row in curve] == [2, 2, 1]
    assert [row.logloss for row in curve] == pytest.approx(
        [math.log(2), -math.log(0.8 * 0.6) / 2, -math.log(0.9)]
    )


def test_chrono_split_assigns_five_train_and_two_validation_points(spark, tmp_path):
    points = [(1, "A", yr, 1.0) for yr in (9, 1, 2, 3, 5, 5, 7, 8)] + [
        (1, "A", 4, None),
        (1, "A", 6, math.nan),
    ]
    split_df = reshaping.chrono_split(
        spark, write_tables(tmp_path, series_points=points)
    )
    assert sorted(
        split_df.select("point_no", "yr", "cohort", "in_context").collect()
    ) == [
        (1, 1, "train", False),
        (2, 2, "train", True),
        (3, 3, "train", True),
        (4, 5, "train", True),
        (5, 7, "train", True),
        (6, 8, "valid", True),
        (7, 9, "valid", True),
    ]


def test_early_stopping_respects_patience_and_keeps_first_best_round(spark, tmp_path):
    """The AUCs are 0.5, 1, 0, 1 and 1; tying the best AUC does not count as an improvement."""
    staged_scores = [
        (0, "m", "valid", [0.5, 0.6, 0.4, 0.7, 0.9]),
        (1, "m", "valid", [0.5] * 5),
    ]
    data_dir = write_tables(
        tmp_path, reports=reports("fraud", "ok"), staged_scores=staged_scores
    )
    assert monitoring.early_stopping_round(spark, data_dir, patience=2).collect() == [
        ("m", 1, 1.0, 3, True)
    ]


def test_knn_vote_uses_three_nearest_neighbors(spark, tmp_path):
    """Values and prices are both 1, 3, 5 and 7 (variance 5), so a difference of 1 is a standardized distance of sqrt(0.4)."""
    labels_by_value = {1: "fraud", 3: "fraud", 5: "ok", 7: "ok", 4: "unkn", 8: "unkn"}
    data_dir = write_tables(
        tmp_path,
        coded_reports=[
            (n, 0.0, 0.0, 1.0, float(n), insp) for n, insp in labels_by_value.items()
        ],
    )
    votes = sorted(similarity.knn_vote(spark, data_dir).collect())
    assert [row[:3] for row in votes] == [(4, 2, 1), (8, 1, 0)]
    assert [row.radius for row in votes] == pytest.approx(
        [3 * math.sqrt(0.4), 5 * math.sqrt(0.4)]
    )


def test_logged_champion_is_selected_by_latest_evaluation_run(spark, tmp_path):
    """Actuals are 10 and 20. The absolute error per point is 0 in the first run of ``a``, 2 in its latest, and 1 for ``b``."""
    runs = [
        (1, "a", "evaluate", 0, [10.0, 20.0]),
        (2, "a", "evaluate", 0, [12.0, 22.0]),
        (3, "b", "evaluate", 0, [9.0, 21.0]),
        (4, "a", "predict", 2, [1.0, 2.0]),
        (5, "b", "predict", 2, [30.0, 40.0, 50.0]),
    ]
    data_dir = write_tables(
        tmp_path,
        series_points=[(7, "A", 1, 10.0), (7, "A", 2, 20.0)],
        forecast_runs=[(*run[:2], 7, "A", *run[2:]) for run in runs],
    )
    forecast_rows = sorted(
        logged_runs.logged_champion_forecast(spark, data_dir).collect()
    )
    assert forecast_rows == [
        (7, "A", 1, 3, "b", 1.0, 30.0),
        (7, "A", 2, 4, "b", 1.0, 40.0),
    ]
