import pickle
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from auditcast.models import blocks, linear
from auditcast.models.experiment import Experiment
from auditcast.models.logistic import LogisticRegression
from auditcast.models.mllib import EstimatorAdapter
from auditcast.models.naive_bayes import NaiveBayes
from auditcast.models.svm import SupportVectorMachine
from auditcast.operators.features import FeatureOptions
from auditcast.plans.fraud.full_fits import logistic_coefficients
from auditcast.sources.tables import read_table
from tests.support import (
    dense,
    held_out_scores,
    load,
    pairwise_auc,
    run_cases_concurrently,
    standardise,
    to_pandas,
    get_usable_reports_pandas,
)


def logistic_optimum(features, labels, c=1.0, fit_intercept=True):
    """Return the logistic regression intercept and weights, fitted by Newton's method on a dense matrix."""
    design_matrix = np.column_stack(
        [np.full(len(labels), float(fit_intercept)), features]
    )
    penalty = np.diag([float(not fit_intercept)] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = c * design_matrix.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve(
            c * (design_matrix.T * (p * (1 - p))) @ design_matrix + penalty, gradient
        )
    return weights


def exact_margins(train_kernel, signs, c, test_kernel):
    """Solve the soft-margin SVM dual by SMO with maximal violating pair selection and return the test margins."""
    alpha = np.zeros(len(signs))
    lower = np.minimum(c * signs, 0)
    upper = np.maximum(c * signs, 0)
    while True:
        gradient = signs - train_kernel @ alpha
        i = np.where(alpha < upper, gradient, -np.inf).argmax()
        j = np.where(alpha > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return test_kernel @ alpha + (gradient[i] + gradient[j]) / 2
        curvature = max(
            train_kernel[i, i] + train_kernel[j, j] - 2 * train_kernel[i, j], 1e-12
        )
        step = min(
            upper[i] - alpha[i],
            alpha[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        alpha[[i, j]] += step, -step


@pytest.fixture(scope="module")
def few_rows(spark, awkward_dir):
    """Return data with fewer training rows than landmarks, so the kernel isn't approximated."""
    reports_df = read_table(spark, awkward_dir, "coded_reports").where("row_id > 1000")
    return Experiment(reports_df).training_data(FeatureOptions(one_hot=True))


@pytest.fixture(scope="module")
def margins_by_setting(few_rows):
    """Compute held-out margins per (kernel, c). Smoothing widens a nearly hard margin, so large c uses less of it."""

    def compute_margins(setting):
        kernel, c = setting
        svm = SupportVectorMachine(
            c, kernel=kernel, **({"smoothing": 0.02, "tol": 1e-6} if c > 100 else {})
        )
        return held_out_scores(svm.fit(few_rows), few_rows)

    return run_cases_concurrently(
        compute_margins, list(product(["linear", "rbf"], [1.0, 10.0, 1000.0]))
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_logistic_coefficients_match_newton_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reports = get_usable_reports_pandas(load(data_dir, "coded_reports")).dropna(
        subset="label"
    )
    features = np.hstack(
        [
            np.trunc(reports[["id", "prod"]]),
            standardise(reports[["quant", "val", "price"]]),
        ]
    )
    terms = ["intercept", "id", "prod", "quant", "val", "price"]
    expected = dict(zip(terms, logistic_optimum(features, reports.label.to_numpy())))
    assert dict(logistic_coefficients(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("settings", [{"c": 1.0}, {"c": 4.0, "fit_intercept": False}])
def test_single_fit_and_search_trial_converge_to_logistic_optimum(few_rows, settings):
    weights = logistic_optimum(*dense(few_rows.train, few_rows.n_slots), **settings)
    expected = 1 / (
        1
        + np.exp(
            -weights[0] - dense(few_rows.held_out, few_rows.n_slots)[0] @ weights[1:]
        )
    )
    classifier = LogisticRegression(tol=1e-10, **settings)
    assert np.allclose(
        held_out_scores(classifier.fit(few_rows), few_rows), expected, atol=1e-4
    )
    trial_scores = to_pandas(
        LogisticRegression.held_out_scores([few_rows], [classifier])
    ).score
    assert np.allclose(np.sort(trial_scores), np.sort(expected), atol=1e-4)


@pytest.mark.parametrize("settings", [{"max_iter": 3}, {"tol": 0.1}])
def test_trial_and_refit_use_same_stopping_criteria(few_rows, settings):
    classifier = LogisticRegression(**settings)
    scored = to_pandas(
        LogisticRegression.held_out_scores(
            [few_rows], [classifier, LogisticRegression(max_iter=1)]
        )
    )
    refit_scores = held_out_scores(classifier.fit(few_rows), few_rows)
    assert np.allclose(
        np.sort(scored.score[scored.candidate_no == 0]),
        np.sort(refit_scores),
        atol=1e-6,
    )


@pytest.mark.parametrize("c", [1.0, 10.0, 1000.0])
@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_margins_are_close_to_exact_svm(few_rows, margins_by_setting, kernel, c):
    def compute_kernel(a, b):
        return (
            a @ b.T
            if kernel == "linear"
            else np.exp(-0.1 * ((a[:, None] - b) ** 2).sum(axis=2))
        )

    (train, labels), (held_out, _) = (
        dense(df, few_rows.n_slots) for df in (few_rows.train, few_rows.held_out)
    )
    expected = exact_margins(
        compute_kernel(train, train),
        2.0 * labels - 1,
        c,
        compute_kernel(held_out, train),
    )
    actual = margins_by_setting[kernel, c].result()
    assert np.abs(actual - expected).mean() < 0.05 * max(np.abs(expected).mean(), 1)
    assert np.corrcoef(actual, expected)[0, 1] > 0.99


@pytest.mark.parametrize("name", ["numeric_data", "few_rows"])
def test_naive_bayes_matches_dense_reference(request, name):
    data = request.getfixturevalue(name)
    (train, labels), (held_out, _) = (
        dense(df, data.n_slots) for df in (data.train, data.held_out)
    )

    def log_posterior(rows):
        variance = rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
        return (
            np.log(len(rows))
            - (np.log(variance) + (held_out - rows.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )

    log_odds = log_posterior(train[labels == 1]) - log_posterior(train[labels == 0])
    assert np.allclose(
        held_out_scores(NaiveBayes().fit(data), data), 0.5 + 0.5 * np.tanh(log_odds / 2)
    )


def test_estimator_adapter_supports_mllib_classifier(numeric_data):
    model = EstimatorAdapter(GBTClassifier(maxIter=2, maxDepth=3, seed=0)).fit(
        numeric_data
    )
    scored = to_pandas(model.score(numeric_data.held_out))
    assert pairwise_auc(scored.label, scored.score) > 0.75


def test_high_dimensional_fit_matches_driver_fit_without_collecting_gradients(
    indicator_data, monkeypatch, collected
):
    objectives = [
        linear.Objective(1.0, None, True, 1e-6, 5),
        linear.Objective(4.0, None, False, 1e-6, 2),
    ]
    (expected,) = linear.fit_objectives(
        [indicator_data], objectives, linear.logistic_loss
    )[0].groups
    collected.clear()
    monkeypatch.setattr(linear, "MAX_DRIVER_WEIGHTS", indicator_data.n_slots)
    (actual,) = linear.fit_objectives(
        [indicator_data], objectives, linear.logistic_loss
    )[0].groups
    assert actual.weights == pytest.approx(expected.weights, abs=1e-9)
    assert actual.intercepts == pytest.approx(expected.intercepts, abs=1e-9)
    assert (
        max(len(pickle.dumps(pass_result)) for pass_result in collected[:-1])
        < expected.weights.nbytes / 2
    )


def test_kernel_distances_look_up_only_slots_shared_with_landmarks(monkeypatch):
    accessed_indices = []
    original_scatter = linear.scatter

    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            accessed_indices.extend(indices)
            return np.asarray(self)[indices]

    monkeypatch.setattr(
        linear, "scatter", lambda *args: original_scatter(*args).view(SpyArray)
    )
    examples = linear.Examples(
        np.arange(4.0)[:, None], np.arange(4)[:, None], np.ones((4, 1)), np.zeros(4)
    )
    assert linear._make_distance_fn(examples[:1])(examples).ravel().tolist() == [
        0,
        3,
        6,
        11,
    ]
    assert accessed_indices == [0]


def test_high_dimensional_trials_share_passes_without_collecting_weights(
    indicator_data, monkeypatch, collected
):
    def score_trials(data, trials):
        scored = to_pandas(
            LogisticRegression.held_out_scores([data], trials),
            "candidate_no",
            "label",
            "score",
        )
        return scored[
            ["split_no", "candidate_no", "label", "score", "weight"]
        ].to_numpy()

    first_trials = [
        LogisticRegression(max_iter=1),
        LogisticRegression(max_iter=2),
        LogisticRegression(c=4.0, max_iter=3),
    ]
    later_trials = [
        LogisticRegression(max_iter=4),
        LogisticRegression(4.0, 1e-6, 1, False),
    ]
    data = replace(indicator_data)
    expected = [
        score_trials(indicator_data, trials) for trials in (first_trials, later_trials)
    ]
    monkeypatch.setattr(linear, "MAX_DRIVER_WEIGHTS", 0)
    monkeypatch.delattr(linear.SlicedGradients, "weights")
    assert np.allclose(score_trials(data, first_trials), expected[0]) and np.allclose(
        score_trials(data, later_trials), expected[1]
    )
    collected.clear()
    assert (
        len(score_trials(data, [LogisticRegression(max_iter=3)]))
        == data.held_out.count()
        and not collected
    )


def test_sliced_derivatives_do_not_sort_slots(monkeypatch):
    rng = np.random.default_rng(0)
    slots = np.arange(80).reshape(20, 4) % 7
    labels = np.arange(20) % 2
    weights = rng.normal(size=(7, 2))
    shard = linear.Examples(
        rng.normal(size=(20, 3)), slots, rng.random((20, 4)), labels
    )
    models = linear.LinearModels(
        shard,
        [linear.DecisionFunctions(None, [0, 1], rng.normal(size=(3, 2)), np.ones(2))],
    )
    (expected,) = linear._with_slot_weights(models, weights).derivatives(
        linear.logistic_loss, shard
    )
    with monkeypatch.context() as patch:
        patch.delattr(np, "unique")
        actual = linear._sliced_derivatives(
            models, linear.logistic_loss, shard, weights
        )
    assert np.allclose(np.vstack(actual), expected.values)


def test_shard_gradients_sum_to_dense_gradient_without_sorting(monkeypatch):
    rng = np.random.default_rng(0)
    loss_fn = partial(linear.hinge_loss, 0.1)
    slots = 2 * rng.integers(20, size=(9000, 4))
    labels = np.arange(9000) % 2
    weights = rng.normal(size=(43, 4))
    examples = linear.Examples(
        rng.normal(size=(9000, 3)), slots, rng.random((9000, 4)), labels
    )
    models = linear.LinearModels(
        examples[:5],
        [linear.DecisionFunctions(None, [0, 1, 2, 3], weights, np.ones(4))],
    )
    with monkeypatch.context() as patch:
        patch.delattr(np, "unique")
        (actual,) = blocks._add(
            enumerate(
                models.derivatives(loss_fn, shard) for shard in examples.chunks(4499)
            )
        )

    features = np.hstack([examples.numbers, linear.scatter(examples.shares, slots, 40)])
    signs = 2 * labels[:, None] - 1
    losses, derivatives = loss_fn(signs * (features @ weights + 1))
    expected = np.vstack(
        [
            losses.sum(axis=0),
            (signs * derivatives).sum(axis=0),
            features.T @ (signs * derivatives),
        ]
    )
    assert actual.rows.tolist() == [*range(5), *range(5, 45, 2)]
    assert np.allclose(actual.dense(45), expected)


def test_collected_gradient_size_is_bounded_across_splits(
    numeric_data, indicator_data, monkeypatch
):
    splits = [indicator_data, numeric_data, replace(indicator_data)]
    objectives = [linear.Objective(1.0, None, True, 1e-6, 2)]
    expected_fits = linear.fit_objectives(splits, objectives, linear.logistic_loss)
    original_fit = linear._fit_on_driver
    driver_splits = []
    monkeypatch.setattr(linear, "MAX_COLLECTED_WEIGHTS", indicator_data.n_slots)
    monkeypatch.setattr(
        linear,
        "_fit_on_driver",
        lambda batch, *args: driver_splits.extend(batch) or original_fit(batch, *args),
    )
    for actual, expected in zip(
        linear.fit_objectives(splits, objectives, linear.logistic_loss),
        expected_fits,
        strict=True,
    ):
        assert actual.groups[0].weights == pytest.approx(
            expected.groups[0].weights, abs=1e-9
        )
    assert [data.n_slots for data in driver_splits] == [indicator_data.n_slots, 0]
