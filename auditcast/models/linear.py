"""Batch training of regularised linear models, optionally in the feature space of an RBF kernel.

Each model is optimised with L-BFGS, and one Spark job per step aggregates the losses and gradients of all models
across the shards. A hyperparameter search therefore scans the data no more often than a single fit, whereas MLlib
would run each fit separately.

An exact kernel method is quadratic in the row count, so the RBF kernel is approximated from a configurable
number of landmark rows (Nystroem method; Williams and Seeger, 2001), which makes the problem linear.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import accumulate, chain
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditcast.functions.draws import random_bits
from auditcast.models import lbfgs
from auditcast.models.base import (
    HELD_OUT_SCORES_SCHEMA,
    NUMERICAL_FAILURES,
    TrainingData,
    explode_candidate_scores,
    stored_held_out,
)
from auditcast.models.blocks import Blocks, Examples, SparseRows
from auditcast.models.descent import stable_sigmoid, scatter
from auditcast.models.scoring import apply_model
from auditcast.models.sliced import GradientCombination, SlicedGradients, SlotWeights
from auditcast.runtime import run_concurrently, create_empty_df

Vector = TypeVar("Vector", np.ndarray, GradientCombination)

CHUNK_ROWS = 512
MARGINS_PER_CHUNK = 1 << 13
MAX_WEIGHTS_PER_JOB = 1 << 22
# If a split's fits have more indicator weights than this, their vectors stay on the executors.
MAX_DRIVER_WEIGHTS = 1 << 17
# Limit on indicator weights collected per pass across all splits. Splits beyond it also stay on the executors.
MAX_COLLECTED_WEIGHTS = 1 << 18

logger = logging.getLogger(__name__)

# Maps signed margins (positive means correctly classified) to element-wise losses and derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def hinge_loss(smoothing: float, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the SVM hinge loss and its derivative, with the hinge smoothed over a width of ``smoothing``.

    L-BFGS stalls at non-differentiable points, so it gets closer to the exact hinge optimum with smoothing than without.
    """
    neg_slope = np.clip((1 - margins) / smoothing + 0.5, 0, 1)
    return neg_slope * (1 - margins + smoothing * (1 - neg_slope) / 2), -neg_slope


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative."""
    return np.logaddexp(0, -margins), -stable_sigmoid(-margins)


class Objective(NamedTuple):
    """Training objective: ``c`` times the total loss plus half the squared L2 norm of the weights.

    ``gamma`` is the RBF kernel coefficient, or ``None`` for no kernel, in which case the landmarks are only used
    for preconditioning.
    """

    c: float
    gamma: float | None
    fit_intercept: bool
    tolerance: float
    max_iterations: int | None = None
    n_landmarks: int = 256


@dataclass(frozen=True)
class DecisionFunctions:
    """Decision functions that share a kernel: a column of ``weights`` and an intercept for each candidate.

    ``weights`` has one row per landmark, or one per feature if there is no kernel.
    """

    gamma: float | None
    candidate_nos: list[int]
    weights: np.ndarray
    intercepts: np.ndarray


@dataclass(frozen=True)
class LinearModels:
    """Decision functions of several candidates trained on the same split and sharing its landmarks."""

    landmarks: Examples
    groups: list[DecisionFunctions]

    @property
    def candidate_nos(self) -> list[int]:
        """The candidate number for each column of the margin matrix."""
        return [
            candidate_no
            for group in self.groups
            for candidate_no in group.candidate_nos
        ]

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the margins as a matrix of shape ``(n_rows, n_candidates)``."""
        chunks = self._evaluate(Examples.from_arrow(batch))
        return np.block(
            [
                [np.empty((len(chunk), 0)), *(margins for _, margins in results)]
                for chunk, results in chunks
            ]
        )

    def derivatives(self, loss: Loss, shard: Examples) -> list[SparseRows]:
        """Return, per group, rows holding the total loss, the intercept gradient and each weight's gradient.

        Indicators that do not occur in the shard are omitted.
        """
        rbf_models = replace(
            self, groups=[group for group in self.groups if group.gamma is not None]
        )
        totals = [
            np.zeros((2 + len(group.weights), len(group.intercepts)))
            for group in rbf_models.groups
        ]
        for chunk, results in rbf_models._evaluate(shard) if totals else ():
            for total, (dense, margins) in zip(totals, results):
                _accumulate_chunks(
                    total, dense, *_losses_and_derivatives(loss, chunk, margins)
                )
        rbf_totals = (SparseRows(np.arange(len(total)), total) for total in totals)
        return [
            _linear_derivatives(g, loss, shard) if g.gamma is None else next(rbf_totals)
            for g in self.groups
        ]

    def _evaluate(
        self, examples: Examples
    ) -> Iterator[tuple[Examples, Iterator[tuple[np.ndarray, np.ndarray]]]]:
        """Yield each chunk of examples with the dense inputs and margins of every group.

        Groups are evaluated lazily so that each kernel matrix is still in the CPU cache when it is used.
        """
        has_kernel = any(group.gamma is not None for group in self.groups)
        distance_fn = (
            _make_distance_fn(self.landmarks) if has_kernel else lambda _: None
        )
        for chunk in examples.chunks(CHUNK_ROWS):
            yield chunk, map(
                partial(_inputs_and_margins, chunk, distance_fn(chunk)), self.groups
            )


def _inputs_and_margins(
    rows: Examples, distances: np.ndarray | None, group: DecisionFunctions
) -> tuple[np.ndarray, ...]:
    if group.gamma is None:
        dense = rows.numbers.astype(float)
        slot_weights = group.weights[rows.numbers.shape[1] :].take(rows.slots, axis=0)
        offsets = group.intercepts + np.einsum("rs,rsc->rc", rows.shares, slot_weights)
    else:
        dense = _shifted_kernel(distances, group.gamma)
        offsets = group.intercepts
    return dense, dense @ group.weights[: dense.shape[1]] + offsets


def _losses_and_derivatives(
    loss: Loss, rows: Examples, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise losses and their derivatives with respect to the margins."""
    sign = 2 * rows.labels[:, None] - 1
    losses, slopes = loss(sign * margins)
    return losses, sign * slopes


def _accumulate_chunks(
    total: np.ndarray, dense: np.ndarray, losses: np.ndarray, margin_grads: np.ndarray
) -> None:
    """Add losses and gradients to ``total``, ``CHUNK_ROWS`` rows at a time so rounding is independent of batch size."""
    for start in range(0, len(dense), CHUNK_ROWS):
        rows = slice(start, start + CHUNK_ROWS)
        total[0] += losses[rows].sum(axis=0)
        total[1] += margin_grads[rows].sum(axis=0)
        total[2:] += dense[rows].T @ margin_grads[rows]


def _linear_derivatives(
    group: DecisionFunctions, loss: Loss, shard: Examples
) -> SparseRows:
    """Compute :meth:`LinearModels.derivatives` without a kernel, using larger batches and no slot sorting."""
    total = np.zeros((2 + len(group.weights), len(group.intercepts)), order="F")
    first_slot = 2 + shard.numbers.shape[1]
    is_active = np.arange(len(total)) < first_slot
    for batch in shard.chunks(
        CHUNK_ROWS * max(MARGINS_PER_CHUNK // CHUNK_ROWS // total.shape[1], 1)
    ):
        dense, margins = _inputs_and_margins(batch, None, group)
        losses, margin_grads = _losses_and_derivatives(loss, batch, margins)
        _accumulate_chunks(total[:first_slot], dense, losses, margin_grads)
        rows = first_slot + batch.slots.ravel().astype(np.intp)
        slot_values = batch.shares.ravel().astype(float)
        is_active[rows] = True
        for column, candidate_grads in zip(total.T, margin_grads.T):
            np.add.at(
                column, rows, slot_values * candidate_grads.repeat(batch.slots.shape[1])
            )
    active_rows = np.flatnonzero(is_active)
    return SparseRows(active_rows, total.take(active_rows, axis=0))


def fit_objectives(
    splits: Sequence[TrainingData], objectives: Sequence[Objective], loss: Loss
) -> list[LinearModels]:
    """Minimise every objective on every split. Fits that fail numerically are logged and skipped.

    The objectives share their landmarks, so they must have the same ``n_landmarks``.
    """
    (n_landmarks,) = {objective.n_landmarks for objective in objectives}
    landmarks = run_concurrently(
        splits[0].train.sparkSession,
        lambda data: data.view(_sample_landmarks, n_landmarks),
        splits,
    )
    narrow_nos = _select_narrow_splits(splits, objectives)
    wide_nos = [i for i in range(len(splits)) if i not in narrow_nos]

    def fit_splits(split_nos: list[int]) -> list[LinearModels]:
        if split_nos[0] in wide_nos:
            return [
                splits[split_nos[0]]
                .view(_SlicedFits, n_landmarks, loss)
                .models(objectives)
            ]
        return _fit_on_driver(
            [splits[i] for i in split_nos],
            [landmarks[i] for i in split_nos],
            objectives,
            loss,
        )

    jobs = [
        split_nos for split_nos in (narrow_nos, *([i] for i in wide_nos)) if split_nos
    ]
    models_by_split = dict(
        zip(
            chain(*jobs),
            chain(*run_concurrently(splits[0].train.sparkSession, fit_splits, jobs)),
        )
    )
    return [models_by_split[i] for i in range(len(splits))]


def _select_narrow_splits(
    splits: Sequence[TrainingData], objectives: Sequence[Objective]
) -> list[int]:
    """Return the indices of the splits whose gradients are collected to the driver.

    The narrowest splits are selected, within the per-split and total weight limits; the rest use sliced gradients.
    Slicing stores one gradient per pass, so it is only used if every objective has an iteration limit and no kernel.
    """
    if not all(
        objective.gamma is None and objective.max_iterations for objective in objectives
    ):
        return list(range(len(splits)))
    widths = [data.n_slots * len(objectives) for data in splits]
    eligible = sorted(
        (i for i, width in enumerate(widths) if width <= MAX_DRIVER_WEIGHTS),
        key=widths.__getitem__,
    )
    cumulative_widths = accumulate(widths[i] for i in eligible)
    return sorted(
        i
        for i, total in zip(eligible, cumulative_widths)
        if total <= MAX_COLLECTED_WEIGHTS
    )


class _SlicedFits:
    """A training data view that caches the optimisation paths of a wide split.

    Objectives that differ only in their stopping criteria visit the same points, so they share an
    :class:`_OptimizationPath`. Later search rounds and the refit replay it, and only scan the data once they reach its end.
    """

    def __init__(self, data: TrainingData, n_landmarks: int, loss: Loss):
        self._data = data
        self._landmarks = data.view(_sample_landmarks, n_landmarks)
        self._loss = loss
        self._gradients = None
        self._paths = {}
        self._lock = threading.Lock()

    def models(self, objectives: Sequence[Objective]) -> LinearModels:
        """Return the fitted models, including their indicator weights."""
        models, slot_weights = self._solve(objectives)
        return (
            _with_slot_weights(models, self._gradients.weights(slot_weights))
            if slot_weights
            else models
        )

    def held_out_margins(
        self, objectives: Sequence[Objective], split_no: int
    ) -> DataFrame:
        """Return held-out margins as ``HELD_OUT_SCORES_SCHEMA`` rows, keeping indicator weights on the executors."""
        (models, slot_weights), held_out_df = self._solve(objectives), self._data.view(
            stored_held_out
        )
        if not slot_weights:
            return create_empty_df(held_out_df.sparkSession, HELD_OUT_SCORES_SCHEMA)
        margins_df = self._gradients.margins(
            slot_weights, held_out_df, partial(_sliced_margins, *models.groups)
        )
        return explode_candidate_scores(margins_df, split_no, models.candidate_nos)

    def _solve(
        self, objectives: Sequence[Objective]
    ) -> tuple[LinearModels, list[SlotWeights]]:
        data, landmarks = self._data, self._landmarks
        numeric_only = replace(
            landmarks, slots=landmarks.slots[:, :0], shares=landmarks.shares[:, :0]
        )
        with self._lock:
            problems = list(
                _build_problems(
                    partial(_SlicedProblem, self._paths),
                    objectives,
                    numeric_only,
                    0,
                    data.n_rows,
                )
            )
            variance_fn = partial(_slot_variances, landmarks, data.n_slots)
            self._gradients = self._gradients or SlicedGradients(
                data, variance_fn, len(self._paths)
            )
            with self._gradients as gradients:
                while pending := list(
                    {p.path.number: p for p in problems if not p.follow_path()}.values()
                ):
                    grad_fn = partial(
                        _sliced_derivatives,
                        _current_models(landmarks, pending),
                        self._loss,
                    )
                    for problem, result in zip(
                        pending,
                        gradients.extend([p.slot_weights() for p in pending], grad_fn),
                    ):
                        problem.path.measured.append(result)
        solved = [p for p in problems if not p.has_failed]
        return _current_models(landmarks, solved), [p.slot_weights() for p in solved]


def _with_slot_weights(models: LinearModels, weights: np.ndarray) -> LinearModels:
    (group,) = models.groups
    return replace(
        models, groups=[replace(group, weights=np.vstack([group.weights, weights]))]
    )


def _sliced_margins(
    group: DecisionFunctions, examples: Examples, weights: np.ndarray
) -> np.ndarray:
    slot_terms = np.einsum(
        "rs,rsc->rc", examples.shares, weights.take(examples.slots, axis=0)
    )
    return examples.numbers @ group.weights + (group.intercepts + slot_terms)


def _sliced_derivatives(
    models: LinearModels, loss: Loss, shard: Examples, weights: np.ndarray
) -> list[np.ndarray]:
    """Sum a sliced shard's losses and gradients. Its slots index ``weights`` directly, so no sort or lookup is needed."""
    (group,) = models.groups
    totals = np.zeros((2 + len(group.weights), weights.shape[1]))
    slot_grads = np.zeros(weights.shape)
    for chunk in shard.chunks(max(MARGINS_PER_CHUNK // weights.shape[1], 1)):
        sign = 2 * chunk.labels[:, None] - 1
        losses, slopes = loss(sign * _sliced_margins(group, chunk, weights))
        margin_grads = sign * slopes
        totals += np.vstack(
            [
                losses.sum(axis=0),
                margin_grads.sum(axis=0),
                chunk.numbers.T @ margin_grads,
            ]
        )
        for slots, slot_values in zip(chunk.slots.T, chunk.shares.T):
            flat_indices = slots[:, None].astype(np.intp) * margin_grads.shape[
                1
            ] + np.arange(margin_grads.shape[1])
            np.add.at(
                slot_grads.ravel(),
                flat_indices.ravel(),
                (slot_values[:, None] * margin_grads).ravel(),
            )
    return [totals, slot_grads]


def _fit_on_driver(
    splits: Sequence[TrainingData],
    landmarks: Sequence[Examples],
    objectives: Sequence[Objective],
    loss: Loss,
) -> list[LinearModels]:
    per_split = [
        list(_build_problems(_Problem, objectives, rows, s.n_slots, s.n_rows))
        for rows, s in zip(landmarks, splits)
    ]
    with Blocks.pack([data.train for data in splits], Examples.from_arrow) as shards:
        while any(
            unsolved := [
                {p.number: p for p in problems if not p.is_solved}
                for problems in per_split
            ]
        ):
            split_models = [
                _current_models(rows, list(pending.values()))
                for rows, pending in zip(landmarks, unsolved)
            ]
            split_totals = shards.totals(
                lambda shard, models, _: models.derivatives(loss, shard), split_models
            )
            for pending, models, totals in zip(unsolved, split_models, split_totals):
                tables = (
                    total.dense(2 + len(group.weights))
                    for total, group in zip(totals, models.groups)
                )
                for candidate_no, column in zip(
                    models.candidate_nos,
                    (column for table in tables for column in table.T),
                ):
                    pending[candidate_no].advance(column)
    return [
        _current_models(rows, [p for p in problems if not p.has_failed])
        for rows, problems in zip(landmarks, per_split)
    ]


def fit_single_objective(
    data: TrainingData, objective: Objective, loss: Loss
) -> LinearModels:
    """Minimise one objective, taking exactly the same steps as :func:`fit_objectives`."""
    (models,) = fit_objectives([data], [objective], loss)
    if not models.candidate_nos:
        raise ArithmeticError(f"Fitting {objective} failed")
    return models


def held_out_margins(
    splits: Sequence[TrainingData], objectives: Sequence[Objective], loss: Loss
) -> DataFrame:
    """Implement :meth:`~auditcast.models.base.Classifier.held_out_scores` for linear models, with margins as scores."""
    (n_landmarks,) = {objective.n_landmarks for objective in objectives}
    narrow_nos = _select_narrow_splits(splits, objectives)
    models_by_split = {}
    width = max(
        [n_landmarks, *(splits[i].n_numbers + splits[i].n_slots for i in narrow_nos)]
    )
    splits_per_job = max(MAX_WEIGHTS_PER_JOB // (width * len(objectives)), 1)
    for split_nos in (
        narrow_nos[start : start + splits_per_job]
        for start in range(0, len(narrow_nos), splits_per_job)
    ):
        models_by_split.update(
            zip(
                split_nos,
                fit_objectives([splits[i] for i in split_nos], objectives, loss),
            )
        )

    def score_split(split_no: int) -> DataFrame:
        if split_no not in models_by_split:
            return (
                splits[split_no]
                .view(_SlicedFits, n_landmarks, loss)
                .held_out_margins(objectives, split_no)
            )
        margins_df = apply_model(
            splits[split_no].view(stored_held_out),
            models_by_split[split_no],
            "score array<double>",
        )
        return explode_candidate_scores(
            margins_df, split_no, models_by_split[split_no].candidate_nos
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(splits[0].train.sparkSession, score_split, range(len(splits))),
    )


class _DecorrelatedBasis:
    """A centred, approximately decorrelated feature basis, with variances estimated from the landmarks."""

    def __init__(self, landmarks: Examples, n_slots: int, gamma: float | None):
        if gamma is None:
            slot_variances = _slot_variances(landmarks, n_slots)
            self.centre = np.append(landmarks.numbers.mean(axis=0), np.zeros(n_slots))
            self.axes = None
            self.variances = np.append(landmarks.numbers.var(axis=0), slot_variances)
        else:
            kernel = _shifted_kernel(
                _make_distance_fn(landmarks)(landmarks), gamma
            ).astype(float)
            self.centre = kernel.mean(axis=0)
            eigvals, eigvecs = np.linalg.eigh(
                kernel - self.centre - self.centre[:, None] + self.centre.mean()
            )
            mask = eigvals > 1e-5
            self.axes = eigvecs[:, mask] / np.sqrt(eigvals[mask])
            self.variances = eigvals[mask] / len(landmarks)


def _slot_variances(landmarks: Examples, n_slots: int) -> np.ndarray:
    frequency = np.bincount(landmarks.slots.ravel(), landmarks.shares.ravel(), n_slots)
    # Low counts give unreliable estimates, so all infrequent slots get the same minimum variance.
    return np.maximum((frequency - 2) / len(landmarks), 2 / max(n_slots, 1))


class _Problem:
    """One objective on one split, preconditioned to have roughly equal curvature along every axis."""

    def __init__(
        self, number: int, objective: Objective, basis: _DecorrelatedBasis, n_rows: int
    ):
        self.number = number
        self.objective = objective
        self.axes = basis.axes
        self.centre = basis.centre * objective.fit_intercept
        # Near the optimum, only a few percent of the rows contribute to the curvature of the loss.
        self.curvature = curvature = objective.c * n_rows / 50
        self.scale = (
            np.append(
                objective.fit_intercept / curvature,
                1 / (1 + curvature * basis.variances),
            )
            ** 0.5
        )
        self.solver = lbfgs.minimize(
            np.zeros(len(self.scale)), objective.tolerance, objective.max_iterations
        )
        self.point = next(self.solver)
        self.is_solved = False
        self.has_failed = False

    def separator(self) -> tuple[np.ndarray, float]:
        """Return the weights and intercept at the current point."""
        unscaled = self.point * self.scale
        weights = unscaled[1:] if self.axes is None else self.axes @ unscaled[1:]
        return weights, unscaled[0] - self.centre @ weights

    def advance(self, derivatives: np.ndarray) -> None:
        """Advance the solver one step, given the total loss and gradient at the current point."""
        self.point = self._send(self.point, *self._penalised(derivatives))

    def _penalised(self, derivatives: np.ndarray) -> tuple[float, np.ndarray]:
        totals = self.objective.c * derivatives
        weights = (self.point * self.scale)[1:]
        weight_grads = totals[2:] - totals[1] * self.centre
        weight_grads = weight_grads if self.axes is None else self.axes.T @ weight_grads
        return (
            totals[0] + weights @ weights / 2,
            np.append(totals[1], weight_grads + weights) * self.scale,
        )

    def _send(self, point: Vector, loss: float, gradient: Vector) -> Vector:
        """Return the solver's next point or final solution, or ``point`` unchanged on numerical failure."""
        try:
            return self.solver.send((loss, gradient))
        except StopIteration as stop:
            self.is_solved = True
            return stop.value
        except NUMERICAL_FAILURES:
            logger.exception("Fitting %s failed", self.objective)
            self.is_solved = self.has_failed = True
            return point


class _OptimizationPath(NamedTuple):
    """Cached results of :meth:`~auditcast.models.sliced.SlicedGradients.extend` at each point of a fit."""

    number: int
    measured: list[tuple]


class _SlicedProblem(_Problem):
    """A problem whose ``point`` covers the intercept and numeric features; ``position`` adds the sliced indicators."""

    def __init__(
        self,
        paths: dict,
        number: int,
        objective: Objective,
        basis: _DecorrelatedBasis,
        n_rows: int,
    ):
        super().__init__(number, objective, basis, n_rows)
        self.path = paths.setdefault(
            (objective.c, objective.fit_intercept), _OptimizationPath(len(paths), [])
        )
        self.solver = lbfgs.minimize(
            GradientCombination(self.point),
            objective.tolerance,
            objective.max_iterations,
        )
        self.position = next(self.solver)
        self.n_visited = 0

    def slot_weights(self) -> SlotWeights:
        """Return the indicator weights at the current position."""
        return SlotWeights(
            self.path.number, self.position.shares, self.curvature, self.objective.c
        )

    def follow_path(self) -> bool:
        """Replay the path's cached evaluations and return whether the solver has finished."""
        while not self.is_solved and self.n_visited < len(self.path.measured):
            derivatives, squared_norm, dot_products = self.path.measured[self.n_visited]
            loss, dense_gradient = self._penalised(derivatives)
            gradient = self.position.next_gradient(dense_gradient, dot_products)
            self.position = self._send(self.position, loss + squared_norm / 2, gradient)
            self.point, self.n_visited = self.position.head, self.n_visited + 1
        return self.is_solved


def _build_problems(
    kind: Callable[..., _Problem],
    objectives: Sequence[Objective],
    landmarks: Examples,
    n_slots: int,
    n_rows: int,
) -> Iterator[_Problem]:
    get_basis = cache(partial(_DecorrelatedBasis, landmarks, n_slots))
    for candidate_no, objective in enumerate(objectives):
        try:
            with np.errstate(invalid="raise", divide="raise", over="raise"):
                problem = kind(
                    candidate_no, objective, get_basis(objective.gamma), n_rows
                )
        except NUMERICAL_FAILURES:
            logger.exception("Fitting %s failed", objective)
        else:
            yield problem


def _current_models(landmarks: Examples, problems: list[_Problem]) -> LinearModels:
    groups = []
    for gamma in dict.fromkeys(problem.objective.gamma for problem in problems):
        members = [problem for problem in problems if problem.objective.gamma == gamma]
        weights, intercepts = zip(*(problem.separator() for problem in members))
        groups.append(
            DecisionFunctions(
                gamma,
                [p.number for p in members],
                np.column_stack(weights),
                np.array(intercepts),
            )
        )
    return LinearModels(landmarks, groups)


def _sample_landmarks(data: TrainingData, n_landmarks: int) -> Examples:
    sample_df = data.train.orderBy(
        random_bits(0, "landmarks", "copy_no", "row_id")
    ).limit(n_landmarks)
    return Examples.from_arrow(sample_df.toArrow())


def _make_distance_fn(landmarks: Examples) -> Callable[[Examples], np.ndarray]:
    """Build a function that computes squared distances from examples to the landmarks, keeping indicators sparse."""
    unique_slots, inverse = np.unique(landmarks.slots, return_inverse=True)
    values_by_slot = scatter(
        landmarks.shares, inverse.reshape(landmarks.slots.shape), len(unique_slots) + 1
    ).T.copy()
    slot_to_index = np.full(unique_slots.max(initial=0) + 2, len(unique_slots))
    slot_to_index[unique_slots] = np.arange(len(unique_slots))
    landmark_cols = landmarks.numbers.T.copy()
    squared_norms = (landmarks.shares**2).sum(axis=1)

    def compute_distances(examples: Examples) -> np.ndarray:
        total = (examples.shares**2).sum(axis=1)[:, None] + squared_norms
        diffs = np.empty(total.shape, np.result_type(examples.numbers, landmark_cols))
        for example_col, landmark_col in zip(examples.numbers.T, landmark_cols):
            total += np.square(
                np.subtract(example_col[:, None], landmark_col, out=diffs), out=diffs
            )
        for indices, slot_values in zip(
            slot_to_index.take(examples.slots.T, mode="clip"), examples.shares.T
        ):
            # At high cardinality, few rows share a slot with any landmark, so update only those rows.
            rows = np.flatnonzero((indices < len(unique_slots)) & (slot_values != 0))
            total[rows] -= 2 * slot_values[rows, None] * values_by_slot[indices[rows]]
        return total

    return compute_distances


def _shifted_kernel(distances: np.ndarray, gamma: float) -> np.ndarray:
    """Return the RBF kernel minus 1. The intercept absorbs the shift, which preserves precision for very small gamma."""
    exponents = np.float32(-gamma) * distances
    return np.subtract(np.exp(exponents, out=exponents), 1, dtype=float)
