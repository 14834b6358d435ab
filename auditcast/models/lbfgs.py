"""L-BFGS as a coroutine, so that one Spark job can evaluate the next points of many optimization runs."""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence
from itertools import count, islice

import numpy as np


def minimize(
    point: np.ndarray, tolerance: float, max_iterations: int | None = None
) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Yield points to evaluate, receive each ``(loss, gradient)`` via ``send``, and return the best point.

    Stops when the relative loss decrease over five iterations is within ``tolerance``, when the step becomes too
    small to affect the loss, or after ``max_iterations``. Line search evaluations don't count as extra iterations.
    """
    loss, gradient = yield point
    if not np.isfinite(loss + gradient @ gradient):
        raise FloatingPointError("The loss or its gradient is not finite")
    history = deque(maxlen=20)
    recent_losses = deque([np.inf], maxlen=6)
    for _ in islice(count(), max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        trial_loss, trial_gradient = yield point + step
        while not trial_loss <= loss + 1e-4 * (gradient @ step):
            step = step / 4
            if not -(gradient @ step) > 1e-12 * loss:
                return point
            trial_loss, trial_gradient = yield point + step
        gradient_delta = trial_gradient - gradient
        if (curvature := step @ gradient_delta) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        loss = trial_loss
        gradient = trial_gradient
        recent_losses.append(loss)
        if recent_losses[0] - loss <= tolerance * loss:
            break
    return point


def _apply_inverse_hessian(
    history: Sequence[tuple[np.ndarray, np.ndarray, float]], vector: np.ndarray
) -> np.ndarray:
    alphas, vector = [], vector.copy()
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step.dot(vector) / curvature)
        vector -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        vector *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        vector += step * (alpha - gradient_delta.dot(vector) / curvature)
    return vector
