"""Logistic regression on small tables, such as the counts that a Spark aggregation returns."""

from __future__ import annotations

import numpy as np

from auditcast.models.descent import stable_sigmoid

MAX_STEPS = 100
TOLERANCE = 1e-7


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights that minimise cross-entropy plus ``penalty / 2`` times their squared L2 distance from ``prior``.

    ``targets`` may be probabilities, and ``counts`` gives the number of examples per row. Uses damped Newton steps.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        probs = stable_sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            compute_loss(weights - step) > current_loss
            and np.abs(step).max() > TOLERANCE
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights


def log_odds(probs: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to logits (the inverse of the sigmoid)."""
    return np.log(probs) - np.log1p(-probs)
