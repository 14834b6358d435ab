"""L2-regularised logistic regression on a few features, solved to full precision by Newton's method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from auditcast.models.base import materialize_shards
from auditcast.models.blocks import Blocks
from auditcast.models.descent import stable_sigmoid
from auditcast.operators.batches import to_matrix, to_vector

MAX_PASSES = 100


def fit_logistic_weights(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the ``intercept`` and weights that minimise the total log loss plus half the sum of squared weights.

    Each pass aggregates the loss, gradient and Hessian over ``rows``, which must have ``row_id`` and ``label``
    columns. Returns an empty dict if either class is missing.
    """
    n_rows, fraud_rate, *means = rows.agg(
        count("*"), avg("label"), *map(avg, features)
    ).first()
    if fraud_rate in (None, 0, 1):
        return {}
    # Centring only shifts the unregularised intercept, and prevents large encoded key values from dominating it.
    terms = array(lit(1.0), *(col(name) - mean for name, mean in zip(features, means)))
    design_df = materialize_shards(
        rows.select("row_id", "label", terms.alias("terms")), n_rows, "row_id"
    )
    penalty = np.diag([0.0] + [1.0] * len(features))
    weights = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    weights[0] = np.log(fraud_rate / (1 - fraud_rate))
    with Blocks.pack([design_df], _block_to_arrays) as blocks:
        for _ in range(MAX_PASSES):
            trial_weights = weights + step
            ((loss, gradient, hessian),) = blocks.totals(
                _compute_derivatives, [trial_weights]
            )
            loss += trial_weights @ penalty @ trial_weights / 2
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            weights, best_loss, gradient = (
                trial_weights,
                loss,
                gradient + penalty @ trial_weights,
            )
            step = -np.linalg.solve(hessian + penalty, gradient)
            if -gradient @ step < 1e-13 * loss:
                intercept, *coefficients = (weights + step).tolist()
                return {
                    "intercept": intercept - float(np.dot(coefficients, means)),
                    **dict(zip(features, coefficients)),
                }
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


def _block_to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return to_matrix(rows["terms"]), to_vector(rows["label"])


def _compute_derivatives(
    block: tuple[np.ndarray, np.ndarray], weights: np.ndarray, _number: int
) -> list[np.ndarray]:
    terms, labels = block
    log_odds = terms @ weights
    probability = stable_sigmoid(log_odds)
    loss = np.logaddexp(0, log_odds * (1 - 2 * labels)).sum()
    return [
        loss,
        terms.T @ (probability - labels),
        (terms.T * (probability * (1 - probability))) @ terms,
    ]
