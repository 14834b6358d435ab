"""Classification metrics as expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

Fraud is the positive class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from auditcast.functions.values import as_column, finite_or_null

DEFAULT_THRESHOLD = 0.5
PROBABILITY_CLIP = 1e-7

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


@dataclass(frozen=True)
class UnitCosts:
    """Cost per investigation of a flagged report and per missed fraud."""

    investigation: int = 1_000
    missed_fraud: int = 20_000


def predicted_class(score: Column | str, threshold: Column | float) -> Column:
    """Return 1 if the score strictly exceeds the threshold, 0 otherwise, or null if the score is not finite."""
    return (finite_or_null(score) > threshold).cast("int")


def confusion_counts(weight_column: str | None = None) -> list[Column]:
    """Return the four confusion matrix aggregates over ``label`` and ``prediction``, with optional row weights."""
    weight = col(weight_column) if weight_column else lit(1)
    label = col("label")
    prediction = col("prediction")
    return [
        F.sum(
            when((label == actual) & (prediction == predicted), weight).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def balanced_accuracy() -> Column:
    """Return the mean per-class recall (the AUC of hard predictions), or null if either class is absent."""
    tp, fp, fn, tn = _counts()
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    tp, fp, fn, tn = _counts()
    return try_divide(tp + tn, tp + fp + fn + tn)


def matthews_correlation() -> Column:
    """Return the Matthews correlation coefficient, or 0 if the label or prediction is constant."""
    tp, fp, fn, tn = _counts()
    return _ratio_or_zero(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall, or 0 if no label or prediction is positive."""
    tp, fp, fn, _ = _counts()
    return _ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def decision_cost(costs: UnitCosts) -> Column:
    """Return the negated total cost of investigations and missed frauds."""
    return -(
        costs.investigation * (col("tp") + col("fp")) + costs.missed_fraud * col("fn")
    )


def log_loss(probability: Column | str, label: Column | str) -> Column:
    """Return the per-row cross-entropy of a fraud probability, clipping the probability to keep the loss finite."""
    true_class_prob = when(as_column(label) == 1, as_column(probability)).otherwise(
        1 - as_column(probability)
    )
    return -log(
        least(
            greatest(true_class_prob, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
        )
    )


# Classification report metrics, keyed by output column name.
REPORT_METRICS = {
    "auc": balanced_accuracy,
    "acc": accuracy,
    "matthew_corr": matthews_correlation,
    "f1_score": f1_score,
}


def _counts() -> list[Column]:
    # Cast to double because products of the counts can overflow a bigint.
    return [col(name).cast("double") for name in CONFUSION_CELLS]


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
