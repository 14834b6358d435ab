"""Preprocessing for external classifier logs, which have at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode

from auditcast.functions.class_metrics import DEFAULT_THRESHOLD, predicted_class
from auditcast.functions.values import (
    finite_or_null,
    fraud_label,
    is_finite,
    is_inspected,
)
from auditcast.operators.joins import broadcast_if_small

ENTRY_KEY = ("row_id", "model_name")


def deduplicate_entries(log: DataFrame) -> DataFrame:
    """Deduplicate log entries by report and model. This needs no extra shuffle after a shuffled label join."""
    return log.dropDuplicates(list(ENTRY_KEY))


def get_finite_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated entries with a finite score."""
    return deduplicate_entries(scores.filter(is_finite("score")))


def with_labels(log: DataFrame, reports: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``label`` of each inspected report."""
    labels = reports.filter(is_inspected()).select(
        "row_id", fraud_label().alias("label")
    )
    return log.join(labels, "row_id", how)


def with_predictions(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Add each model's ``threshold`` (0.5 if missing or non-finite) and the resulting ``prediction``."""
    joined = scores.join(
        broadcast_if_small(models.select("model_name", "threshold")),
        "model_name",
        "left",
    )
    with_threshold = joined.withColumn(
        "threshold", coalesce(finite_or_null("threshold"), lit(DEFAULT_THRESHOLD))
    )
    return with_threshold.withColumn(
        "prediction", predicted_class("score", col("threshold"))
    )


def explode_round_scores(staged_scores: DataFrame) -> DataFrame:
    """Explode ``probs`` into one ``round_no, score`` row per finite element. ``round_no`` is zero-based."""
    exploded = staged_scores.select(
        *staged_scores.drop("probs").columns,
        posexplode("probs").alias("round_no", "score"),
    )
    return exploded.filter(is_finite("score"))
