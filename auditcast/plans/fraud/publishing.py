"""Write the outputs common to all classifier training jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditcast.models.experiment import TrainedClassifier
from auditcast.operators import evaluation
from auditcast.operators.splits import SCORE, VALID
from auditcast.runtime import run_concurrently
from auditcast.sources.store import Outputs


def publish(
    classifier: TrainedClassifier,
    outputs: Outputs,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Score all reports once, write the results, and return the scores.

    ``scores`` and the uninspected reports' ``predictions`` are written as Parquet. Training and validation
    ``metrics``, the validation ``confusion`` matrix and the training ``history``, if any, are written as CSV.
    """
    scores = outputs["scores"].write(
        classifier.apply(classifier.experiment.reports, passthrough_cols)
    )
    counts = evaluation.confusion(scores.filter(col("cohort") != SCORE), ["cohort"])
    predictions = scores.filter(col("cohort") == SCORE).select(
        "row_id", "score", "prediction"
    )
    summaries = {
        "metrics": evaluation.build_cohort_report(counts, []),
        "confusion": evaluation.unpivot_confusion_counts(
            counts.filter(col("cohort") == VALID), []
        ),
    }
    if (history := classifier.model.history()) is not None:
        summaries["history"] = history.orderBy(history.columns[0])
    writes = [
        partial(outputs.write, predictions=predictions),
        partial(outputs.write_csv, **summaries),
    ]
    run_concurrently(outputs.spark, lambda write: write(), writes)
    return scores
