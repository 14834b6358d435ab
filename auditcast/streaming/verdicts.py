"""Track each classifier's decision cost from a stream of new and updated inspection verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from auditcast.functions.class_metrics import (
    CONFUSION_CELLS,
    UnitCosts,
    confusion_counts,
    decision_cost,
)
from auditcast.functions.values import fraud_label
from auditcast.operators import score_logs
from auditcast.operators.splits import SCORE
from auditcast.operators.updates import get_latest_verdicts
from auditcast.runtime import materialize
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table, stream_table
from auditcast.streaming.runner import FILES_PER_BATCH, for_each_batch


def stream_verdict_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each model's confusion counts and cost over its scored reports in ``model_costs``.

    Streaming state holds the latest verdict per report. Each batch retracts the counts for its reports' stored
    ``labels`` and adds the counts for their new ones, reading only the affected buckets. On startup, the job ingests
    newly logged scores and recomputes the counts from the stored labels, which also repairs a partially applied batch.
    """
    outputs = Outputs(spark, output_dir)
    labels = outputs.keyed("labels", ["row_id"], "row_id bigint, label int")
    costs = outputs["model_costs"]
    scores = score_logs.get_finite_scores(
        read_table(spark, data_dir, "model_scores").filter(col("cohort") == SCORE)
    )
    thresholds = materialize(read_table(spark, data_dir, "candidate_models"))
    stored_scores = outputs.seeded(
        "scores", score_logs.ENTRY_KEY, scores.select(*score_logs.ENTRY_KEY, "score")
    )

    def compute_counts(signed_labels: DataFrame, report_scores: DataFrame) -> DataFrame:
        predictions = score_logs.with_predictions(
            signed_labels.join(report_scores, "row_id"), thresholds
        )
        return predictions.groupBy("model_name").agg(*confusion_counts("sign"))

    def write_costs(partial_counts: DataFrame) -> None:
        totals = partial_counts.groupBy("model_name").agg(
            *(F.sum(name).alias(name) for name in CONFUSION_CELLS)
        )
        costs.write(totals.withColumn("cost", decision_cost(UnitCosts())))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_labels = materialize(
            batch.select("row_id", fraud_label("verdict").alias("label"))
        )
        old_labels = labels.matching(new_labels.select("row_id"))
        deltas = new_labels.withColumn("sign", lit(1)).unionByName(
            old_labels.withColumn("sign", lit(-1))
        )
        write_costs(
            compute_counts(
                deltas, stored_scores.matching(new_labels.select("row_id"))
            ).unionByName(costs.read().drop("cost"))
        )
        labels.upsert(new_labels, batch_id)

    recomputed_counts = materialize(
        compute_counts(labels.read().withColumn("sign", lit(1)), stored_scores.read())
    )
    if not costs.exists() or not _dataframes_equal(
        recomputed_counts, costs.read().drop("cost")
    ):
        write_costs(recomputed_counts)
    verdicts = get_latest_verdicts(
        stream_table(spark, data_dir, "inspections", files_per_batch)
    )
    for_each_batch(verdicts, outputs, "model_costs", process_batch)
    return costs.read()


def _dataframes_equal(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
