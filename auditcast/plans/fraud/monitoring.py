"""Evaluate external classifiers by comparing their logged scores with the reports' inspection labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, avg, col, count, desc, lit, row_number

from auditcast.functions.class_metrics import (
    CONFUSION_CELLS,
    UnitCosts,
    decision_cost,
    log_loss,
)
from auditcast.functions.values import is_uninspected
from auditcast.operators import evaluation, score_logs
from auditcast.operators.splits import TRAIN, VALID
from auditcast.runtime import materialize
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's threshold to its logged scores, returning the predicted class and true label."""
    labelled = score_logs.deduplicate_entries(
        _read_log_with_labels(spark, data_dir, "model_scores", "left")
    )
    predictions = score_logs.with_predictions(
        labelled, read_table(spark, data_dir, "candidate_models")
    )
    return predictions.select(
        "row_id", "model_name", "cohort", "threshold", "prediction", "label"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the validation set."""
    return evaluation.unpivot_confusion_counts(
        _counts(spark, data_dir, VALID), ["model_name"]
    )


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models and report training and validation balanced accuracy, accuracy, Matthews correlation and F1."""
    report = evaluation.build_cohort_report(
        _counts(spark, data_dir, TRAIN, VALID), ["model_name"]
    )
    return evaluation.with_model_rank(report, "model_name").drop(
        "n_train", "n_valid", *CONFUSION_CELLS
    )


def classifier_cost_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    investigation_cost: int = UnitCosts.investigation,
    missed_fraud_cost: int = UnitCosts.missed_fraud,
) -> DataFrame:
    """Rank the models by the cost of investigations and missed fraud on the validation set.

    Writes the ranking and both unit costs to ``cost_ranking`` as CSV.
    """
    counts = _counts(spark, data_dir, VALID).drop("cohort", "tn")
    ranking = materialize(
        evaluation.with_cost_rank(
            counts, UnitCosts(investigation_cost, missed_fraud_cost)
        )
    )
    unit_cost_cols = {
        "investigation_cost": lit(investigation_cost),
        "missed_fraud_cost": lit(missed_fraud_cost),
    }
    ranking_with_costs = ranking.withColumns(unit_cost_cols).orderBy(
        "cost_rank", "model_name"
    )
    Outputs(spark, output_dir).write_csv(cost_ranking=ranking_with_costs)
    return ranking


def best_cost_threshold(
    spark: SparkSession,
    data_dir: str,
    investigation_cost: int = UnitCosts.investigation,
    missed_fraud_cost: int = UnitCosts.missed_fraud,
) -> DataFrame:
    """Find the decision threshold that minimises each model's cost on the validation set."""
    scores = _read_labelled_scores(spark, data_dir, VALID)
    costs = UnitCosts(investigation_cost, missed_fraud_cost)
    return evaluation.find_min_cost_threshold(scores, ["model_name"], costs)


def review_queue(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Return the uninspected reports scored highest by the model with the lowest validation cost."""
    best_model = (
        _counts(spark, data_dir, VALID)
        .orderBy(decision_cost(UnitCosts()).desc(), "model_name")
        .first()
    )
    # Use a literal model name so that the predicate is pushed down to the score log scan.
    is_best_model = col("model_name") == lit(
        best_model.model_name if best_model else None
    )
    scores = score_logs.get_finite_scores(
        read_table(spark, data_dir, "model_scores").filter(is_best_model)
    )
    uninspected = read_table(spark, data_dir, "reports").filter(is_uninspected())
    order = [desc("score"), asc("row_id")]
    queue = scores.join(uninspected, "row_id").orderBy(*order).limit(length)
    rank = row_number().over(Window.orderBy(*order)).alias("place")
    return queue.select(rank, "row_id", "model_name", "score", "id", "prod")


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and cohort."""
    return evaluation.exact_auc(
        _read_labelled_scores(spark, data_dir), ["model_name", "cohort"]
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each model and cohort from quantile sketches."""
    return evaluation.approx_auc(
        _read_labelled_scores(spark, data_dir), ["model_name", "cohort"]
    )


def logloss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean cross-entropy per cohort after every training round."""
    return (
        _read_staged_scores(spark, data_dir)
        .groupBy("model_name", "cohort", "round_no")
        .agg(
            count("*").alias("n_rows"), avg(log_loss("score", "label")).alias("logloss")
        )
    )


def early_stopping_round(
    spark: SparkSession, data_dir: str, patience: int = 10
) -> DataFrame:
    """Find the early stopping round and best round of each logged training run, based on validation AUC."""
    scores = _read_staged_scores(spark, data_dir, VALID)
    auc_by_round = evaluation.exact_auc(scores, ["model_name", "round_no"])
    return evaluation.find_early_stopping_rounds(auc_by_round, ["model_name"], patience)


def _read_log_with_labels(
    spark: SparkSession, data_dir: str, log_table: str, how: str = "inner"
) -> DataFrame:
    return score_logs.with_labels(
        read_table(spark, data_dir, log_table),
        read_table(spark, data_dir, "reports"),
        how,
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *cohorts: str
) -> DataFrame:
    return score_logs.get_finite_scores(
        _read_log_with_labels(spark, data_dir, "model_scores").filter(
            _cohort_filter(cohorts)
        )
    )


def _read_staged_scores(spark: SparkSession, data_dir: str, *cohorts: str) -> DataFrame:
    staged_scores = _read_log_with_labels(spark, data_dir, "staged_scores").filter(
        _cohort_filter(cohorts)
    )
    return score_logs.explode_round_scores(
        score_logs.deduplicate_entries(staged_scores)
    )


def _cohort_filter(cohorts: tuple[str, ...]) -> Column:
    return col("cohort").isin(*cohorts) if cohorts else lit(True)


def _counts(spark: SparkSession, data_dir: str, *cohorts: str) -> DataFrame:
    scores = _read_labelled_scores(spark, data_dir, *cohorts)
    predictions = score_logs.with_predictions(
        scores, read_table(spark, data_dir, "candidate_models")
    )
    return evaluation.confusion(predictions, ["model_name", "cohort"])
