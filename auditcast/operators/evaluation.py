"""Classifier evaluation: confusion counts, reports, rankings, AUC, thresholds and training curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

from auditcast.functions.arrays import array_literal
from auditcast.functions.class_metrics import (
    CONFUSION_CELLS,
    REPORT_METRICS,
    UnitCosts,
    confusion_counts,
    decision_cost,
)
from auditcast.operators.ordering import with_exclusive_prefix_sums
from auditcast.operators.splits import TRAIN, VALID

AUC_QUANTILES = 1_000
SKETCH_ACCURACY = 10_000


def confusion(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tp, fp, fn, tn`` per group from the ``label`` and ``prediction`` columns."""
    return predictions.groupBy(*group_cols).agg(*confusion_counts())


def unpivot_confusion_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four ``label, prediction, n`` rows per group."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(name).alias("n"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select(*group_cols, inline(array(*cells)))


def build_cohort_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot confusion counts per ``cohort`` into one report row per group.

    Each row has ``n_train``, ``n_valid``, the validation counts, and every report metric as ``<metric>_train``
    and ``<metric>_valid``. Columns for a missing cohort are null.
    """

    def get_cohort_value(cohort: str, value: Column) -> Column:
        return F.max(when(col("cohort") == cohort, value))

    cohorts = (TRAIN, VALID)
    row_count = sum(map(col, CONFUSION_CELLS))
    columns = [
        get_cohort_value(cohort, row_count).alias(f"n_{cohort}") for cohort in cohorts
    ]
    columns += [
        get_cohort_value(VALID, col(name)).alias(name) for name in CONFUSION_CELLS
    ]
    columns += [
        get_cohort_value(c, metric()).alias(f"{name}_{c}")
        for name, metric in REPORT_METRICS.items()
        for c in cohorts
    ]
    return (
        counts.filter(col("cohort").isin(*cohorts)).groupBy(*group_cols).agg(*columns)
    )


def with_model_rank(report: DataFrame, name_col: str) -> DataFrame:
    """Add ``place`` to a report with one row per model, ranked by validation Matthews correlation, F1, then name."""
    rank_window = Window.orderBy(
        desc("matthew_corr_valid"), desc("f1_score_valid"), name_col
    )
    return report.select(
        name_col,
        row_number().over(rank_window).alias("place"),
        *report.drop(name_col).columns,
    )


def with_cost_rank(counts: DataFrame, costs: UnitCosts) -> DataFrame:
    """Add ``cost`` and ``cost_rank`` to counts with one row per model. Equal costs share a rank."""
    cost_df = counts.withColumn("cost", decision_cost(costs))
    return cost_df.withColumn("cost_rank", rank().over(Window.orderBy(desc("cost"))))


def exact_auc(
    scores: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``n_fraud, n_ok, auc`` per group. AUC is the exact fraction of (fraud, ok) pairs ranked correctly.

    Ties in ``score`` count half, and ``auc`` is null if a class is missing. ``weight_col`` optionally weights rows.
    """
    score_counts = with_exclusive_prefix_sums(
        _count_labels_by_score(scores, group_cols, weight_col),
        group_cols,
        ["score"],
        {"ok_below": col("ok")},
    )
    return score_counts.groupBy(*group_cols).agg(
        F.sum("fraud").alias("n_fraud"), F.sum("ok").alias("n_ok"), _auc()
    )


def approx_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate :func:`exact_auc` to within 0.002, aggregating the scores once without sorting them.

    Each class is summarised by ``AUC_QUANTILES`` evenly spaced quantiles from a mergeable sketch. This shifts
    its CDF by at most half a quantile step plus the sketch error, regardless of the score distribution.
    """
    probabilities = array_literal(
        [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)]
    )
    sketches = scores.groupBy(*group_cols, "label").agg(
        count("*").alias("n"),
        percentile_approx("score", probabilities, SKETCH_ACCURACY).alias("quantiles"),
    )
    group_window = Window.partitionBy(*group_cols)
    class_counts = {
        name: F.sum(when(col("label") == label, col("n")).otherwise(0)).over(
            group_window
        )
        for name, label in (("n_fraud", 1), ("n_ok", 0))
    }
    quantile_scores = sketches.withColumns(class_counts).withColumn(
        "score", explode("quantiles")
    )
    score_counts = _count_labels_by_score(quantile_scores, [*group_cols, *class_counts])
    score_counts = score_counts.withColumn(
        "ok_below", F.sum("ok").over(group_window.orderBy("score")) - col("ok")
    )
    return score_counts.groupBy(*group_cols, *class_counts).agg(_auc())


def find_min_cost_threshold(
    scores: DataFrame, group_cols: Sequence[str], costs: UnitCosts
) -> DataFrame:
    """Return ``threshold, tp, fp, fn, cost`` per group for the threshold that minimises the loss.

    Candidates are the group's scores, plus null to flag every row. Ties favour flagging fewer rows.
    """
    prefix_sum_cols = {"fraud_below": col("fraud"), "ok_below": col("ok")}
    score_counts = with_exclusive_prefix_sums(
        _count_labels_by_score(scores, group_cols),
        group_cols,
        ["score"],
        prefix_sum_cols,
    )
    candidate_fn = col("fraud_below") + col("fraud")
    candidate_tn = col("ok_below") + col("ok")
    saving = (
        costs.investigation * (candidate_fn + candidate_tn)
        - costs.missed_fraud * candidate_fn
    )
    candidate = struct(
        saving.alias("saving"),
        "score",
        candidate_fn.alias("fn"),
        candidate_tn.alias("tn"),
    )
    best_thresholds = score_counts.groupBy(*group_cols).agg(
        F.max(when(saving >= 0, candidate)).alias("best"),
        F.sum("fraud").alias("n_fraud"),
        F.sum("ok").alias("n_ok"),
    )
    fn, tn = (coalesce(f"best.{name}", lit(0)) for name in ("fn", "tn"))
    return best_thresholds.select(
        *group_cols,
        col("best.score").alias("threshold"),
        (col("n_fraud") - fn).alias("tp"),
        (col("n_ok") - tn).alias("fp"),
        fn.alias("fn"),
    ).withColumn("cost", decision_cost(costs))


def find_early_stopping_rounds(
    curve: DataFrame, group_cols: Sequence[str], patience: int
) -> DataFrame:
    """Apply early stopping to each group's ``auc`` per ``round_no``, skipping null values.

    ``stop_round`` is the first round to complete ``patience`` consecutive rounds without improvement. If there is
    none, it is the last round and ``stopped`` is false. ``best_round`` and ``best_auc`` ignore any later rounds.
    """
    round_window = Window.partitionBy(*group_cols).orderBy("round_no")
    previous_best = F.max("auc").over(
        round_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rounds_since_best = col("step") - F.max(when(col("improves"), col("step"))).over(
        round_window
    )
    stop_round = F.min(when(col("waited") == patience, col("round_no"))).over(
        Window.partitionBy(*group_cols)
    )
    return (
        curve.filter(col("auc").isNotNull())
        .withColumn("step", row_number().over(round_window))
        .withColumn("improves", coalesce(col("auc") > previous_best, lit(True)))
        .withColumn("waited", rounds_since_best)
        .withColumn("stop", stop_round)
        .filter(col("stop").isNull() | (col("round_no") <= col("stop")))
        .groupBy(*group_cols)
        .agg(
            F.max(when(col("improves"), col("round_no"))).alias("best_round"),
            F.max("auc").alias("best_auc"),
            F.max("round_no").alias("stop_round"),
            F.max("stop").isNotNull().alias("stopped"),
        )
    )


def _count_labels_by_score(
    scores: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count ``fraud`` and ``ok`` rows per group and distinct score, optionally weighted."""
    weight = col(weight_col) if weight_col else lit(1)
    label = col("label")
    return scores.groupBy(*group_cols, "score").agg(
        F.sum(weight * label).alias("fraud"), F.sum(weight * (1 - label)).alias("ok")
    )


def _auc() -> Column:
    u_statistic = F.sum(col("fraud") * (col("ok_below") + col("ok") / 2))
    return try_divide(u_statistic, F.sum("fraud").cast("double") * F.sum("ok")).alias(
        "auc"
    )
