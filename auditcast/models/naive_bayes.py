"""Gaussian naive Bayes, fitted with a single aggregation and scored with a column expression.

MLlib's implementation requires dense vectors and does not expose log odds as a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    log,
    struct,
    zeroifnull,
)

from auditcast.functions.values import sigmoid
from auditcast.models.base import (
    Classifier,
    Model,
    TrainingData,
    indicator_entries,
    passthrough_columns,
)
from auditcast.operators.encoding import KEYS
from auditcast.operators.scaling import moments
from auditcast.runtime import materialize

# Fraction of the largest overall feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


def class_moments(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return the fitted model as one row per ``label``, with ``n_rows`` and each feature's mean and variance."""
    return df.groupBy("label").agg(
        count("*").alias("n_rows"), array(*map(moments, features)).alias("moments")
    )


def classify(
    df: DataFrame, model_df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Return ``row_id, log_odds, prediction`` for a batch or streaming DataFrame, using a :func:`class_moments` model.

    ``log_odds`` and ``prediction`` are null if the model is missing a class or all its features are constant.
    """
    class_stats = sorted(model_df.collect(), key=lambda row: row.label)
    smoothing = (
        VARIANCE_SMOOTHING * _largest_variance(*class_stats)
        if len(class_stats) == 2
        else 0
    )
    log_odds = (
        _log_odds(*class_stats, features, smoothing)
        if smoothing
        else lit(None).cast("double")
    )
    scored_df = df.select("row_id", log_odds.alias("log_odds"))
    return scored_df.withColumn("prediction", (col("log_odds") > 0).cast("int"))


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """Gaussian naive Bayes on all features. Indicators are also modelled as Gaussian, but stay sparse."""

    def fit(self, data: TrainingData) -> NaiveBayesModel:
        numeric_cols = [col("numbers")[i] for i in range(data.n_numbers)]
        ok, fraud = sorted(
            class_moments(data.train, numeric_cols).collect(), key=lambda row: row.label
        )
        max_variance = _largest_variance(ok, fraud)
        if not data.n_slots:
            return NaiveBayesModel(
                _log_odds(
                    ok, fraud, numeric_cols, VARIANCE_SMOOTHING * max_variance or 1.0
                )
            )

        slot_stats_df = _indicator_moments(data.train, ok.n_rows, fraud.n_rows)
        smoothing = (
            VARIANCE_SMOOTHING
            * max(max_variance, slot_stats_df.agg(F.max("both.variance")).first()[0])
            or 1.0
        )
        llr_off, llr_on = (
            _log_likelihood_ratio(lit(x), col("ok"), col("fraud"), smoothing)
            for x in (0.0, 1.0)
        )
        baseline_llr = slot_stats_df.agg(F.sum(llr_off)).first()[0]
        evidence_df = slot_stats_df.select("slot", (llr_on - llr_off).alias("evidence"))
        return NaiveBayesModel(
            _log_odds(ok, fraud, numeric_cols, smoothing) + baseline_llr, evidence_df
        )


@dataclass(frozen=True)
class NaiveBayesModel(Model):
    """A fitted naive Bayes model.

    ``log_odds`` is the baseline with all indicators at zero. ``switches`` is a lookup table of at most
    ``MAX_INDICATORS`` rows, holding the log odds each indicator adds when it is active.
    """

    log_odds: Column
    switches: DataFrame | None = None

    def score(self, examples: DataFrame) -> DataFrame:
        scored_df = examples.withColumn("log_odds", self.log_odds)
        if self.switches is not None:
            for key_no in range(len(KEYS)):
                scored_df = (
                    scored_df.withColumn("slot", col("slots")[key_no])
                    .join(broadcast(self.switches), "slot", "left")
                    .withColumn("log_odds", col("log_odds") + zeroifnull("evidence"))
                    .drop("slot", "evidence")
                )
        return scored_df.select(
            *passthrough_columns(examples), sigmoid("log_odds").alias("score")
        )


def _largest_variance(ok: Row, fraud: Row) -> float:
    """Return the largest feature variance over both classes combined, using the law of total variance."""
    fraud_rate = fraud.n_rows / (ok.n_rows + fraud.n_rows)
    return max(
        (1 - fraud_rate) * a.variance
        + fraud_rate * b.variance
        + fraud_rate * (1 - fraud_rate) * (a.mean - b.mean) ** 2
        for a, b in zip(ok.moments, fraud.moments)
    )


def _log_odds(
    ok: Row, fraud: Row, features: Sequence[Column], smoothing: float
) -> Column:
    prior = lit(math.log(fraud.n_rows / ok.n_rows))
    return sum(
        (
            _log_likelihood_ratio(*feature, smoothing)
            for feature in zip(features, ok.moments, fraud.moments)
        ),
        prior,
    )


def _log_likelihood_ratio(
    value: Column, ok: Row | Column, fraud: Row | Column, smoothing: float
) -> Column:
    """Return the fraud-to-ok log-likelihood ratio of ``value``, given each class's ``mean`` and ``variance``."""

    def neg_log_likelihood(class_stats: Row | Column) -> Column:
        deviation = value - class_stats["mean"]
        variance = lit(class_stats["variance"] + smoothing)
        return (log(variance) + deviation * deviation / variance) / 2

    return neg_log_likelihood(ok) - neg_log_likelihood(fraud)


def _indicator_moments(train_df: DataFrame, n_ok: int, n_fraud: int) -> DataFrame:
    """Compute the indicator mean and variance over ``ok``, ``fraud`` and ``both`` for each observed ``slot``."""

    def aggregate_moments(is_member: Column, n_rows: int) -> Column:
        mean, mean_square = (
            F.sum(is_member * col("share") ** power) / n_rows for power in (1, 2)
        )
        return struct(
            mean.alias("mean"),
            greatest(mean_square - mean**2, lit(0.0)).alias("variance"),
        )

    entries_df = train_df.select("label", inline(indicator_entries(train_df)))
    return materialize(
        entries_df.groupBy("slot").agg(
            aggregate_moments(1 - col("label"), n_ok).alias("ok"),
            aggregate_moments(col("label"), n_fraud).alias("fraud"),
            aggregate_moments(lit(1), n_ok + n_fraud).alias("both"),
        )
    )
