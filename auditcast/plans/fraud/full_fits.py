"""Fit models on all inspected reports, without a validation split or class balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, zip_with

from auditcast.functions.arrays import array_mean
from auditcast.functions.values import is_inspected, is_uninspected
from auditcast.models import naive_bayes
from auditcast.models.autoencoder import Autoencoder
from auditcast.models.base import materialize_shards
from auditcast.models.newton import fit_logistic_weights
from auditcast.operators.encoding import KEYS
from auditcast.operators.features import (
    SCALED_COLUMNS,
    get_priced_reports,
    get_usable_reports,
)
from auditcast.operators.scaling import Scaler
from auditcast.runtime import create_empty_df, create_small_df, ensure_min_partitions
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table

FEATURES = KEYS + SCALED_COLUMNS


def naive_bayes_score_uninspected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the naive Bayes log odds of fraud for uninspected reports, and write them to ``predictions``."""
    reports = _read_standardised_reports(spark, data_dir)
    features = [col(name).cast("double") for name in FEATURES]
    model = naive_bayes.class_moments(reports.filter(is_inspected()), features)
    predictions = naive_bayes.classify(
        reports.filter(is_uninspected()), model, features
    )
    return Outputs(spark, output_dir)["predictions"].write(
        predictions.filter(col("log_odds").isNotNull())
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised logistic regression to convergence, and return the intercept and feature coefficients."""
    weights = fit_logistic_weights(
        _read_standardised_reports(spark, data_dir).filter(is_inspected()), FEATURES
    )
    return create_small_df(spark, list(weights.items()), "term string, weight double")


def autoencoder_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder on the inspected reports, and return every report's reconstruction and MSE."""
    reports = get_priced_reports(read_table(spark, data_dir, "coded_reports"))
    scaler = Scaler.fit(reports.filter(is_inspected()), FEATURES)
    if not scaler.n_rows:
        return create_empty_df(
            spark,
            "row_id bigint, inputs array<double>, reconstruction array<double>, mse double",
        )
    features = (
        "row_id",
        "label",
        scaler.vector().alias("numbers"),
        array().cast("array<int>").alias("slots"),
    )
    shards = materialize_shards(
        reports.filter(is_inspected()).select(*features), scaler.n_rows, "row_id"
    )
    examples = (
        ensure_min_partitions(reports)
        .select(*features)
        .withColumn("inputs", col("numbers"))
    )
    reconstructed = (
        Autoencoder().fit(shards, len(FEATURES)).reconstruct(examples, "reconstruction")
    )
    mse = array_mean(
        zip_with("inputs", "reconstruction", lambda a, b: (a - b) * (a - b))
    )
    return reconstructed.select("row_id", "inputs", "reconstruction", mse.alias("mse"))


def _read_standardised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = get_usable_reports(read_table(spark, data_dir, "coded_reports"))
    return Scaler.fit(reports.filter(is_inspected()), SCALED_COLUMNS).transform(reports)
