"""Standalone jobs for each preprocessing step between cleaning and classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from auditcast.functions.values import (
    fraud_label,
    is_finite,
    is_inspected,
    is_uninspected,
    truncate_to_integer,
    unit_price,
)
from auditcast.operators.encoding import KEYS, Vocabulary
from auditcast.operators.features import (
    SCALED_COLUMNS,
    FeatureModel,
    FeatureOptions,
    get_usable_reports,
)
from auditcast.operators.imputation import with_gaps_as_null
from auditcast.operators.oversampling import balance_classes
from auditcast.operators.scaling import Scaler
from auditcast.operators.splits import holdout_cohort, with_folds
from auditcast.sources.tables import read_table


def partition_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned report to the labelled, scoring or rejected cohort, with integer keys and unit price."""
    cohort = (
        when(is_inspected(), "labelled")
        .when(is_uninspected(), "scoring")
        .otherwise("rejected")
    )
    return read_table(spark, data_dir, "coded_reports").select(
        "row_id",
        cohort.alias("cohort"),
        fraud_label().alias("label"),
        *(truncate_to_integer(key).alias(key) for key in KEYS),
        unit_price().alias("price"),
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise quantity, value and unit price of all raw reports. Missing values remain null."""
    reports = with_gaps_as_null(read_table(spark, data_dir, "reports")).withColumn(
        "price", unit_price()
    )
    scaler = Scaler.fit(reports, SCALED_COLUMNS)
    return reports.select(
        "row_id", *(scaler.scaled(name).alias(f"{name}_z") for name in SCALED_COLUMNS)
    )


def fraud_features(
    spark: SparkSession, data_dir: str, pair_means: bool = True, poly: bool = True
) -> DataFrame:
    """Build a feature table for labelled and uninspected reports, fitting statistics on labelled reports only."""
    reports = get_usable_reports(read_table(spark, data_dir, "coded_reports"))
    options = FeatureOptions(pair_means=pair_means, poly=poly)
    model = FeatureModel.fit(reports.filter(is_inspected()), options)
    features = model.transform(reports).select(
        "row_id", "label", *options.number_columns
    )
    return features.filter(lit(model.scaler.n_rows > 0))


def one_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot key indices for labelled and uninspected reports, fitting the vocabulary on labelled reports."""
    reports = (
        read_table(spark, data_dir, "coded_reports")
        .filter(
            (is_inspected() | is_uninspected()) & is_finite("id") & is_finite("prod")
        )
        .withColumns({key: truncate_to_integer(key) for key in KEYS})
    )
    vocabulary = Vocabulary.fit(reports.filter(is_inspected()))
    width = lit(vocabulary.width).cast("bigint").alias("width")
    return vocabulary.with_slots(reports).select(
        "row_id", "id_slot", "prod_slot", width
    )


def holdout_split(
    spark: SparkSession, data_dir: str, valid_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Create a reproducible random holdout split of the labelled reports, with an exact validation fraction."""
    labels = _read_labels(spark, data_dir)
    return labels.withColumn("cohort", holdout_cohort(labels, valid_share, seed))


def stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    n_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign the labelled reports to folds for repeated stratified k-fold cross-validation."""
    folds = with_folds(_read_labels(spark, data_dir), n_folds, n_repeats, seed)
    return folds.select("row_id", "repeat_no", "label", "fold")


def smote_oversample(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2
) -> DataFrame:
    """Balance the labelled reports with SMOTE, interpolating between minority samples and their nearest neighbours."""
    reports = get_usable_reports(read_table(spark, data_dir, "coded_reports")).filter(
        is_inspected()
    )
    options = FeatureOptions()
    balanced, _ = balance_classes(
        FeatureModel.fit(reports, options).examples(reports), k, seed
    )
    features = (
        col("numbers")[i].alias(name) for i, name in enumerate(options.number_columns)
    )
    return balanced.select("row_id", "copy_no", "neighbor_id", "u", "label", *features)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    inspected = read_table(spark, data_dir, "coded_reports").filter(is_inspected())
    return inspected.select("row_id", fraud_label().alias("label"))
