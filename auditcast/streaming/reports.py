"""Streaming jobs that clean, score and aggregate incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from auditcast.functions.values import (
    FRAUD,
    OK,
    UNINSPECTED,
    finite_or_null,
    fraud_label,
    is_finite,
    is_missing,
    is_inspected,
    is_uninspected,
    unit_price,
    utc_date,
)
from auditcast.models import naive_bayes
from auditcast.operators.encoding import KEYS, Vocabulary
from auditcast.operators.imputation import (
    MEASURES,
    has_keys,
    knn_impute,
    with_gaps_as_null,
)
from auditcast.runtime import stage
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table, stream_table
from auditcast.streaming.runner import (
    FILES_PER_BATCH,
    append_rows,
    for_each_batch,
    upsert_aggregates,
)


def stream_clean_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Encode incoming uninspected reports, impute their missing values and append them to ``cleaned``.

    The first run builds and saves the ``vocabulary`` and imputation ``donors`` from the complete inspected reports.
    Out-of-vocabulary keys are encoded as null.
    """
    outputs = Outputs(spark, output_dir)
    columns = ("row_id", *KEYS, *MEASURES)
    is_donor = is_inspected() & has_keys() & is_finite("quant") & is_finite("val")
    inspected = read_table(spark, data_dir, "reports").filter(is_donor).select(*columns)
    vocabulary = Vocabulary.from_codes(
        outputs["vocabulary"].read_or_write(lambda: Vocabulary.fit(inspected).codes)
    )
    donors = outputs["donors"].read_or_write(lambda: vocabulary.encode(inspected))
    cleaned_table = outputs.appended("cleaned", donors.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        encoded = stage(vocabulary.encode(with_gaps_as_null(batch)))
        cleaned_table.append(knn_impute(encoded, donors), batch_id)

    report_stream = stream_table(spark, data_dir, "reports", files_per_batch).filter(
        is_uninspected()
    )
    for_each_batch(report_stream.select(*columns), outputs, "cleaned", process_batch)
    return cleaned_table.read()


def stream_score_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming uninspected reports and append the results to ``predictions``.

    The first run fits naive Bayes on the inspected reports' numeric features and saves it as ``model``. Reports
    without a unit price get null predictions.
    """
    outputs = Outputs(spark, output_dir)
    features = [finite_or_null("quant"), finite_or_null("val"), unit_price()]
    inspected = read_table(spark, data_dir, "reports").filter(
        is_inspected() & unit_price().isNotNull()
    )
    labeled = inspected.withColumn("label", fraud_label())
    model = outputs["model"].read_or_write(
        lambda: naive_bayes.class_moments(labeled, features)
    )
    report_stream = stream_table(spark, data_dir, "reports", files_per_batch).filter(
        is_uninspected()
    )
    return append_rows(
        naive_bayes.classify(report_stream, model, features), outputs, "predictions"
    )


def stream_seller_product_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the mean quantity, value and unit price per seller and product in ``pair_means``."""
    report_stream = stream_table(spark, data_dir, "reports", files_per_batch).filter(
        has_keys()
    )
    means = report_stream.groupBy(*KEYS).agg(
        count("*").alias("n_reports"),
        avg(finite_or_null("quant")).alias("avg_quant"),
        avg(finite_or_null("val")).alias("avg_val"),
        avg(unit_price()).alias("avg_price"),
    )
    return upsert_aggregates(means, Outputs(spark, output_dir), "pair_means", KEYS)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain report counts per UTC day in ``daily_intake``: total, by label, and with missing values.

    There is no watermark, so late reports always count toward their event date. State is one row per day.
    """
    report_stream = stream_table(spark, data_dir, "reports", files_per_batch).dropna(
        subset="reported_at"
    )
    daily_counts = report_stream.groupBy(
        utc_date("reported_at").alias("report_day")
    ).agg(
        count("*").alias("n_reports"),
        *(
            count_if(col("insp") == label).alias(f"n_{label}")
            for label in (OK, FRAUD, UNINSPECTED)
        ),
        count_if(is_missing("quant") | is_missing("val")).alias("n_gaps"),
    )
    return upsert_aggregates(
        daily_counts, Outputs(spark, output_dir), "daily_intake", ["report_day"]
    )
