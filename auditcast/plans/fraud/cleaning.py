"""Ingest report files and build the cleaned reports table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from auditcast.operators.encoding import Vocabulary
from auditcast.operators.imputation import clean, fill_within_product, has_keys
from auditcast.runtime import stage
from auditcast.sources.report_files import (
    REPORT_FIELDS,
    parse_report_lines,
    read_report_lines,
)
from auditcast.sources.store import Outputs
from auditcast.sources.tables import SCHEMAS, read_validated_reports, read_table


def ingest_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse report CSV lines, returning a status for each line and typed fields for the valid ones.

    Writes valid lines to ``reports`` and the rest, with their raw text, to ``quarantine``.
    """
    return _ingest(
        read_table(spark, data_dir, "report_lines"), Outputs(spark, output_dir)
    )


def ingest_report_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`ingest_report_files`, but read a directory of CSV files with headers."""
    return _ingest(read_report_lines(spark, data_dir), Outputs(spark, output_dir))


def label_encode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode sellers and products in code point order, and count the reports for each."""
    return Vocabulary.fit(read_table(spark, data_dir, "reports")).codes


def clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the raw reports' seller and product keys and impute missing values from the five nearest neighbours.

    Writes the result to ``cleaned`` as CSV, and reports missing a seller or product to ``quarantine``.
    """
    reports = read_validated_reports(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outputs["quarantine"].write(
        reports.filter(~has_keys()).withColumn("reason", lit("null_key"))
    )
    cleaned = stage(clean(reports))
    outputs["cleaned"].write_csv(cleaned)
    return cleaned


def impute_within_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing quantity or value from the five reports of the same product nearest in the other column."""
    return fill_within_product(read_table(spark, data_dir, "reports"))


def read_cleaned_reports(outputs: Outputs) -> DataFrame:
    """Read the stored ``cleaned`` table with the schema that the classifier jobs expect."""
    return outputs["cleaned"].read_csv(SCHEMAS["coded_reports"])


def _ingest(lines: DataFrame, outputs: Outputs) -> DataFrame:
    parsed = outputs["parsed_lines"].write(parse_report_lines(lines))
    is_valid = col("status") == "ok"
    outputs.write(
        reports=parsed.filter(is_valid).select(
            col("line_id").alias("row_id"), *REPORT_FIELDS
        ),
        quarantine=parsed.filter(~is_valid).drop(*REPORT_FIELDS),
    )
    return parsed.select("line_id", "file_name", "status", *REPORT_FIELDS)
