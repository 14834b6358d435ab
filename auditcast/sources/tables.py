"""Input table schemas and readers. Table ``t`` is the Parquet file or directory ``<data_dir>/t.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REPORT_COLUMNS = (
    "row_id bigint, id string, prod string, quant double, val double, insp string"
)

SCHEMAS = {
    "reports": f"{REPORT_COLUMNS}, reported_at timestamp",
    "report_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "coded_reports": "row_id bigint, id double, prod double, quant double, val double, insp string",
    "inspections": "inspection_id bigint, row_id bigint, verdict string, inspected_at timestamp",
    "candidate_models": "model_name string, threshold double",
    "model_scores": "row_id bigint, model_name string, cohort string, score double",
    "staged_scores": "row_id bigint, model_name string, cohort string, probs array<double>",
    "series_points": "panel_id bigint, series string, yr int, reading double",
    "series_files": "file_id bigint, file_name string, csv_text string",
    "series_revisions": "revision_id bigint, panel_id bigint, series string, yr int, reading double, "
    "issued_at timestamp",
    "forecast_runs": "run_id bigint, model_name string, panel_id bigint, series string, run_kind string, "
    "origin_yr int, forecasts array<double>",
    "series_requests": "request_id bigint, panel_id bigint, series string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports, validating the stored column names and types."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, "reports")), REPORT_COLUMNS
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    path_glob = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, raising ``ValueError`` if any is missing or has the wrong type."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise ValueError("Unexpected input columns: " + "; ".join(errors))
    return df.select(*expected)
