"""Read report CSV files, parsing each line independently so that a malformed line cannot affect others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    when,
)

from auditcast.functions.values import parse_decimal
from auditcast.operators.ordering import with_exclusive_prefix_sums
from auditcast.runtime import stage

# Field names and types, in CSV column order.
REPORT_FIELDS = {
    "id": "string",
    "prod": "string",
    "quant": "double",
    "val": "double",
    "insp": "string",
}
# Strings that upstream exporters use for missing values.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

# Matches one RFC 4180 field and its trailing comma, anchored to the end of the previous match. Spark's CSV
# reader silently repairs invalid quoting, so it can't identify the lines to quarantine.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'


def read_report_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of a directory's CSV files as ``line_id, file_name, line_no, line_text``.

    Large files are read in parallel splits; line numbers are offset by the line counts of the preceding splits.
    """
    raw_lines = spark.read.text(input_dir, lineSep="\n", pathGlobFilter="*.csv")
    lines = stage(
        raw_lines.select(
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("arrival"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("path", "split").agg(
        F.min("arrival").alias("first"), count("*").alias("size")
    )
    splits = with_exclusive_prefix_sums(
        splits, [], ["path", "split"], {"before_split": col("size")}
    )
    splits = splits.withColumn(
        "before_file", F.min("before_split").over(Window.partitionBy("path"))
    )
    line_id = col("before_split") + col("arrival") - col("first") + 1
    return lines.join(splits, ["path", "split"]).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("before_file")).cast("int").alias("line_no"),
        "line_text",
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``status`` and the typed fields, which are null unless the status is ``ok``.

    The other statuses are ``blank``, ``malformed`` (invalid quoting or wrong field count) and
    ``bad_number``.
    """
    record = col("_record")
    fields = col("_fields")
    tokenized = (
        lines.filter(col("line_no") != 1)
        .withColumn("_record", regexp_replace("line_text", r"\r\z", ""))
        .withColumn(
            "_fields",
            regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1),
        )
        .withColumns(
            {
                f"_{name}": _unquote(get(fields, i))
                for i, name in enumerate(REPORT_FIELDS)
            }
        )
    )
    raw_cols = {name: col(f"_{name}") for name in REPORT_FIELDS}
    numeric_fields = [
        name for name, dtype in REPORT_FIELDS.items() if dtype == "double"
    ]
    parsed = tokenized.withColumns(
        raw_cols
        | {name: parse_decimal(trim(raw_cols[name])) for name in numeric_fields}
    )
    status = (
        when(record.isNull() | (record == ""), "blank")
        .when(
            (size(fields) != len(REPORT_FIELDS)) | (array_join(fields, ",") != record),
            "malformed",
        )
        .when(
            greatest(
                *(
                    raw_cols[name].isNotNull() & col(name).isNull()
                    for name in numeric_fields
                )
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    value_cols = (
        when(col("status") == "ok", col(name)).alias(name) for name in REPORT_FIELDS
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *value_cols
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unescaped).otherwise(field)
    return when(~text.isin(*NULL_MARKERS), text)
