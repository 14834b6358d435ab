"""Read wide yearly CSV files (a ``Year`` column plus one column per series) and unpivot them to long format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from auditcast.functions.values import parse_decimal

YEAR_HEADER = "Year"


def read_series_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files as ``file_id, file_name, csv_text``. Each file is one panel with its own header.

    The ID is a hash of the file name, so it is stable when other files are added.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(input_dir)
    )
    file_name = substring_index("path", "/", -1)
    text = make_valid_utf8(col("content").cast("string"))
    return files.select(
        xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        text.alias("csv_text"),
    )


def parse_series_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``cells``, the header's series ``names`` and any rejection ``reason``.

    A rejected file produces a single row instead, for line 1.
    """
    content = regexp_replace(coalesce("csv_text", lit("")), r"\A\uFEFF|\r?\n\z", "")
    header = col("header")
    series_names = col("names")
    cells = col("cells")
    file_error = (
        when(col("lines") == array(lit("")), "empty_file")
        .when(header[0] != YEAR_HEADER, "no_year_column")
        .when(size(series_names) == 0, "no_series")
        .when(array_contains(series_names, ""), "unnamed_series")
        .when(
            size(array_distinct(series_names)) < size(series_names), "repeated_series"
        )
    )
    line_error = when(size(cells) != size(header), "wrong_cell_count").when(
        ~cells[0].rlike(r"\A[0-9]{1,4}\z"), "bad_year"
    )
    is_valid_file = col("file_problem").isNull()
    return (
        files.withColumn("lines", split(content, r"\r?\n"))
        .withColumn("header", split(col("lines")[0], ","))
        .withColumn("names", F.slice(header, 2, size(header)))
        .withColumn("file_problem", file_error)
        .select("*", posexplode("lines").alias("position", "line_text"))
        .filter(is_valid_file == (col("position") > 0))
        .withColumn("cells", split("line_text", ","))
        .select(
            "file_id",
            "file_name",
            (col("position") + 1).alias("line_no"),
            "line_text",
            "names",
            "cells",
            coalesce("file_problem", line_error).alias("reason"),
        )
    )


def unpivot_readings(lines: DataFrame) -> DataFrame:
    """Unpivot the last valid line per file and year into ``file_id, series, yr, column_no, reading``."""
    latest_lines = (
        lines.filter(col("reason").isNull())
        .groupBy("file_id", col("cells")[0].cast("int").alias("yr"))
        .agg(max_by(struct("names", "cells"), "line_no").alias("line"))
    )
    column_no = col("position") + 1
    return latest_lines.select(
        "*", posexplode("line.names").alias("position", "series")
    ).select(
        "file_id",
        "series",
        "yr",
        column_no.alias("column_no"),
        parse_decimal(col("line.cells")[column_no]).alias("reading"),
    )


def get_rejections(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reasons."""
    return lines.filter(col("reason").isNotNull()).drop("names", "cells")
