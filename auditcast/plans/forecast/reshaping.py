"""Ingest, validate and reshape yearly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from auditcast.functions.values import finite_or_null, is_finite
from auditcast.operators import series
from auditcast.operators.series import POINT_KEY, SERIES_KEY, WindowShape
from auditcast.runtime import stage
from auditcast.sources import series_files
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table


def ingest_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide CSV files with one column per series into a long table.

    Writes the result to ``readings``, and rejected files and lines to ``quarantine`` with a reason.
    """
    return _ingest(
        read_table(spark, data_dir, "series_files"), Outputs(spark, output_dir)
    )


def ingest_series_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`ingest_series_files`, but read a directory of CSV files whose headers may differ."""
    return _ingest(
        series_files.read_series_files(spark, data_dir), Outputs(spark, output_dir)
    )


def series_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for duplicates, missing values and years, constant values and coverage of its panel's years."""
    points = read_table(spark, data_dir, "series_points")
    point_counts = points.groupBy(
        *POINT_KEY, finite_or_null("reading").alias("reading")
    ).count()
    observed_yr = when(col("reading").isNotNull(), col("yr"))
    series_stats = point_counts.groupBy(*SERIES_KEY).agg(
        F.sum(col("count") - 1).alias("n_repeats"),
        count("reading").alias("n_points"),
        count_if(col("reading").isNull()).alias("n_blank"),
        F.min(observed_yr).alias("first_yr"),
        F.max(observed_yr).alias("last_yr"),
        (
            F.max(observed_yr).cast("bigint")
            - F.min(observed_yr)
            + 1
            - count("reading")
        ).alias("n_missing"),
        (F.min("reading") == F.max("reading")).alias("is_constant"),
    )
    panel_stats = (
        points.filter(is_finite("reading"))
        .groupBy("panel_id")
        .agg(count_distinct("yr").alias("n_yrs"))
    )
    covers_panel = when(col("n_points") > 0, col("n_points") == col("n_yrs"))
    return (
        series_stats.join(panel_stats, "panel_id", "left")
        .withColumn("covers_panel", covers_panel)
        .drop("n_yrs")
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the years and readings of each requested series, flagging unknown panels and series in ``status``."""
    points = read_table(spark, data_dir, "series_points")
    panels = points.select("panel_id").distinct().withColumn("known_panel", lit(True))
    status = (
        when(col("known_panel").isNull(), "unknown_panel")
        .when(col("yrs").isNull(), "unknown_series")
        .otherwise("ok")
    )
    return (
        read_table(spark, data_dir, "series_requests")
        .join(panels, "panel_id", "left")
        .join(series.build_histories(points), list(SERIES_KEY), "left")
        .select("request_id", status.alias("status"), "yrs", "readings")
    )


def chrono_split(
    spark: SparkSession, data_dir: str, n_in: int = WindowShape.n_in
) -> DataFrame:
    """Split each series chronologically 80/20 into training and validation, flagging points in validation windows."""
    return series.with_time_split(
        read_table(spark, data_dir, "series_points"), context=n_in + 1
    )


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each panel's series into one vector per year, sorted by series name in code point order."""
    return series.build_panel_vectors(read_table(spark, data_dir, "series_points"))


def sliding_windows(
    spark: SparkSession,
    data_dir: str,
    n_in: int = WindowShape.n_in,
    n_out: int = WindowShape.n_out,
) -> DataFrame:
    """Build sliding windows of ``n_in`` inputs followed by ``n_out`` targets for each series."""
    points = series.get_finite_points(read_table(spark, data_dir, "series_points"))
    return series.build_supervised_windows(
        points, SERIES_KEY, "reading", WindowShape(n_in, n_out)
    )


def sliding_windows_multi(
    spark: SparkSession,
    data_dir: str,
    n_in: int = WindowShape.n_in,
    n_out: int = WindowShape.n_out,
) -> DataFrame:
    """Build multivariate sliding windows per panel, using the years in which all its series have a reading."""
    return series.build_panel_windows(
        read_table(spark, data_dir, "series_points"), WindowShape(n_in, n_out)
    )


def latest_window(
    spark: SparkSession, data_dir: str, n_in: int = WindowShape.n_in
) -> DataFrame:
    """Return the last ``n_in`` points of each series as the input for its next forecast."""
    latest = series.get_latest_inputs(
        read_table(spark, data_dir, "series_points"), n_in
    )
    return latest.filter(col("inputs").isNotNull())


def _ingest(files: DataFrame, outputs: Outputs) -> DataFrame:
    lines = stage(series_files.parse_series_lines(files))
    stored = outputs.write(
        readings=series_files.unpivot_readings(lines),
        quarantine=series_files.get_rejections(lines),
    )
    return stored["readings"]
