"""Transformations for runs submitted by external forecasters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, row_number, stack

from auditcast.functions.values import is_finite
from auditcast.operators.series import POINT_KEY, SERIES_KEY, get_finite_points

EVALUATE, PREDICT = "evaluate", "predict"
FORECASTER_KEY = ("model_name", *SERIES_KEY)


def get_latest_runs(runs: DataFrame, run_kind: str) -> DataFrame:
    """Return the latest run of ``run_kind`` per model and series. Spark drops older runs before the shuffle."""
    latest_first = Window.partitionBy(*FORECASTER_KEY).orderBy(desc("run_id"))
    ranked_df = runs.filter(col("run_kind") == run_kind).withColumn(
        "age", row_number().over(latest_first)
    )
    return ranked_df.filter(col("age") == 1).drop("age")


def explode_forecasts(runs: DataFrame) -> DataFrame:
    """Explode ``forecasts`` into one ``step, yr, forecast`` row per finite element, counting from ``origin_yr``."""
    step = col("position") + 1
    return (
        runs.select("*", posexplode("forecasts").alias("position", "forecast"))
        .filter(is_finite("forecast"))
        .withColumns({"step": step, "yr": col("origin_yr") + step})
        .drop("forecasts", "position")
    )


def with_actuals(
    forecasts: DataFrame, points: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast to the ``actual`` reading for its series and year."""
    return forecasts.join(
        get_finite_points(points).withColumnRenamed("reading", "actual"),
        list(POINT_KEY),
        how,
    )


def with_distance_to_all_forecasts(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``mean_distance``: the mean absolute difference between a row's ``actual`` and all forecasts in its group.

    Uses cumulative sums over actuals and forecasts sorted together, which avoids a self-join.
    """
    group_window = Window.partitionBy(*group_cols)
    stack_expr = stack(lit(2), lit(0), "actual", lit(1), "forecast").alias(
        "is_forecast", "value"
    )
    # Subtract the group's minimum forecast to keep the sums small when readings are large.
    stacked_df = df.select("*", stack_expr).withColumn(
        "value", col("value") - F.min("forecast").over(group_window)
    )
    value = col("value")
    is_forecast = col("is_forecast")
    cumulative_window = group_window.orderBy("value")
    n_all, n_below = (
        F.sum(is_forecast).over(window) for window in (group_window, cumulative_window)
    )
    sum_all, sum_below = (
        F.sum(is_forecast * value).over(window)
        for window in (group_window, cumulative_window)
    )
    total_distance = (value * n_below - sum_below) + (
        sum_all - sum_below - value * (n_all - n_below)
    )
    distances_df = stacked_df.withColumn("mean_distance", total_distance / n_all)
    return distances_df.filter(is_forecast == 0).drop("is_forecast", "value")
