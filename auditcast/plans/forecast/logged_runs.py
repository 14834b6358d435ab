"""Evaluate and publish forecasts logged by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    from_json,
    size,
    struct,
    to_json,
    try_divide,
)

from auditcast.functions.forecast_metrics import error_aggregates, percent_text
from auditcast.functions.values import is_finite
from auditcast.operators.forecast_logs import (
    EVALUATE,
    FORECASTER_KEY,
    PREDICT,
    explode_forecasts,
    get_latest_runs,
    with_actuals,
    with_distance_to_all_forecasts,
)
from auditcast.operators.series import SERIES_KEY, build_year_vectors
from auditcast.runtime import materialize
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table

# CSV doesn't support arrays, so these two columns are serialised as JSON in the published table.
_LIST_COLUMNS = {"series_names": "array<string>", "forecasts": "array<double>"}
_PUBLISHED_COLUMNS = (
    "model_name string, panel_id bigint, yr int, series_names string, forecasts string"
)


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, forecast, actual value and residual for each step of every evaluation run."""
    runs = read_table(spark, data_dir, "forecast_runs").filter(
        col("run_kind") == EVALUATE
    )
    pairs = with_actuals(
        explode_forecasts(runs), read_table(spark, data_dir, "series_points"), "left"
    )
    residual = (col("actual") - col("forecast")).alias("residual")
    return pairs.select("run_id", "step", "yr", "forecast", "actual", residual)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE for the latest evaluation run per model and series.

    ``mape_all_pairs`` compares every actual with every forecast in the run, regardless of year.
    """
    pairs = with_distance_to_all_forecasts(
        _read_latest_forecast_pairs(spark, data_dir), FORECASTER_KEY
    )
    errors = pairs.groupBy(*FORECASTER_KEY).agg(
        count("*").cast("int").alias("n_pairs"),
        *error_aggregates("actual", "forecast"),
        (100 * avg(try_divide("mean_distance", F.abs("actual")))).alias(
            "mape_all_pairs"
        ),
    )
    return errors.withColumn("mape_text", percent_text("mape"))


def logged_champion_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 2
) -> DataFrame:
    """For each series, publish the predictions of the model whose latest evaluation has the lowest RMSE.

    Only models with ``horizon`` finite predictions are eligible. Writes the result to ``forecasts`` as CSV.
    """
    errors = (
        _read_latest_forecast_pairs(spark, data_dir)
        .groupBy(*FORECASTER_KEY)
        .agg(*error_aggregates("actual", "forecast"))
    )
    predictions = (
        get_latest_runs(read_table(spark, data_dir, "forecast_runs"), PREDICT)
        .withColumn("forecasts", F.slice("forecasts", 1, horizon))
        .filter(size(F.filter("forecasts", is_finite)) == horizon)
    )
    # Round to nine significant digits so that floating-point summation order doesn't break ties between models.
    rounded_rmse = format_string("%.8e", "rmse").cast("double")
    candidate = struct(
        rounded_rmse,
        "model_name",
        col("rmse").alias("rmse_val"),
        "origin_yr",
        "forecasts",
    )
    best_models = (
        errors.join(predictions, list(FORECASTER_KEY))
        .groupBy(*SERIES_KEY)
        .agg(F.min(candidate).alias("best"))
    )
    steps = explode_forecasts(best_models.select(*SERIES_KEY, "best.*"))
    champion_forecasts = materialize(
        steps.select(*SERIES_KEY, "step", "yr", "model_name", "rmse_val", "forecast")
    )
    Outputs(spark, output_dir).write_csv(forecasts=champion_forecasts)
    return champion_forecasts


def publish_forecast_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape each model's latest predictions into one vector per panel and year, and publish them as CSV.

    Returns ``forecast_table`` as read back from storage. A rerun overwrites it.
    """
    runs = get_latest_runs(read_table(spark, data_dir, "forecast_runs"), PREDICT)
    table = build_year_vectors(
        explode_forecasts(runs), runs, ["model_name", "panel_id"], "forecast"
    )
    outputs = Outputs(spark, output_dir)
    outputs.write_csv(
        forecast_table=table.withColumns(
            {name: to_json(name) for name in _LIST_COLUMNS}
        )
    )
    return read_forecast_table(outputs)


def read_forecast_table(outputs: Outputs) -> DataFrame:
    """Read the table most recently written by :func:`publish_forecast_table`."""
    published = outputs["forecast_table"].read_csv(_PUBLISHED_COLUMNS)
    return published.withColumns(
        {name: from_json(name, schema) for name, schema in _LIST_COLUMNS.items()}
    )


def _read_latest_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = get_latest_runs(read_table(spark, data_dir, "forecast_runs"), EVALUATE)
    return with_actuals(
        explode_forecasts(runs), read_table(spark, data_dir, "series_points")
    )
