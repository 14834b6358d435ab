"""Incrementally update the stored series and their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, inline, struct, when

from auditcast.models import var
from auditcast.operators.series import POINT_KEY, build_histories
from auditcast.operators.updates import SeriesSummary, StoredSeries
from auditcast.plans.forecast.forecasters import HORIZON
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table


def merge_series_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into ``series_points``, a stored copy of the series.

    Returns the non-deleted points, each marked as kept, updated or inserted.
    """
    stored = StoredSeries(
        Outputs(spark, output_dir), read_table(spark, data_dir, "series_points")
    )
    stored.apply_revisions(read_table(spark, data_dir, "series_revisions"))
    outcome = (
        when(col("revision_id").isNull(), "kept")
        .when(col("original"), "updated")
        .otherwise("inserted")
    )
    active_points = stored.cells.read().dropna(subset="reading")
    return active_points.select(
        *POINT_KEY, "reading", "revision_id", outcome.alias("outcome")
    )


def refresh_var_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Apply the revisions, then refit only the affected panels and upsert their ``forecasts``.

    The first run starts by forecasting the unrevised series. The stored table has one row per panel, whose
    ``steps`` array is null if the panel can no longer be fitted.
    """
    summary = SeriesSummary(
        "forecasts", ["panel_id"], lambda points: _forecast_panels(points, horizon)
    )
    stored = StoredSeries(
        Outputs(spark, output_dir),
        read_table(spark, data_dir, "series_points"),
        summary,
    )
    stored.apply_revisions(read_table(spark, data_dir, "series_revisions"))
    return stored.summaries.read().select("panel_id", inline("steps"), "refreshed")


def _forecast_panels(points: DataFrame, horizon: int) -> DataFrame:
    forecasts = var.future(
        var.fit(var.panels(build_histories(points)), col("n_years")), horizon
    )
    steps = forecasts.groupBy("panel_id").agg(
        collect_list(struct("series", "step", "yr", "forecast")).alias("steps")
    )
    panels = points.groupBy("panel_id").agg(
        (count("revision_id") > 0).alias("refreshed")
    )
    return panels.join(steps, "panel_id", "left")
