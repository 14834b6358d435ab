"""Incrementally update forecast inputs from a stream of series revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditcast.operators.series import SERIES_KEY, WindowShape, get_latest_inputs
from auditcast.operators.updates import SeriesSummary, StoredSeries
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table, stream_table
from auditcast.streaming.runner import FILES_PER_BATCH, for_each_batch


def stream_latest_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_in: int = WindowShape.n_in,
) -> DataFrame:
    """Maintain the last ``n_in`` readings per series in ``latest_windows``, handling late and duplicate revisions.

    The full history is kept in ``series_points`` because an older reading enters the window when a recent one is
    retracted. Each batch recomputes only the affected series; any that become too short are stored with null inputs.
    """
    outputs = Outputs(spark, output_dir)
    summary = SeriesSummary(
        "latest_windows", SERIES_KEY, lambda points: get_latest_inputs(points, n_in)
    )
    series_store = StoredSeries(
        outputs, read_table(spark, data_dir, "series_points"), summary
    )
    revisions = stream_table(spark, data_dir, "series_revisions", files_per_batch)
    for_each_batch(
        revisions,
        outputs,
        summary.name,
        lambda batch, _: series_store.apply_revisions(batch),
    )
    return (
        series_store.summaries.read()
        .filter(col("inputs").isNotNull())
        .select(*SERIES_KEY, "last_yr", "inputs")
    )
