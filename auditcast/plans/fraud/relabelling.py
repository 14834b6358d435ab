"""Incrementally update the labels of stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditcast.operators.updates import (
    apply_verdicts,
    get_rejected_verdicts,
    sync_stored_reports,
)
from auditcast.sources.store import Outputs
from auditcast.sources.tables import read_table


def merge_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newer verdicts into the stored ``reports`` table, and return each report's original and current label.

    Invalid verdicts and verdicts for unknown reports are written to ``quarantine`` and retried on
    later runs, since their reports may arrive late.
    """
    outputs = Outputs(spark, output_dir)
    inspections = read_table(spark, data_dir, "inspections")
    table = sync_stored_reports(outputs, read_table(spark, data_dir, "reports"))
    if outputs["quarantine"].exists():
        inspections = inspections.unionByName(
            outputs["quarantine"].read().drop("reason")
        )
    apply_verdicts(table, inspections)
    outputs["quarantine"].write(
        get_rejected_verdicts(inspections, table.matching(inspections.select("row_id")))
    )
    return table.read().select("row_id", "old_insp", "insp", "inspection_id")
