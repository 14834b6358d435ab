"""Upsert inspection verdicts and series revisions into stored tables.

Each stored row records the timestamp and ID of its last change, and is only overwritten by a newer change,
so batches can arrive out of order or be replayed. Base tables may grow between runs; new rows are inserted first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from auditcast.functions.values import finite_or_null, is_inspected
from auditcast.operators.series import POINT_KEY, get_finite_points
from auditcast.runtime import materialize
from auditcast.sources.store import KeyedTable, Outputs

VERDICT_ORDER = ("inspected_at", "inspection_id")
REVISION_ORDER = ("issued_at", "revision_id")
PANELS_PER_RANGE = 1 << 16


def get_latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return the latest ``ok`` or ``fraud`` verdict per report. Also supports streaming DataFrames."""
    return _latest(
        inspections.filter(is_inspected("verdict")),
        ["row_id"],
        VERDICT_ORDER,
        "verdict",
    )


def get_rejected_verdicts(inspections: DataFrame, reports: DataFrame) -> DataFrame:
    """Return inspections that have an invalid verdict or an unknown report, with a ``reason`` column."""
    inspections = inspections.distinct()
    known_reports = reports.select("row_id", lit(True).alias("known"))
    unmatched_reason = when(col("known").isNull(), "unknown_report")
    reason = when(is_inspected("verdict"), unmatched_reason).otherwise(
        "invalid_verdict"
    )
    validated = inspections.join(known_reports, "row_id", "left").withColumn(
        "reason", reason
    )
    return validated.filter(col("reason").isNotNull()).select(
        *inspections.columns, "reason"
    )


def sync_stored_reports(outputs: Outputs, reports: DataFrame) -> KeyedTable:
    """Insert missing ``reports`` into the stored table and return it. ``old_insp`` preserves the original label."""
    initial_rows = reports.withColumns(
        {
            "old_insp": col("insp"),
            "inspected_at": lit(None).cast("timestamp"),
            "inspection_id": lit(None).cast("bigint"),
        }
    )
    return outputs.seeded("reports", ["row_id"], initial_rows)


def apply_verdicts(table: KeyedTable, inspections: DataFrame) -> None:
    """Update the labels of stored reports that have a newer verdict in ``inspections``."""
    verdicts = get_latest_verdicts(inspections).withColumnRenamed("verdict", "insp")
    table.upsert(_apply_newer_changes(table, verdicts, VERDICT_ORDER, "inner"))


@dataclass(frozen=True)
class SeriesSummary:
    """Definition of a summary table ``name``, where ``compute`` aggregates the points into one row per ``key``."""

    name: str
    key: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]


class StoredSeries:
    """A stored copy of the series table, with an optional summary that is refreshed on every change.

    Attributes:
        cells: The stored points. ``original`` flags those present in the base table. A deleted point is kept as a
            tombstone with a null reading, so that an older revision can't restore it.
        summaries: The summary table, if one is configured.
    """

    def __init__(
        self, outputs: Outputs, points: DataFrame, summary: SeriesSummary | None = None
    ):
        null_version = {
            "issued_at": lit(None).cast("timestamp"),
            "revision_id": lit(None).cast("bigint"),
        }
        base = get_finite_points(points).withColumns(
            {"original": lit(True), **null_version}
        )
        self.cells = outputs.keyed(
            "series_points", POINT_KEY, base.schema, PANELS_PER_RANGE
        )
        self._summary = summary
        if is_initial_load := not self.cells.exists():
            self.cells.write(base)
        if summary:
            full_summary = summary.compute(self.cells.read())
            self.summaries = outputs.keyed(
                summary.name, summary.key, full_summary.schema, PANELS_PER_RANGE
            )
            if not self.summaries.exists():
                self.summaries.write(full_summary)
        if (
            not is_initial_load
            and not (new_points := materialize(self._unseen(base))).isEmpty()
        ):
            self._commit(new_points)

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Update, insert or soft-delete the points that have a newer version in ``revisions``."""
        changes = _latest(
            revisions.withColumn("reading", finite_or_null("reading")),
            POINT_KEY,
            REVISION_ORDER,
            "reading",
        )
        self._commit(
            _apply_newer_changes(self.cells, changes, REVISION_ORDER, "right").fillna(
                {"original": False}
            )
        )

    def _unseen(self, base: DataFrame) -> DataFrame:
        """Return points newly added to the base table. Any already inserted by a revision keep that revision."""
        stored = self.cells.read().select(
            *POINT_KEY, struct(*base.columns).alias("stored")
        )
        new_points = base.join(stored, list(POINT_KEY), "left").filter(
            ~col("stored.original").eqNullSafe(True)
        )
        point = coalesce("stored", struct(*base.columns)).withField(
            "original", lit(True)
        )
        return new_points.select(point.alias("cell")).select("cell.*")

    def _commit(self, changes: DataFrame) -> None:
        """Upsert the summary before the points, so a retry after a failure in between detects the same changes."""
        if self._summary:
            changes = materialize(changes)
            affected_points = self.cells.matching(
                changes.select(*self._summary.key).distinct()
            )
            self.summaries.upsert(
                self._summary.compute(self.cells.overlay(affected_points, changes))
            )
        self.cells.upsert(changes)


def _latest(
    changes: DataFrame, key: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    return (
        changes.groupBy(*key)
        .agg(F.max(struct(*order, value_col)).alias("latest"))
        .select(*key, "latest.*")
    )


def _apply_newer_changes(
    table: KeyedTable, changes: DataFrame, order: Sequence[str], how: str
) -> DataFrame:
    """Return the rows to upsert, applying only the ``changes`` that are newer than the stored version."""
    changes, update_cols = materialize(changes), changes.drop(*table.key).columns
    matched = table.matching(changes.select(*table.key))
    joined = matched.join(
        changes.select(*table.key, struct(*update_cols).alias("change")), table.key, how
    )
    return joined.filter(_is_newer(order)).withColumns(
        {name: col("change")[name] for name in update_cols}
    )


def _is_newer(order: Sequence[str]) -> Column:
    incoming_version = struct(*(col("change")[name].alias(name) for name in order))
    return col(order[0]).isNull() | (incoming_version > struct(*order))
