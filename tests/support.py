"""Helpers for writing input tables and comparing results."""

import math
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditcast.catalog import read_reference_sql
from auditcast.sources.tables import SCHEMAS, table_path


def write_tables(data_dir, **tables) -> str:
    """Append one Parquet file with the given rows to each named input table."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_cases_concurrently(func, cases) -> dict[object, Future]:
    """Run independent cases concurrently. Return one future per case so each test gets its own result or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def load(data_dir, name) -> pd.DataFrame:
    return pq.read_table(table_path(str(data_dir), name)).to_pandas()


def to_pandas(df, *sort_cols) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def run_sql(data_dir, sql) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_matches_sql(df, job, data_dir):
    assert_same_rows(
        df.toArrow().to_pylist(), run_sql(data_dir, read_reference_sql(job))
    )


def assert_same_frames(actual, expected):
    assert_same_rows(actual.toArrow().to_pylist(), expected.toArrow().to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict], tolerance=1e-9):
    """Assert that rows match, ignoring order. Rows are aligned by sorting on their non-float, non-list columns."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    key_cols = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float | list) for row in actual + expected)
    ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [repr(row[name]) for name in key_cols])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        ) or repr(actual) == repr(expected)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def get_usable_reports_pandas(reports: pd.DataFrame) -> pd.DataFrame:
    """Return the coded reports that are valid classifier input, with label and price added, sorted by row id."""
    numeric_features = reports[["id", "prod", "quant", "val"]]
    usable = reports[
        reports.insp.isin(["ok", "fraud", "unkn"])
        & np.isfinite(numeric_features).all(axis=1)
        & (reports.quant != 0)
    ]
    enriched = usable.assign(
        label=usable.insp.map({"ok": 0, "fraud": 1}), price=usable.val / usable.quant
    )
    return enriched.sort_values("row_id", ignore_index=True)


def standardise(values, fit_rows=None) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    fit_values = values if fit_rows is None else values[np.asarray(fit_rows)]
    return (values - fit_values.mean(axis=0)) / np.where(
        fit_values.std(axis=0) > 0, fit_values.std(axis=0), 1
    )


def dense(examples_df, n_slots) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples as a dense feature matrix and a label vector, sorted by row id."""
    rows = sorted(
        examples_df.toArrow().to_pylist(),
        key=lambda row: (row["row_id"], row.get("copy_no")),
    )
    indicators = np.zeros((len(rows), n_slots))
    for vector, row in zip(indicators, rows):
        vector[row["slots"]] += 1 - (row.get("u") or 0)
        vector[row.get("neighbor_slots") or []] += row.get("u") or 0
    return np.hstack([[row["numbers"] for row in rows], indicators]), np.array(
        [row["label"] for row in rows]
    )


def held_out_scores(model, data) -> np.ndarray:
    """Return the model's scores for the held-out examples, sorted by row id."""
    return to_pandas(model.score(data.held_out), "row_id").score.to_numpy()


def load_series(data_dir) -> dict[tuple[int, str], pd.Series]:
    """Load the finite readings of each series, indexed by year."""
    points = load(data_dir, "series_points").drop_duplicates()
    finite_points = points[np.isfinite(points.reading)].sort_values("yr")
    return {
        key: rows.set_index("yr").reading
        for key, rows in finite_points.groupby(["panel_id", "series"])
    }


def is_consecutive(years) -> bool:
    return years[-1] - years[0] + 1 == len(years)


def load_aligned_panels(data_dir) -> dict[int, pd.DataFrame]:
    """Load panels whose series cover the same consecutive years, with one row per year and one column per series."""
    series_by_panel = {}
    for (panel_id, name), readings in load_series(data_dir).items():
        series_by_panel.setdefault(panel_id, {})[name] = readings
    panels = {
        panel_id: pd.DataFrame(columns) for panel_id, columns in series_by_panel.items()
    }
    return {
        key: panel
        for key, panel in panels.items()
        if panel.notna().all(axis=None) and is_consecutive(panel.index)
    }


def compute_error_metrics(actuals, forecasts, suffix) -> dict:
    actuals, abs_errors = np.asarray(actuals), np.abs(np.subtract(actuals, forecasts))
    relative_errors = abs_errors[actuals != 0] / np.abs(actuals[actuals != 0])
    return {
        f"rmse_{suffix}": float(np.sqrt(np.mean(abs_errors**2))),
        f"mae_{suffix}": float(abs_errors.mean()),
        f"mape_{suffix}": (
            float(100 * relative_errors.mean()) if len(relative_errors) else None
        ),
    }
