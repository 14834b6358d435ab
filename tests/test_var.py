import numpy as np
import pytest

from auditcast.plans.forecast import revising
from auditcast.sources.tables import read_table
from tests.support import load_aligned_panels, assert_same_rows, to_pandas, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fit_reference_var(values):
    """Fit a VAR(1) model by least squares.

    Return the coefficient matrix (a row of intercepts, then the lag coefficients), or None if it is not unique.
    """
    lagged = values[:-1]
    if len(lagged) <= values.shape[1] or (np.ptp(lagged, axis=0) == 0).any():
        return None
    if np.linalg.eigvalsh(np.atleast_2d(np.corrcoef(lagged.T))).min() < 1e-9:
        return None
    q, r = np.linalg.qr(np.column_stack([np.ones(len(lagged)), lagged]))
    return np.linalg.solve(r, q.T @ values[1:])


def forecast_reference_var(coefficients, state, steps):
    return np.array(
        [state := coefficients[0] + state @ coefficients[1:] for _ in range(steps)]
    )


def panels(data_dir):
    for panel_id, panel in load_aligned_panels(data_dir).items():
        keys = [{"panel_id": int(panel_id), "series": name} for name in panel.columns]
        yield keys, panel.to_numpy(), int(panel.index[-1]), 4 * len(panel) // 5


def assert_frame_matches(df, expected):
    assert expected
    assert_same_rows(df.toArrow().to_pylist(), expected, tolerance=1e-7)


def test_incremental_refresh_matches_full_recomputation(
    spark, folder, outputs, tmp_path
):
    merged_rows = (
        revising.merge_series_revisions(spark, folder)
        .select("panel_id", "series", "yr", "reading")
        .collect()
    )
    revised_ids = {
        row.panel_id for row in read_table(spark, folder, "series_revisions").collect()
    }
    expected = [
        key
        | {
            "step": step,
            "yr": last_year + step,
            "forecast": values[i],
            "refreshed": key["panel_id"] in revised_ids,
        }
        for keys, y, last_year, _ in panels(
            write_tables(tmp_path / "merged", series_points=merged_rows)
        )
        if (coefficients := fit_reference_var(y)) is not None
        for step, values in zip((1, 2), forecast_reference_var(coefficients, y[-1], 2))
        for i, key in enumerate(keys)
    ]
    assert_frame_matches(
        revising.refresh_var_forecasts(spark, folder, outputs.folder), expected
    )
