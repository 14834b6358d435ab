import tracemalloc
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from auditcast import runtime
from auditcast.operators.series import build_histories
from auditcast.plans.forecast import reshaping
from auditcast.sources.tables import read_table
from tests.support import compute_error_metrics, load, to_pandas, write_tables


def assert_one_step_errors(rows, series, n_in=3, n_out=2):
    for row in rows:
        readings = series[row.panel_id, row.series].to_numpy()
        split_index = 4 * len(readings) // 5
        train = readings[n_in : split_index - n_out + 1]
        val = readings[split_index - 1 : len(readings) - n_out + 1]
        expected = compute_error_metrics(
            train, row.pred_train, "train"
        ) | compute_error_metrics(val, row.pred_val, "val")
        assert (row.n_train, row.n_val) == (len(train), len(val)) and np.isfinite(
            row.pred_train + row.pred_val
        ).all()
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_window_lengths_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, series_points=[(1, "A", yr, 10.0 * yr) for yr in (1, 2, 3, 5, 6)]
    )
    windows_df = reshaping.sliding_windows(spark, data_dir, n_in=1, n_out=3).select(
        "end_yr", "inputs", "targets"
    )
    assert sorted(windows_df.collect()) == [
        (1, [10], [20, 30, 50]),
        (2, [20], [30, 50, 60]),
    ]
    multivariate_df = reshaping.sliding_windows_multi(
        spark, data_dir, n_in=4, n_out=1
    ).select("end_yr", "inputs", "targets")
    assert multivariate_df.collect() == [(5, [[10], [20], [30], [50]], [[60]])]


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [(reshaping.sliding_windows_multi, 196), (reshaping.stack_series, 200)],
)
def test_large_panel_is_distributed_across_partitions(
    spark, tmp_path, shuffled_joins, job, n_rows
):
    data_dir = write_tables(
        tmp_path,
        series_points=[(1, f"s{n}", yr, 1.0) for n in range(50) for yr in range(200)],
    )
    partition_sizes = to_pandas(
        job(spark, data_dir).select("*", spark_partition_id().alias("task"))
    ).task.value_counts()
    assert partition_sizes.sum() == n_rows and partition_sizes.max() < n_rows / 4


def random_windows(n_windows, n_series):
    steps = np.random.default_rng(n_windows).standard_normal(
        (5, n_windows, n_series), np.float32
    )
    return steps[:3], steps[3:]


@pytest.fixture
def many_panels_dir(spark, tmp_path, monkeypatch):
    """Write 600 panels that are too short to train on, and patch the session's task count to 1."""
    monkeypatch.setattr(runtime, "task_count", lambda *_: 1)
    return write_tables(
        tmp_path, series_points=[(n, "A", 2000, 1.0) for n in range(600)]
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
