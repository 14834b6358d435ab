import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from auditcast.operators.oversampling import balance_classes
from auditcast.operators.splits import holdout_cohort, with_folds
from auditcast.plans.fraud import preparation
from auditcast.runtime import create_small_df
from tests.support import dense, load, standardise, to_pandas, get_usable_reports_pandas

EXAMPLES_SCHEMA = "row_id bigint, label int, numbers array<double>, slots array<int>"
FEATURES = ["id", "prod", "quant", "val", "price"]


@pytest.mark.parametrize("n_rows", [0, 1, 5, 15, 1001])
def test_holdout_size_is_one_fifth_rounded_up(spark, n_rows):
    df = spark.range(n_rows).select(col("id").alias("row_id"), lit(0).alias("label"))
    assert df.where(holdout_cohort(df) == "valid").count() == math.ceil(n_rows / 5)


def test_holdout_is_uniform_and_independent_of_row_order_and_label(spark, medium_dir):
    split_df = preparation.holdout_split(spark, medium_dir)
    actual = to_pandas(split_df, "row_id")
    flipped_df = split_df.select(
        "row_id", (1 - col("label")).alias("label")
    ).repartition(5)
    assert to_pandas(
        flipped_df.withColumn("cohort", holdout_cohort(flipped_df)), "row_id"
    ).cohort.equals(actual.cohort)
    assert all(
        abs(chunk.mean() - 0.2) < 0.06
        for chunk in np.array_split(actual.cohort.to_numpy() == "valid", 4)
    )
    assert not to_pandas(
        preparation.holdout_split(spark, medium_dir, seed=1), "row_id"
    ).cohort.equals(actual.cohort)


def test_folds_are_stratified_deterministic_and_independent(
    spark, medium_dir, many_partitions
):
    folds_df = preparation.stratified_kfold(spark, medium_dir)
    actual = to_pandas(folds_df, "row_id", "repeat_no")
    fold_sizes = actual.groupby(["repeat_no", "label", "fold"]).size().unstack()
    assert fold_sizes.columns.tolist() == [1, 2, 3, 4, 5] and len(fold_sizes) == 6
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    folds_by_repeat = actual.pivot(index="row_id", columns="repeat_no", values="fold")
    assert abs((folds_by_repeat[1] == folds_by_repeat[2]).mean() - 0.2) < 0.04
    rerun_df = with_folds(folds_df.select("row_id", "label").distinct())
    assert to_pandas(rerun_df, "row_id", "repeat_no").fold.equals(actual.fold)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_smote_interpolates_between_base_row_and_one_of_five_nearest_neighbors(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reports = (
        get_usable_reports_pandas(load(data_dir, "coded_reports"))
        .dropna(subset="label")
        .reset_index(drop=True)
    )
    points = np.hstack(
        [np.trunc(reports[FEATURES[:2]]), standardise(reports[FEATURES[2:]])]
    )
    balanced_df = preparation.smote_oversample(spark, data_dir)
    actual = to_pandas(balanced_df.fillna({"neighbor_id": 0}), "row_id", "copy_no")
    original = actual[actual.copy_no == 0]
    synthetic = actual[actual.copy_no > 0]

    assert (
        actual.label.mean() == 0.5
        and (synthetic.label == 1).all()
        and original.u.isna().all()
    )
    assert np.allclose(original[FEATURES], points)
    assert (actual.groupby("row_id").cumcount() == actual.copy_no).all()
    base, neighbor = (
        reports.row_id.searchsorted(synthetic[name])
        for name in ("row_id", "neighbor_id")
    )
    assert np.allclose(
        synthetic[FEATURES],
        points[base]
        + synthetic.u.to_numpy()[:, None] * (points[neighbor] - points[base]),
    )
    fraud_indices = np.flatnonzero(reports.label == 1)
    for i, j in set(zip(base, neighbor)):
        candidates = fraud_indices[fraud_indices != i]
        assert (
            j
            in candidates[
                np.argsort(
                    ((points[candidates] - points[i]) ** 2).sum(axis=1), kind="stable"
                )[:5]
            ]
        )


def test_smote_neighbor_distance_includes_one_hot_features(indicator_data):
    fraud_df = indicator_data.train.where("label = 1")
    points, _ = dense(fraud_df.where("copy_no = 0"), indicator_data.n_slots)
    ids = to_pandas(fraud_df.where("copy_no = 0"), "row_id").row_id
    synthetic = to_pandas(fraud_df.where("copy_no > 0"))
    distances = ((points[:, None] - points) ** 2).sum(axis=2)
    base = ids.searchsorted(synthetic.row_id)
    neighbor = ids.searchsorted(synthetic.neighbor_id)
    assert (base != neighbor).all()
    assert (distances[base, neighbor] <= np.sort(distances)[base, 5] + 1e-9).all()


@pytest.mark.parametrize(
    ("n_ok", "n_fraud", "expected"),
    [(9, 1, 10), (3, 3, 6), (4, 0, 4), (4, 5, 10), (2, 501, 1002)],
)
def test_balance_classes_handles_class_size_edge_cases(spark, n_ok, n_fraud, expected):
    rows = [(i, int(i >= n_ok), [float(i)], []) for i in range(n_ok + n_fraud)]
    balanced_df, n_rows = balance_classes(create_small_df(spark, rows, EXAMPLES_SCHEMA))
    actual = to_pandas(balanced_df, "row_id", "copy_no")
    assert len(actual) == n_rows == expected
    assert (actual.groupby("row_id").cumcount() == actual.copy_no).all()
