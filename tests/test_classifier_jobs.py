import math
from dataclasses import replace

import numpy as np
import pytest
from auditcast.models.trees.boosting import Booster
from auditcast.plans.fraud import classifiers, cleaning
from auditcast.sources.tables import read_table
from tests.support import (
    assert_same_frames,
    load,
    pairwise_auc,
    run_cases_concurrently,
    to_pandas,
    get_usable_reports_pandas,
)

MIN_AUC = {
    "logistic_regression": 0.7,
    "decision_tree": 0.7,
    "naive_bayes": 0.7,
    "random_forest": 0.8,
    "boost_depthwise": 0.8,
    "boost_leafwise": 0.8,
    "boost_symmetric": 0.8,
    "adaboost": 0.75,
    "kernel_svm": 0.7,
    "mlp": 0.55,
    "autoencoder_knn": 0.7,
}


def read_stored_csv(outputs, name):
    return to_pandas(
        outputs.spark.read.csv(
            outputs[name].current_path(), header=True, inferSchema=True
        )
    )


def with_full_sample(classifier):
    """Configure boosters to sample every row, which builds the same trees (see the tree tests) in far fewer jobs."""
    return (
        replace(classifier, fit_rows=10**6)
        if isinstance(classifier, Booster)
        else classifier
    )


@pytest.fixture
def quick_boosters(monkeypatch):
    for name, (classifier, options) in classifiers.CLASSIFIERS.items():
        monkeypatch.setitem(
            classifiers.CLASSIFIERS, name, (with_full_sample(classifier), options)
        )


@pytest.fixture(scope="module")
def valid_predictions(experiment, numeric_data, indicator_data):
    data_by_options = {
        data.features.options: data for data in (numeric_data, indicator_data)
    }

    def train_and_predict(name):
        classifier, options = classifiers.CLASSIFIERS[name]
        data = data_by_options.get(options) or experiment.training_data(options)
        model = experiment.train(with_full_sample(classifier), data)
        return to_pandas(model.apply(experiment.cohort("valid")))

    return run_cases_concurrently(train_and_predict, reversed(classifiers.CLASSIFIERS))


@pytest.mark.parametrize("name", classifiers.CLASSIFIERS)
def test_classifier_exceeds_min_validation_auc(experiment, valid_predictions, name):
    (classifier, _), valid = (
        classifiers.CLASSIFIERS[name],
        valid_predictions[name].result(),
    )
    assert len(valid) == experiment.size("valid")
    assert (valid.prediction == (valid.score > classifier.threshold)).all()
    assert pairwise_auc(valid.label, valid.score) > MIN_AUC[name]


def test_mlp_predicts_both_classes_better_than_chance(valid_predictions):
    valid = valid_predictions["mlp"].result()
    assert (
        0.02 < valid.prediction.mean() < 0.8
        and valid.prediction.corr(valid.label) > 0.15
    )


def test_logistic_regression_with_all_features_exceeds_min_validation_auc(
    spark, medium_dir
):
    valid = to_pandas(
        classifiers.fraud_logistic_all_features(spark, medium_dir).where(
            "cohort = 'valid'"
        )
    )
    assert pairwise_auc(valid.label, valid.score) > 0.7


def test_job_scores_all_usable_reports_and_writes_outputs(
    spark, awkward_dir, outputs, quick_boosters
):
    options = {"one_hot": True, "pair_means": True, "poly": True}
    scores_df = classifiers.fraud_boost_depthwise(
        spark, awkward_dir, outputs.folder, **options
    )
    scores = to_pandas(scores_df, "row_id")
    reports = get_usable_reports_pandas(load(awkward_dir, "coded_reports"))
    valid = scores[scores.cohort == "valid"]
    train = scores[scores.cohort == "train"]
    assert scores.row_id.equals(reports.row_id) and scores.label.equals(reports.label)
    assert (
        len(valid) == math.ceil(reports.label.count() / 5)
        and scores.score.between(0, 1).all()
    )

    metrics = read_stored_csv(outputs, "metrics").iloc[0]
    confusion = read_stored_csv(outputs, "confusion")
    assert metrics.n_train == len(train)
    assert metrics.acc_train == pytest.approx((train.label == train.prediction).mean())
    for cell in confusion.itertuples():
        assert (
            cell.n
            == (
                (valid.label == cell.label) & (valid.prediction == cell.prediction)
            ).sum()
        )
    assert len(confusion) == 4 and len(read_stored_csv(outputs, "history")) == 100
    assert set(to_pandas(outputs["predictions"].read()).row_id) == set(
        reports.row_id[reports.label.isna()]
    )


def test_evaluate_and_predict_entry_points_match_job_outputs(spark, small_dir, outputs):
    classifiers.fraud_naive_bayes(spark, small_dir, outputs.folder)
    assert_same_frames(
        classifiers.predict_uninspected(spark, small_dir, "naive_bayes"),
        outputs["predictions"].read(),
    )
    metrics_df = classifiers.evaluate_classifier(spark, small_dir, "naive_bayes")
    assert_same_frames(metrics_df, outputs["metrics"].read_csv(metrics_df.schema))
    with pytest.raises(ValueError, match="no classifier named"):
        classifiers.evaluate_classifier(spark, small_dir, "coin_toss")


def test_cleaning_quarantines_null_keys_and_writes_classifier_input(
    spark, awkward_dir, outputs
):
    cleaned_df = cleaning.clean_reports(spark, awkward_dir, outputs.folder)
    assert cleaned_df.count() + outputs["quarantine"].read().count() == len(
        load(awkward_dir, "reports")
    )
    assert_same_frames(
        cleaning.read_cleaned_reports(outputs),
        cleaned_df.to(cleaning.read_cleaned_reports(outputs).schema),
    )


def test_cleaning_rejects_invalid_schema(spark, tmp_path):
    spark.sql(
        "SELECT 1L AS row_id, 7 AS id, 'p' AS prod, 1d AS quant, 'ok' AS insp"
    ).write.parquet(f"{tmp_path}/reports.parquet")
    with pytest.raises(
        ValueError,
        match="id should be string but is int; val should be double but is missing",
    ):
        cleaning.clean_reports(spark, str(tmp_path))
