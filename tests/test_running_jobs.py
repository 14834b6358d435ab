import inspect
from types import SimpleNamespace

import pytest

from auditcast import runtime
from auditcast.catalog import jobs
from tests.support import run_cases_concurrently

NON_TABLE_JOBS = {
    "ingest_report_folder",
    "ingest_series_folder",
    "detect_fraud_from_cleaned",
}
JOBS_REQUIRING_BOTH_CLASSES = ["evaluate_classifier", "predict_uninspected"]
TABLE_JOBS = {name: job for name, job in jobs().items() if name not in NON_TABLE_JOBS}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_cases_concurrently(
        lambda name: TABLE_JOBS[name](spark, empty_dir).collect(), TABLE_JOBS
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_BOTH_CLASSES)
def test_jobs_requiring_both_classes_raise_on_empty_tables(on_empty_tables, name):
    with pytest.raises(ValueError, match="both ok and fraud"):
        on_empty_tables[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "fraud_features",
        "stratified_kfold",
        "smote_oversample",
        "score_auc",
        "sliding_windows_multi",
        "forecast_errors",
    ],
)
def test_query_plan_avoids_cross_joins_single_partition_and_python_udfs(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(TABLE_JOBS[name](spark, small_dir), capsys)
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(TABLE_JOBS["confusion_matrix"](spark, small_dir), capsys)
    assert "ReadSchema: struct<row_id:bigint,insp:string>" in plan
    assert "In(insp, [fraud,ok])" in plan and "EqualTo(cohort,valid)" in plan


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_every_job_has_docstring():
    assert all(map(inspect.getdoc, jobs().values()))
