import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, randn, timestamp_seconds, unix_date

from auditcast.functions.class_metrics import REPORT_METRICS, UnitCosts, decision_cost
from auditcast.functions.values import utc_date
from auditcast.operators import evaluation
from auditcast.plans.fraud import monitoring, profiling
from auditcast.runtime import create_small_df
from tests.support import assert_same_rows, load, pairwise_auc, to_pandas

COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"

# Each case pairs (tp, fp, fn, tn) with the expected balanced accuracy, accuracy, Matthews correlation, F1 and cost.
KNOWN_RESULTS = [
    (
        (223, 91, 43, 2790),
        (0.903379805, 0.957419765, 0.748804565, 0.768965517, -1174000),
    ),
    (
        (219, 44, 47, 2837),
        (0.904017898, 0.971083572, 0.812208529, 0.827977316, -1203000),
    ),
    (
        (32, 46, 234, 2835),
        (0.552167037, 0.911026374, 0.186677883, 0.186046512, -4758000),
    ),
    ((266, 2881, 0, 0), (0.5, 0.084524944, 0.0, 0.155874597, -3147000)),
    ((0, 0, 0, 7), (None, 1.0, 0.0, 0.0, 0)),
    ((10**12, 0, 0, 10**12), (1.0, 1.0, 1.0, 1.0, -(10**15))),
]


@pytest.mark.parametrize(("counts", "expected"), KNOWN_RESULTS)
def test_metrics_match_known_results(spark, counts, expected):
    metrics = [metric() for metric in REPORT_METRICS.values()]
    actual = (
        create_small_df(spark, [counts], COUNTS_SCHEMA)
        .select(*metrics, decision_cost(UnitCosts()))
        .first()
    )
    assert tuple(actual) == pytest.approx(expected, abs=1e-9)


def test_cost_ranking_is_written_sorted_with_unit_costs(spark, small_dir, outputs):
    ranking_df = monitoring.classifier_cost_ranking(
        spark, small_dir, outputs.folder, 3, 70
    )
    schema = (
        f"{ranking_df.schema.toDDL()}, investigation_cost int, missed_fraud_cost int"
    )
    stored = to_pandas(outputs["cost_ranking"].read_csv(schema))
    assert (
        len(stored) == ranking_df.count() and stored.cost_rank.is_monotonic_increasing
    )
    assert (stored.cost == -(3 * (stored.tp + stored.fp) + 70 * stored.fn)).all()
    assert set(zip(stored.investigation_cost, stored.missed_fraud_cost)) == {(3, 70)}


def test_approx_auc_handles_clustered_and_tied_scores(spark):
    label = (col("id") % 10 == 0).cast("int")
    signal = label + randn(3)
    distributions = {
        "clustered": 0.5 + signal * 1e-9,
        "tied": F.round(signal),
        "wide": exp(40 * signal),
    }
    wide_df = spark.range(12_000).select(
        label.alias("label"),
        *(score.alias(name) for name, score in distributions.items()),
    )
    scores_df = wide_df.unpivot("label", list(distributions), "shape", "score")
    expected = {
        name: pairwise_auc(group.label, group.score)
        for name, group in to_pandas(scores_df).groupby("shape")
    }
    actual = {
        row.shape: row.auc
        for row in evaluation.approx_auc(scores_df, ["shape"]).collect()
    }
    assert actual == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_auc_is_close_to_exact_auc(spark, request, tables):
    jobs = (monitoring.approx_score_auc, monitoring.score_auc)
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        *(job(spark, data_dir).toArrow().to_pylist() for job in jobs), tolerance=0.002
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reports = load(data_dir, "reports").replace([np.inf, -np.inf], np.nan)
    reports["price"] = reports.val / reports.quant.replace(0, np.nan)
    reports["cohort"] = reports.insp.map(
        {"ok": "labelled", "fraud": "labelled", "unkn": "scoring"}
    )
    quantiles = to_pandas(profiling.approx_feature_quantiles(spark, data_dir), "pct")
    assert len(quantiles) == 2 * 3 * 99
    for (cohort, measure), rows in quantiles.groupby(["cohort", "measure"]):
        values = np.sort(reports[reports.cohort == cohort][measure].dropna())
        assert (rows.n == len(values)).all() and rows.estimate.isin(values).all()
        assert rows.estimate.is_monotonic_increasing
        assert (
            values.searchsorted(rows.estimate, "left") / len(values)
            <= rows.pct / 100 + 0.001
        ).all()
        assert (
            values.searchsorted(rows.estimate, "right") / len(values)
            >= rows.pct / 100 - 0.001
        ).all()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reports = load(data_dir, "reports").dropna(subset=["id", "prod"])
    groups = dict(
        list(
            reports.groupby(
                reports.insp.where(reports.insp.isin(["ok", "fraud", "unkn"]), "other")
            )
        )
    )
    actual = {
        row.label_group: row
        for row in profiling.approx_key_counts(spark, data_dir).collect()
    }
    assert set(actual) == {*groups, "all"}
    for name, rows in (groups | {"all": reports}).items():
        exact_counts = [
            len(rows.drop_duplicates(key)) for key in ("id", "prod", ["id", "prod"])
        ]
        assert actual[name].n_reports == len(rows)
        assert list(actual[name][2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_utc_date_ignores_session_time_zone(spark):
    seconds_df = create_small_df(
        spark, [(-1,), (0,), (86_399,), (86_400,)], "seconds bigint"
    )
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        epoch_days = seconds_df.select(
            unix_date(utc_date(timestamp_seconds("seconds")))
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch_days == [(-1,), (0,), (0,), (1,)]
