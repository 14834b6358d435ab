import numpy as np
import pytest
from pyspark.sql.functions import col, when

from auditcast.llm import jobs
from auditcast.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    minimise_non_negative_risk,
)
from auditcast.llm.tables import is_held_out, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import load, pairwise_auc, to_pandas


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return load(medium_dir, "documents").merge(load(medium_dir, "labels"))


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    trusted_df = jobs.select_trusted_ids(read_table(spark, medium_dir, "labels"))
    docs_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    edge_case_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS[:3]])
    return fit_quality_model(
        with_conflicting_columns(docs_df).union(edge_case_df),
        trusted_df.union(trusted_df).union(spark.range(-5, 0)),
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_detects_low_quality_documents_without_negative_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = to_pandas(jobs.document_quality(spark, data_dir))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    unseen = scored.merge(load(data_dir, "labels")).query("held_out or quality == 0")
    assert (
        pairwise_auc(unseen.quality, unseen.score) > 0.97
        and (unseen.predicted == unseen.quality).mean() > 0.93
    )


def test_held_out_and_negative_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels_df = read_table(spark, small_dir, "labels")
    modified_quality = when(is_held_out(), 1 - col("quality")).when(
        col("quality") == 1, 1
    )
    tables = {
        "documents": read_table(spark, small_dir, "documents"),
        "labels": labels_df.withColumn("quality", modified_quality),
    }
    modified_dir = write_corpus(
        tmp_path, **{name: df.collect() for name, df in tables.items()}
    )
    expected, actual = (
        to_pandas(jobs.document_quality(spark, data_dir), "doc_id").score
        for data_dir in (small_dir, modified_dir)
    )
    assert np.allclose(expected, actual)


def test_estimates_class_prior(model, labelled):
    assert model.class_prior == pytest.approx(labelled.quality.mean(), abs=0.05)


def test_estimates_class_prior_on_lower_quality_corpus(spark, labelled):
    positives, negatives = (
        labelled.text[labelled.quality == quality].tolist() for quality in (1, 0)
    )
    docs_df = documents(spark, positives[:200] + (negatives * 6)[:300])
    assert fit_quality_model(
        docs_df, docs_df.where("doc_id < 100")
    ).class_prior == pytest.approx(0.4, abs=0.05)


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.column_stack([np.ones(40), rng.normal(size=(40, 100))]) for _ in range(2)
    )
    weights = minimise_non_negative_risk(positives, unlabelled, 0.7)
    assert (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.7 * np.logaddexp(0, positives @ weights).mean()
        > -0.02
    )


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model, labelled):
    clean_text = max(labelled.text[labelled.quality == 1], key=len)
    *edge_case_scores, clean_score, spam_score = evaluate_column(
        spark,
        [*EDGE_CASE_TEXTS, clean_text, clean_text + " BUY NOW!!!" * 20_000],
        model.score("text"),
    )
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert clean_score > 0.7 and spam_score < 0.1 and edge_case_scores[-1] < 0.1


def test_keeps_all_non_empty_documents_when_trusted_set_is_empty(spark):
    docs_df = documents(spark, ["some words", None, "", (0, "some words")])
    filtered_df = filter_by_quality(
        docs_df, fit_quality_model(docs_df, docs_df.limit(0))
    )
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 0]
