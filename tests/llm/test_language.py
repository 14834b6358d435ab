from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from auditcast.llm import crf, jobs
from auditcast.llm.language import fit_language_model, filter_by_language
from auditcast.llm.tables import is_held_out, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import load, to_pandas

BOUNDS = np.array([0, 0, 4, 5, 5, 8])


def make_chain_problem():
    rng = np.random.default_rng(0)
    return rng.normal(size=(8, 3)), rng.normal(size=(3, 3)), rng.integers(3, size=8)


def path_probabilities(scores, transitions) -> dict[tuple, float]:
    paths = list(product(range(3), repeat=len(scores)))
    totals = [
        scores[range(len(path)), path].sum()
        + sum(map(transitions.item, pairwise(path)))
        for path in paths
    ]
    return dict(zip(paths, np.exp(totals) / np.exp(totals).sum()))


def test_marginals_equal_sums_over_all_paths():
    scores, transitions, _ = make_chain_problem()
    expected = np.zeros_like(scores)
    for start, end in pairwise(np.unique(BOUNDS)):
        for path, probability in path_probabilities(
            scores[start:end], transitions
        ).items():
            expected[range(start, end), path] += probability
    assert np.allclose(crf.compute_marginals(scores, transitions, BOUNDS), expected)


def test_gradients_match_finite_differences():
    scores, transitions, labels = make_chain_problem()

    def loss(params):
        emissions = params[:24].reshape(8, 3)
        transition_scores = params[24:].reshape(3, 3)
        return -sum(
            np.log(
                path_probabilities(emissions[a:b], transition_scores)[
                    tuple(labels[a:b])
                ]
            )
            for a, b in pairwise(np.unique(BOUNDS))
        )

    params = np.append(scores, transitions)
    numeric_grads = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert np.allclose(
        np.append(*crf.compute_gradients(scores, transitions, BOUNDS, labels)),
        numeric_grads,
        atol=1e-6,
    )


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_language_model(
        with_conflicting_columns(
            read_table(spark, small_dir, "documents").where(~is_held_out())
        )
    )


@pytest.fixture(scope="module")
def unseen_words(spark, small_dir):
    """Map each language to the words of its longest held-out line that has no ``|``, ``!`` or ``*``."""
    docs = read_table(spark, small_dir, "documents").where(is_held_out()).collect()
    lines = sorted(
        ((doc.lang, line) for doc in docs for line in doc.text.splitlines()),
        key=lambda pair: len(pair[1]),
    )
    return {lang: line.split() for lang, line in lines if not set(line) & set("|!*")}


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = to_pandas(
        read_table(spark, small_dir, "documents").withColumn("held_out", is_held_out()),
        "doc_id",
    )
    masked_rows = [
        (doc.doc_id, doc.text, "xx" if doc.held_out else doc.lang)
        for doc in docs.itertuples()
    ]
    actual = to_pandas(
        jobs.document_languages(spark, write_corpus(tmp_path, documents=masked_rows)),
        "doc_id",
    )
    assert actual.held_out.equals(docs.held_out) and actual.score.between(0, 1).all()
    assert (actual.lang_pred == docs.lang)[
        docs.held_out
    ].mean() > 0.97 and "xx" not in set(actual.lang_pred)


def test_detects_language_switch_position(spark, model, unseen_words):
    german = unseen_words["de"][:20]
    english = unseen_words["en"][:40]
    (prediction,) = evaluate_column(
        spark, [" ".join(["1.", *german, *english])], model.identify("text")
    )
    assert prediction.lang == "en" and prediction.score == pytest.approx(
        2 / 3, abs=0.06
    )
    first, second = prediction.segments
    assert (first.lang, first.first_word, second.lang, second.end_word) == (
        "de",
        1,
        "en",
        61,
    )
    assert abs(second.first_word - 21) <= 2


def test_classifies_long_text_without_truncation(spark, model, unseen_words):
    text = " ".join(unseen_words["en"][:20] * 500 + unseen_words["fr"][:20] * 1500)
    (prediction,) = evaluate_column(spark, [text], model.identify("text"))
    assert prediction.lang == "fr" and prediction.score == pytest.approx(0.75, abs=0.05)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column(
        spark, [*EDGE_CASE_TEXTS, "12 34"], model.identify("text")
    )
    assert [row.lang == "und" for row in predictions] == [True] * 4 + [False] * 3 + [
        True
    ]
    assert all(
        (row.score == 0) == (row.lang == "und") == (not row.segments)
        for row in predictions
    )


def test_filter_preserves_duplicate_rows_and_all_columns(spark, model, unseen_words):
    english, german = (" ".join(unseen_words[lang]) for lang in ("en", "de"))
    docs = documents(
        spark, [(1, english), (1, english), (2, german), (3, None), (None, english)]
    )
    filtered_df = filter_by_language(docs, model, ["en"])
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1, None]


def test_training_ignores_texts_without_labels_or_letters(spark):
    docs = documents(spark, ["plain words", None, "42"]).withColumn(
        "lang", when(col("doc_id") > 0, "en")
    )
    assert evaluate_column(
        spark, ["plain words"], fit_language_model(docs).identify("text")
    ) == [("und", 0.0, [])]


def test_lexicon_uses_all_documents_regardless_of_sample_size(spark, small_dir, model):
    docs = read_table(spark, small_dir, "documents").where(~is_held_out())
    assert set(fit_language_model(docs, sample_docs=2).lexicon.to_pylist()) == set(
        model.lexicon.to_pylist()
    )
    assert set(model.languages) == set(load(small_dir, "documents").lang)
