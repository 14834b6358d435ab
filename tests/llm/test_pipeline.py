import re

import pytest

import corpus_pipeline
from auditcast.llm import jobs
from auditcast.llm.frames import checkpoint_to_storage
from auditcast.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus
from tests.llm.test_jaccard_join import are_similar, shingles
from tests.support import load, run_cases_concurrently, to_pandas

JOBS = [
    corpus_pipeline.run,
    jobs.embedding_duplicates,
    jobs.document_duplicates,
    jobs.document_languages,
    jobs.token_round_trip,
    jobs.personal_data_report,
    jobs.page_texts,
    jobs.document_quality,
    jobs.packed_sequences,
    jobs.secrets_report,
]


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_corpus):
    return run_cases_concurrently(lambda job: job(spark, empty_corpus).collect(), JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_results(on_empty_tables, job):
    assert on_empty_tables[job].result() == []


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """Return the input and each stage's output for the small corpus plus edge-case and duplicate rows."""
    rows, labels = (
        read_table(spark, small_dir, name).collect() for name in ("documents", "labels")
    )
    # The password is a dummy value.
    rows[0] = (rows[0].doc_id, f"{rows[0].text} password=hunter2hunter2", *rows[0][2:])
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        *rows[:10],
        (None, rows[20].text),
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows + edge_case_rows,
        labels=labels,
    )
    stage_dfs = [with_conflicting_columns(read_table(spark, data_dir, "documents"))]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_storage(apply_stage(spark, stage_dfs[-1], data_dir))
        )
    return [to_pandas(df) for df in stage_dfs]


def test_intermediate_stages_return_document_columns(stages):
    assert all(
        tuple(result.columns) == corpus_pipeline.COLUMNS for result in stages[1:-1]
    )


def test_language_stage_drops_only_texts_without_language(stages):
    dropped_ids = set(stages[0].doc_id.dropna()) - set(stages[1].doc_id)
    assert set(range(1000, 1004)) <= dropped_ids <= set(range(1000, 1007))


def test_quality_stage_filters_low_quality_documents(stages, small_dir):
    labels = load(small_dir, "labels")
    retention_rates = (
        labels.doc_id.isin(stages[2].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.2


def test_deduplication_removes_all_near_duplicates_and_keeps_unique_documents(stages):
    before, after = (
        {row.doc_id: shingles(row.text) for row in docs.dropna().itertuples()}
        for docs in stages[2:4]
    )
    assert stages[3].doc_id.is_unique and len(after) < len(before)
    assert not any(
        are_similar(after[a], after[b]) for a in after for b in after if a < b
    )
    assert all(
        any(are_similar(before[a], before[b]) for b in before if a != b)
        for a in before.keys() - after.keys()
    )


def test_secrets_are_redacted_and_other_texts_unchanged(stages):
    joined = stages[3].merge(stages[4], on="doc_id", suffixes=("_before", ""))
    secret_re = re.compile("AKIA|[0-9a-f]{24}|password=")
    assert len(joined) == len(stages[3]) and joined.n_chars.tolist() == list(
        map(len, joined.text)
    )
    assert (joined.text != joined.text_before).tolist() == [
        bool(secret_re.search(text)) for text in joined.text_before
    ]
    assert (joined.text != joined.text_before).any() and not any(
        map(secret_re.search, joined.text)
    )


def test_every_remaining_document_is_packed(stages):
    assert set(stages[5].doc_id) == set(stages[4].doc_id)
    assert stages[5].groupby("sequence_id").length.sum().max() <= 2048
