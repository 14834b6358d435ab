"""Test that streaming results match batch results across micro-batches and restarts."""

import pytest
from auditcast.streaming import reports, revisions, verdicts
from tests import awkward
from tests.support import assert_matches_sql, write_tables

SOURCE_TABLES = {
    reports.stream_clean_reports: "reports",
    reports.stream_score_reports: "reports",
    reports.stream_seller_product_means: "reports",
    reports.stream_daily_intake: "reports",
    verdicts.stream_verdict_cost: "inspections",
    revisions.stream_latest_window: "series_revisions",
}


def run_incrementally(spark, data_dir, outputs, job):
    """Run the job on the first of three input batches, then append the other two for the next run.

    The first run persists the models and imputation donors, so its batch includes all inspected reports.
    """
    tables = awkward.tables()
    source_table = SOURCE_TABLES[job]
    batches = [[], [], []]
    for i, row in enumerate(tables[source_table]):
        batches[0 if source_table == "reports" and row[5] != "unkn" else i % 3].append(
            row
        )
    job(
        spark,
        write_tables(data_dir, **tables | {source_table: batches[0]}),
        outputs.folder,
    )
    for batch in batches[1:]:
        write_tables(data_dir, **{source_table: batch})


def test_file_sink_resumes_from_checkpoint(spark, tmp_path, outputs):
    job = reports.stream_score_reports
    data_dir = str(tmp_path / "tables")
    run_incrementally(spark, data_dir, outputs, job)
    assert_matches_sql(
        job(spark, data_dir, outputs.folder, files_per_batch=1), job, data_dir
    )
