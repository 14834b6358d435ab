from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from auditcast.operators import updates
from auditcast.plans.forecast import logged_runs, reshaping, revising
from auditcast.plans.fraud import cleaning, relabelling
from auditcast.runtime import scratch_space, create_small_df, stage
from auditcast.sources import store
from auditcast.sources.report_files import read_report_lines
from auditcast.streaming import revisions, verdicts
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    to_pandas,
    write_tables,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_csv_round_trip_preserves_nulls_empty_strings_and_special_characters(
    spark, outputs
):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#hash",
        "NULL",
        "\U0001d42f",
    ]
    df = create_small_df(
        spark,
        [(n, text, n / 7) for n, text in enumerate(texts)],
        f"{KEY_VALUE_SCHEMA}, share double",
    )
    outputs["texts"].write_csv(df)
    assert outputs["texts"].read_csv(df.schema).collect() == df.collect()


def test_rerun_overwrites_published_table(spark, awkward_dir, small_dir, outputs):
    for data_dir in (awkward_dir, small_dir):
        logged_runs.publish_forecast_table(spark, data_dir, outputs.folder)
        assert_matches_sql(
            logged_runs.read_forecast_table(outputs),
            logged_runs.publish_forecast_table,
            data_dir,
        )


def test_upserts_survive_compaction_and_replays(spark, outputs, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(store, "KEYS_PER_RANGE", 2)
    table = outputs.keyed("pairs", ["key"], KEY_VALUE_SCHEMA)
    expected = {}
    for version in range(5):
        previous_state = dict(expected)
        changes = {version: "new", version // 2: f"edition {version}"}
        table.upsert(
            create_small_df(spark, list(changes.items()), KEY_VALUE_SCHEMA), version
        )
        table.upsert(
            create_small_df(spark, [(0, "replayed")], KEY_VALUE_SCHEMA), version
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.read(before=version).collect()) == previous_state


def test_upserts_and_compaction_rewrite_only_affected_buckets(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 1)
    table = outputs.keyed("pairs", ["key"], KEY_VALUE_SCHEMA, keys_per_range=10)
    table.write(
        create_small_df(spark, [(key, "first") for key in range(30)], KEY_VALUE_SCHEMA)
    )
    for value in ("second", "third", "fourth"):
        table.upsert(create_small_df(spark, [(25, value)], KEY_VALUE_SCHEMA))
        assert [
            bucket_dir.name
            for bucket_dir in Path(table.current_path()).glob("bucket=*")
        ] == ["bucket=2"]
    matched_df = table.matching(create_small_df(spark, [(24,), (25,)], "key int"))
    assert (
        sorted(matched_df.collect()) == [(24, "first"), (25, "fourth")]
        and table.read().count() == 30
    )
    assert len(matched_df.inputFiles()) == 2 and all(
        "/bucket=2/" in file for file in matched_df.inputFiles()
    )


def test_scratch_space_deletes_only_its_staged_tables_on_exit(spark):
    outer_df = stage(spark.range(3))
    with scratch_space(spark):
        scratch_file = Path(stage(outer_df).inputFiles()[0].removeprefix("file://"))
        assert scratch_file.exists()
    assert (
        not scratch_file.exists() and outer_df.count() == stage(outer_df).count() == 3
    )


def test_failed_upsert_leaves_table_readable(spark, outputs):
    table = outputs.seeded(
        "pairs", ["key"], create_small_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA)
    )
    failing_col = when(col("id") == 7, raise_error("stopped")).otherwise("lost")
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(8).select(
                col("id").cast("int").alias("key"), failing_col.alias("value")
            )
        )
    table.upsert(create_small_df(spark, [(2, "later")], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "kept"), (2, "later")]


@pytest.mark.parametrize(
    ("job", "base", "feed"),
    [
        (relabelling.merge_inspections, "reports", "inspections"),
        (revising.merge_series_revisions, "series_points", "series_revisions"),
    ],
)
def test_merges_handle_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, outputs, job, base, feed
):
    tables = awkward.tables()
    batch_dirs = [
        write_tables(
            tmp_path / str(i), **{base: tables[base], feed: tables[feed][i::3]}
        )
        for i in range(3)
    ]
    for batch_dir in (*reversed(batch_dirs), batch_dirs[2]):
        result_df = job(spark, batch_dir, outputs.folder)
    assert_matches_sql(result_df, job, awkward_dir)


@pytest.mark.parametrize(
    ("job", "base"),
    [
        (relabelling.merge_inspections, "reports"),
        (verdicts.stream_verdict_cost, "model_scores"),
        (revising.merge_series_revisions, "series_points"),
        (revising.refresh_var_forecasts, "series_points"),
        (revisions.stream_latest_window, "series_points"),
    ],
)
def test_rerun_after_appending_base_rows_matches_fresh_run(
    spark, awkward_dir, tmp_path, outputs, job, base
):
    tables = awkward.tables()
    job(
        spark,
        write_tables(tmp_path / "tables", **tables | {base: tables[base][::2]}),
        outputs.folder,
    )
    data_dir = write_tables(tmp_path / "tables", **{base: tables[base][1::2]})
    assert_same_frames(job(spark, data_dir, outputs.folder), job(spark, awkward_dir))


def test_refresh_writes_only_revised_panels(spark, tmp_path, outputs, monkeypatch):
    monkeypatch.setattr(updates, "PANELS_PER_RANGE", 2)
    points = [
        (panel_id, "A", yr, float(yr**panel_id))
        for panel_id in (1, 2, 3)
        for yr in range(6)
    ]
    changes = [(1, 2, "A", 5, 30.0, awkward.START), (2, 3, "A", 2, None, awkward.START)]
    data_dir = write_tables(tmp_path, series_points=points, series_revisions=changes)
    forecasts_df = revising.refresh_var_forecasts(spark, data_dir, outputs.folder)
    assert set(forecasts_df.select("panel_id", "refreshed").collect()) == {
        (1, False),
        (2, True),
    }
    written_rows = spark.read.parquet(outputs["forecasts"].current_path()).collect()
    assert sorted(
        (row.panel_id, row.bucket, row.steps is None) for row in written_rows
    ) == [(2, 1, False), (3, 1, True)]


def test_invalid_inspections_are_deduplicated_and_quarantined(spark, tmp_path, outputs):
    rows = [
        (1, 1, "fraud"),
        (2, 1, "pending"),
        (2, 1, "pending"),
        (3, 1, None),
        (4, 99, "ok"),
    ]
    data_dir = write_tables(
        tmp_path,
        reports=[(1, "v", "p")],
        inspections=[(*row, awkward.START) for row in rows],
    )
    relabelling.merge_inspections(spark, data_dir, outputs.folder)
    reasons = sorted(
        outputs["quarantine"].read().select("inspection_id", "reason").collect()
    )
    assert reasons == [
        (2, "invalid_verdict"),
        (3, "invalid_verdict"),
        (4, "unknown_report"),
    ]


def test_report_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, outputs
):
    # Synthetic files; a.csv intentionally contains a malformed line.
    files = {
        "a.csv": [
            "\ufeffID,Prod,Quant,Val,Insp\r",
            '"v1,p1,1,2,ok\r',
            "",
            "v2,p2,NA,4,unkn\r",
        ],
        "b.csv": ["ID,Prod,Quant,Val,Insp", *(f"v{n},p,{n},1,ok" for n in range(300))],
    }
    input_dir = Path(tmp_path, "files")
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        actual = to_pandas(read_report_lines(spark, str(input_dir)), "line_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual.line_id.tolist() == list(range(1, 306))
    assert all(
        row.line_text == files[row.file_name][row.line_no - 1].lstrip("\ufeff")
        for row in actual.itertuples()
    )

    cleaning.ingest_report_folder(spark, str(input_dir), outputs.folder)
    assert outputs["reports"].read().count() == 301
    quarantined_df = outputs["quarantine"].read().select("line_no", "status")
    assert sorted(quarantined_df.collect()) == [(2, "malformed"), (3, "blank")]


def test_series_folder_ingestion_matches_table_ingestion(
    spark, awkward_dir, tmp_path, outputs
):
    for i, text in enumerate(awkward.SERIES_FILES[:-2]):
        Path(tmp_path, f"{i}.csv").write_bytes(text.encode())
    folder_df = reshaping.ingest_series_folder(spark, str(tmp_path))
    table_df = reshaping.ingest_series_files(spark, awkward_dir, outputs.folder)
    assert_same_frames(
        folder_df.drop("file_id").dropna(), table_df.drop("file_id").dropna()
    )
    assert to_pandas(outputs["quarantine"].read()).reason.value_counts().to_dict() == {
        "wrong_cell_count": 3,
        "bad_year": 3,
        "empty_file": 2,
        "repeated_series": 1,
        "unnamed_series": 1,
        "no_year_column": 1,
        "no_series": 1,
    }
