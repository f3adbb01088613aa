"""Tests that streaming jobs update their tables on each micro-batch and recover after a restart."""

import itertools
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sprintgauge import Settings, TableSource
from sprintgauge.sources import keyed_table
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.schemas import SCHEMAS
from sprintgauge.streaming import live_issues, live_load, monitors
from sprintgauge.streaming.runner import StreamOptions
from tests.builders import SPRINT_START, make_plan_row, make_snapshot, write_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.failures import fail_at_call


@pytest.fixture
def arrive(tmp_path):
    """Return a function that atomically adds a snapshot file to a streaming source and returns the source path."""
    folder = tmp_path / "issue_snapshots.parquet"
    file_ids = itertools.count()
    folder.mkdir()
    write_table(
        tmp_path / "capacity_plan.parquet",
        "capacity_plan",
        [make_plan_row("U1"), make_plan_row("U2", capacity=0.0)],
    )

    def add_snapshot_file(*snapshots):
        staged_file = tmp_path / f"{next(file_ids)}.parquet"
        write_table(staged_file, "issue_snapshots", snapshots)
        staged_file.rename(folder / staged_file.name)
        return str(tmp_path)

    return add_snapshot_file


def test_out_of_order_snapshot_does_not_overwrite_current_state(spark, arrive, output):
    live_issues.stream_current_issues(
        spark,
        arrive(make_snapshot("A-1", 5, status=None), make_snapshot("A-2")),
        output,
    )
    source = arrive(
        make_snapshot("A-1", 1, status="Hold"), make_snapshot("A-2", 1, status="Done")
    )
    result = live_issues.stream_current_issues(spark, source, output)
    assert collect_sorted_rows(result, "issue_key", "status") == [
        ("A-1", None),
        ("A-2", "Done"),
    ]


def test_late_snapshot_corrects_previously_written_status_changes(
    spark, arrive, output
):
    def collect_status_changes(source):
        result = live_issues.stream_status_changes(spark, source, output=output)
        return [
            ((ts - SPRINT_START) / timedelta(hours=1), kind)
            for ts, kind in collect_sorted_rows(result, "changed_at", "kind")
        ]

    assert collect_status_changes(
        arrive(make_snapshot(hour=0), make_snapshot(hour=9, status="Done"))
    ) == [(9, "completed")]
    late_snapshots = [
        make_snapshot(hour=3, status="Hold"),
        make_snapshot(hour=6, status="Done"),
    ]
    assert collect_status_changes(arrive(*late_snapshots)) == [
        (3, "held"),
        (6, "completed"),
    ]


def test_newly_active_sprint_includes_rows_from_earlier_batches(spark, arrive, output):
    source = arrive(make_snapshot("A-1", sprint_end_date=SPRINT_START))
    assert live_load.stream_sprint_load(spark, source, output=output).isEmpty()
    source = arrive(make_snapshot("A-2", backlog="Y"))
    result = live_load.stream_sprint_load(spark, source, output=output)
    assert collect_sorted_rows(result, "sprint_name", "assigned_points") == [("S", 3)]


def test_reassignment_withdraws_old_alert_and_raises_new_alert(spark, arrive, output):
    live_load.stream_overload_alerts(
        spark, arrive(make_snapshot(story_points="14")), output=output
    )
    source = arrive(make_snapshot(hour=1, story_points="14", member_id="U2"))
    assert collect_sorted_rows(
        live_load.stream_overload_alerts(spark, source, output=output)
    ) == [("U2", "S", 1, 14, 0)]
    reassigned_at = SPRINT_START + timedelta(hours=1)
    assert collect_sorted_rows(live_load.alert_log_table(spark, output).read()) == [
        ("U1", "S", SPRINT_START, "raised", 1, 14, 10),
        ("U1", "S", reassigned_at, "withdrawn", 0, 0, 10),
        ("U2", "S", reassigned_at, "raised", 1, 14, 0),
    ]


def test_alert_log_handles_intra_batch_changes_late_data_and_version_cleanup(
    spark, arrive, output, monkeypatch
):
    def collect_alert_changes(log_df):
        return [
            ((ts - SPRINT_START) / timedelta(hours=1), change)
            for ts, change in collect_sorted_rows(log_df, "changed_at", "change")
        ]

    monkeypatch.setattr(keyed_table, "MAX_LIVE_WRITES", 1)
    source = arrive(
        make_snapshot(hour=2, story_points="14"),
        make_snapshot(hour=3, story_points="15"),
        make_snapshot(hour=4),
    )
    assert collect_alert_changes(
        live_load.overload_alert_log(spark, source, output=output)
    ) == [(2, "raised"), (4, "withdrawn")]
    live_load.overload_alert_log(
        spark,
        arrive(make_snapshot(hour=1, story_points="20")),
        Settings(max_group_rows=1),
        output,
    )

    table = live_load.alert_log_table(spark, output)
    active_folders = {
        Path(folder).parents[1]
        for folders in table.log.partitions().values()
        for folder in folders
    }
    assert (
        superseded_folders := set(Path(table.log.location).iterdir()) - active_folders
    )
    for folder in superseded_folders:
        shutil.rmtree(folder)
    assert collect_alert_changes(table.read()) == [(1, "raised"), (4, "withdrawn")]


def test_catalog_table_streams_without_copying_and_respects_bytes_per_batch(
    spark, arrive, output
):
    folder = f"{arrive(make_snapshot())}/issue_snapshots.parquet"
    spark.catalog.createTable("arriving", folder, schema=SCHEMAS["issue_snapshots"])
    source = {"issue_snapshots": TableSource("arriving", "table")}
    one_file_per_batch = StreamOptions(bytes_per_batch=1)
    live_issues.stream_current_issues(spark, source, output, one_file_per_batch)
    for key in ("A-2", "A-3"):
        arrive(make_snapshot(key))
    assert (
        live_issues.stream_current_issues(
            spark, source, output, one_file_per_batch
        ).count()
        == 3
    )
    assert len(live_issues.current_issues_table(spark, output).log.labels()) == 3
    assert not list(Path(output).glob("*/replay"))


def test_polling_rejects_single_file_source(spark, empty):
    with pytest.raises(ValueError, match="can be polled"):
        live_issues.stream_current_issues(
            spark, empty, stream=StreamOptions(poll_interval="1 second")
        )


def test_counts_resume_after_failure_without_loss_or_double_counting(
    spark, messy, output
):
    table = monitors.extraction_volume_table(spark, output)
    with fail_at_call(KeyedTable, "upsert", 2), pytest.raises(StreamingQueryException):
        monitors.stream_extraction_volume(spark, messy, output=output)
    assert table.log.labels() == ["batch-0"]
    assert not table.read().isEmpty()

    result = monitors.stream_extraction_volume(spark, messy, output=output)
    assert_matches_sql(result, "stream_extraction_volume", messy)
    assert table.log.labels() == ["batch-0", "batch-1", "batch-2"]


def test_batch_written_but_not_checkpointed_is_counted_once(spark, arrive, output):
    redelivered_snapshot = make_snapshot()
    source = arrive(redelivered_snapshot)
    with fail_at_call(KeyedTable, "upsert", 1, after=True), pytest.raises(
        StreamingQueryException
    ):
        monitors.stream_extraction_volume(spark, source, output=output)
    result = monitors.stream_extraction_volume(
        spark, arrive(redelivered_snapshot, make_snapshot("A-2")), output=output
    )
    assert collect_sorted_rows(result, "snapshots") == [(2,)]


def test_partially_written_batch_completes_on_restart(spark, arrive, output):
    source = arrive(make_snapshot(story_points="14"))
    with fail_at_call(KeyedTable, "reconcile", 1), pytest.raises(
        StreamingQueryException
    ):
        live_load.stream_overload_alerts(spark, source, output=output)
    assert collect_sorted_rows(
        live_load.stream_overload_alerts(spark, source, output=output)
    ) == [("U1", "S", 1, 14, 10)]


def test_accepts_streaming_dataframe_as_source(spark, arrive):
    folder = f"{arrive(make_snapshot())}/issue_snapshots.parquet"
    source = {
        "issue_snapshots": spark.readStream.schema(SCHEMAS["issue_snapshots"]).parquet(
            folder
        )
    }
    assert collect_sorted_rows(
        live_issues.stream_current_issues(spark, source), "issue_key"
    ) == [("A-1",)]


def test_job_with_poll_interval_runs_until_stopped(spark, arrive, output):
    source = arrive(make_snapshot())
    table = live_issues.current_issues_table(spark, output)
    polling_options = StreamOptions(poll_interval="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_issues.stream_current_issues, spark, source, output, polling_options
        )
        while not (table.log.labels() or future.done()):
            time.sleep(0.2)
        [query] = spark.streams.active
        try:
            arrive(make_snapshot("A-2"))
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result(), "issue_key") == [("A-1",), ("A-2",)]
