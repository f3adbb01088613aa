"""Tests that loads and merges are idempotent and resumable. Malformed lines are synthetic test data."""

import json
from datetime import date, datetime

import pytest

from sprintgauge import Settings
from sprintgauge.maintenance import (
    audits,
    issue_tables,
    metric_tables,
    plan_sheets,
    snapshot_feed,
)
from sprintgauge.sources.readers import read_capacity_plan, read_snapshots, read_table
from sprintgauge.sources.tables import StoredTable
from tests.builders import SPRINT_START, make_plan_row, make_raw_lines, make_snapshot
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.failures import InjectedFailure, fail_at_call


def read_stored_table(spark, output, name):
    return StoredTable(spark, f"{output}/{name}").read()


def make_feed_line(key, **fields):
    return json.dumps(
        {"key": key, "execution_timestamp": "2025-05-08T02:00:00Z", **fields}
    )


def test_feed_round_trip_preserves_snapshots(spark, messy, tables, output):
    snapshots_df = (
        read_snapshots(spark, messy).drop("snapshot_id", "loaded_at").distinct()
    )
    records = (
        row.asDict()
        for row in snapshots_df.withColumnsRenamed(
            snapshot_feed.FEED_FIELD_MAPPING
        ).collect()
    )
    lines = [
        json.dumps(record, default=lambda timestamp: f"{timestamp.isoformat()}Z")
        for record in records
    ]
    snapshot_feed.snapshot_feed_load(
        spark, tables(snapshot_feed=make_raw_lines(*lines)), output=output
    )
    loaded_df = read_snapshots(
        spark, {"issue_snapshots": read_stored_table(spark, output, "issue_snapshots")}
    )
    assert collect_sorted_rows(loaded_df, *snapshots_df.columns) == collect_sorted_rows(
        snapshots_df
    )


def test_feed_reload_appends_only_new_lines(spark, tables, output):
    initial_lines = make_raw_lines(
        make_feed_line("A-1"), '{"key":', make_feed_line("A-1"), None
    )
    new_lines = make_raw_lines(make_feed_line("A-2"), first_id=5, file_name="later")
    for lines in (initial_lines, initial_lines + new_lines):
        snapshot_feed.snapshot_feed_load(
            spark, tables(snapshot_feed=lines), output=output
        )
    assert collect_sorted_rows(
        read_stored_table(spark, output, "issue_snapshots"), "issue_key"
    ) == [("A-1",), ("A-2",)]
    assert collect_sorted_rows(read_stored_table(spark, output, "feed_quarantine")) == [
        (2, "upload", '{"key":', "malformed"),
        (3, "upload", make_feed_line("A-1"), "repeat"),
        (4, "upload", None, "malformed"),
    ]


def test_feeds_with_overlapping_line_ids_get_unique_stable_snapshot_ids(
    spark, tables, output
):
    feeds = [
        make_raw_lines(make_feed_line("A-1"), make_feed_line("A-2")),
        make_raw_lines(make_feed_line("B-1")),
    ]
    id_mappings = []
    for lines in (*feeds, feeds[0]):
        snapshot_feed.snapshot_feed_load(
            spark, tables(snapshot_feed=lines), output=output
        )
        id_mappings.append(
            dict(
                collect_sorted_rows(
                    read_snapshots(spark, output), "snapshot_id", "issue_key"
                )
            )
        )
    assert list(id_mappings[1].values()) == ["A-1", "A-2", "B-1"]
    assert id_mappings[0].items() < id_mappings[1].items() == id_mappings[2].items()


def test_plan_sheet_load_is_idempotent(spark, tables, output):
    long_name = 'a "b", ' * 5_000
    escaped_name = long_name.replace('"', '""')
    source = tables(
        plan_sheet_lines=make_raw_lines(
            "Staff No,,,,,,", f'U1,S,"{escaped_name}", 7.5 ,,,', ",,", "U2,S,M,n/a,,,"
        )
    )
    for _ in range(2):
        plan_sheets.plan_sheet_load(spark, source, output)
    valid_df = read_capacity_plan(
        spark, {"capacity_plan": read_stored_table(spark, output, "plan_revisions")}
    )
    assert collect_sorted_rows(valid_df) == [
        ("U1", "S", long_name, 7.5, None, None, None)
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, output, "sheet_quarantine")
    ) == [(4, "upload", "U2,S,M,n/a,,,", "bad_capacity")]


def test_capacity_plan_upsert_is_idempotent(spark, messy, output):
    merged_df = plan_sheets.capacity_plan_upsert(spark, messy, output)
    source = {
        "capacity_plan": merged_df,
        "plan_sheet_lines": read_table(spark, messy, "plan_sheet_lines"),
    }
    rerun_df = plan_sheets.capacity_plan_upsert(spark, source, output)
    assert collect_sorted_rows(
        rerun_df, *plan_sheets.PLAN_SCHEMA.names
    ) == collect_sorted_rows(merged_df, *plan_sheets.PLAN_SCHEMA.names)


def test_interrupted_merge_resumes_from_first_unmerged_month(spark, tables, output):
    snapshots = [
        make_snapshot(hour=2, status="Done", loaded_at=datetime(2025, 5, 31, 23, 59)),
        make_snapshot(hour=1, loaded_at=datetime(2025, 6, 1)),
        make_snapshot(hour=0, loaded_at=datetime(2025, 12, 5)),
    ]
    source = tables(issue_snapshots=snapshots)
    table = issue_tables.issue_state_table(spark, output)
    with fail_at_call(issue_tables, "merge_batch", 2), pytest.raises(InjectedFailure):
        issue_tables.current_issues_merge(spark, source, output)
    assert collect_sorted_rows(table.read(), "status", "snapshots") == [("Done", 1)]

    assert collect_sorted_rows(
        issue_tables.current_issues_merge(spark, source, output), "status", "snapshots"
    ) == [("Done", 3)]
    assert [label[:7] for label in table.log.labels()] == [
        "2025-05",
        "2025-06",
        "2025-12",
    ]


def test_merge_reprocesses_month_with_new_snapshots_without_double_counting(
    spark, tables, output
):
    first = make_snapshot(hour=0, sprint_name=None)
    second = make_snapshot(hour=1, sprint_name=None, status="Done")
    issue_tables.current_issues_merge(spark, tables(issue_snapshots=[first]), output)
    updated_source = tables(issue_snapshots=[first, first, second])
    assert_matches_sql(
        issue_tables.current_issues_merge(spark, updated_source, output),
        "current_issues_merge",
        updated_source,
    )


def test_merge_processes_changed_months_and_skips_unchanged_month(
    spark, tables, output
):
    may, june, july = (datetime(2025, month, 2) for month in (5, 6, 7))
    existing_rows = [
        make_snapshot(hour=3, loaded_at=may),
        make_snapshot(hour=9, status="Done", loaded_at=june),
    ]
    existing_rows.append(make_snapshot("A-2", 0, sprint_name=None, loaded_at=june))
    issue_tables.current_issues_merge(
        spark, tables(issue_snapshots=existing_rows), output
    )
    new_rows = [
        make_snapshot(hour=1, loaded_at=may),
        make_snapshot(hour=5, loaded_at=july),
        make_snapshot("A-3", loaded_at=july),
    ]
    new_rows += [
        make_snapshot("A-2", hour, sprint_name=None, loaded_at=month)
        for hour, month in [(4, may), (2, july)]
    ]
    updated_source = tables(issue_snapshots=existing_rows + new_rows)
    assert_matches_sql(
        issue_tables.current_issues_merge(spark, updated_source, output),
        "current_issues_merge",
        updated_source,
    )
    labels = issue_tables.issue_state_table(spark, output).log.labels()
    assert [label[:7] for label in labels] == [
        "2025-05",
        "2025-06",
        "2025-05",
        "2025-07",
    ]


def test_merge_writes_only_issues_in_current_batch(spark, tables, output):
    snapshots = [
        make_snapshot(f"A-{n}", sprint_name=name) for n in range(20) for name in "ST"
    ]
    snapshots.append(
        make_snapshot("A-7", 1, status="Done", loaded_at=datetime(2025, 6, 1))
    )
    assert (
        issue_tables.current_issues_merge(
            spark, tables(issue_snapshots=snapshots), output
        ).count()
        == 40
    )
    written_df = spark.read.parquet(
        issue_tables.issue_state_table(spark, output).log.latest().folder
    )
    assert collect_sorted_rows(
        written_df, "issue_key", "sprint_name", "status", "snapshots"
    ) == [("A-7", "S", "Done", 2)]


def test_merge_handles_null_keys_missing_ids_and_duplicate_rows(spark, tables):
    june = datetime(2025, 6, 1)
    snapshots = [
        *[make_snapshot("A-1", 0, sprint_name=None)] * 2,
        make_snapshot("A-1", 1, sprint_name=None, status=None, loaded_at=june),
        make_snapshot("A-1", 0, sprint_name=""),
        make_snapshot("A-2", 0, snapshot_id=None),
        make_snapshot("A-2", execution_timestamp=None, status="Hold", loaded_at=june),
        make_snapshot(None, 1, status="Done"),
        make_snapshot(None, 0, status="Hold", loaded_at=june),
    ]
    merged_df = issue_tables.current_issues_merge(
        spark, tables(issue_snapshots=snapshots)
    )
    assert collect_sorted_rows(
        merged_df, "issue_key", "sprint_name", "status", "first_seen", "snapshots"
    ) == [
        (None, "S", "Hold", SPRINT_START, 1),
        ("A-1", None, None, SPRINT_START, 2),
        ("A-1", "", "Open", SPRINT_START, 1),
        ("A-2", "S", "Open", SPRINT_START, 1),
    ]


def test_rerun_overwrites_state_history(spark, tables, output):
    for key in ("A-1", "A-2"):
        issue_tables.issue_state_history(
            spark, tables(issue_snapshots=[make_snapshot(key)]), output=output
        )
    assert collect_sorted_rows(
        read_stored_table(spark, output, "issue_state_history"), "issue_key"
    ) == [("A-2",)]


def test_refresh_recomputes_only_sprints_with_new_snapshots_and_drops_ended_sprints(
    spark, tables, output
):
    yesterday = datetime(2025, 5, 7)
    snapshots = [
        make_snapshot("A-1", sprint_name="moved"),
        make_snapshot(
            "A-1", 1, sprint_name="moved", story_points="8", loaded_at=yesterday
        ),
        make_snapshot("A-2", sprint_name="new", loaded_at=yesterday),
        make_snapshot("A-3", sprint_name="quiet", sprint_end_date=datetime(2025, 5, 9)),
    ]
    plan = [make_plan_row(sprint=name) for name in ("moved", "new", "quiet")]

    def run_refresh(plan, day):
        source = tables(issue_snapshots=snapshots, capacity_plan=plan)
        settings = Settings(datetime(2025, 5, day))
        result_df = metric_tables.sprint_metrics_refresh(
            spark, source, settings, output
        )
        return collect_sorted_rows(
            result_df, "sprint_name", "assigned_points", "change"
        )

    assert run_refresh(plan, 8) == [
        ("moved", 8, "updated"),
        ("new", 3, "inserted"),
        ("quiet", 3, "unchanged"),
    ]
    assert run_refresh(plan[:2], 8) == [
        ("moved", 8, "unchanged"),
        ("new", 3, "unchanged"),
        ("quiet", 3, "unchanged"),
    ]
    assert run_refresh(plan, 9) == [("moved", 8, "unchanged"), ("new", 3, "unchanged")]


def test_backfill_fills_missing_dates_and_reruns_only_requested_dates(
    spark, tables, output
):
    def run_backfill(points, first_day, last_day, **options):
        source = tables(
            issue_snapshots=[make_snapshot(story_points=points)],
            capacity_plan=[make_plan_row()],
        )
        date_range = {
            "first_date": date(2025, 5, first_day),
            "last_date": date(2025, 5, last_day),
        }
        metric_tables.sprint_metrics_backfill(
            spark, source, output=output, **date_range, **options
        )
        return [
            (run_date.day, points)
            for run_date, points in collect_sorted_rows(
                table.read(), "run_date", "assigned_points"
            )
        ]

    table = metric_tables.metrics_history_table(spark, output)
    assert run_backfill("1", 1, 8) == [(8, 1)]
    assert sorted(table.partitions()) == [("2025-05-01",), ("2025-05-08",)]
    assert run_backfill("2", 1, 22) == [(8, 1), (15, 2)]
    assert run_backfill("3", 8, 8, rerun=True) == [(8, 3), (15, 2)]


@pytest.mark.parametrize(("latest_first", "days"), [(False, [8, 15]), (True, [8])])
def test_backfill_uses_snapshots_only_after_their_load_time(
    spark, tables, latest_first, days
):
    late_backlog_snapshot = make_snapshot(
        hour=1, backlog="Y", loaded_at=datetime(2025, 5, 8)
    )
    source = tables(
        issue_snapshots=[make_snapshot(), late_backlog_snapshot],
        capacity_plan=[make_plan_row()],
    )
    settings = Settings(as_of=datetime(2025, 5, 15), latest_first=latest_first)
    result_df = metric_tables.sprint_metrics_backfill(spark, source, settings)
    assert [
        run_date.day for (run_date,) in collect_sorted_rows(result_df, "run_date")
    ] == days


def test_quality_audit_lists_failed_checks_per_snapshot(spark, tables, output):
    duplicate = make_snapshot("A-2", snapshot_id=2, story_points="XL", member_id="u1")
    tied_snapshots = [
        make_snapshot("A-3", snapshot_id=3, sprint_name=None),
        make_snapshot("A-3", snapshot_id=4, sprint_name=None),
    ]
    source = tables(
        issue_snapshots=[
            make_snapshot(snapshot_id=1),
            duplicate,
            duplicate,
            *tied_snapshots,
        ]
    )
    audits.snapshot_quality_audit(spark, source, output=output)
    assert collect_sorted_rows(
        read_stored_table(spark, output, "snapshot_faults"), "snapshot_id", "faults"
    ) == [
        (2, ["repeated", "bad_points", "untidy_ids"]),
        (3, ["tied"]),
        (4, ["tied"]),
    ]
