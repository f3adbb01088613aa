"""Tests for the command-line interface."""

import json

import pytest

from sprintgauge.catalog import JOBS
from sprintgauge.cli import main
from sprintgauge.reports.outbox import outbox_table
from sprintgauge.sources.tables import StoredTable
from tests.builders import make_plan_row, make_raw_lines, make_snapshot
from tests.compare import collect_sorted_rows


@pytest.fixture
def source(spark, tables, monkeypatch):
    monkeypatch.setattr("sprintgauge.cli.build_session", lambda: spark)
    return tables(
        issue_snapshots=[make_snapshot(), make_snapshot("A-2", member_id="U2")],
        capacity_plan=[make_plan_row()],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_prints_result_when_output_is_omitted(source, capsys):
    main(["workload_distribution", "--source", source, "--top", "1"])
    stdout = capsys.readouterr().out
    assert "U1" in stdout
    assert "U2" not in stdout


def test_mail_run_applies_date_path_and_recipient_options(spark, source, output):
    options = [
        "--as-of",
        "2025-05-02",
        "--no-use-model",
        "--override-recipients",
        "a@example.com",
    ]
    main(["sprint_mail_run", "--source", source, "--output", output, *options])
    [(run_date, recipients)] = collect_sorted_rows(
        outbox_table(spark, output).read(), "run_date", "recipients"
    )
    assert (str(run_date), recipients) == ("2025-05-02", ["a@example.com"])
    assert StoredTable(spark, f"{output}/results/sprint_mail_run").read().count() == 1


def test_analyses_loaded_feed_for_named_sprint_with_custom_types_and_statuses(
    spark, source, tables, output
):
    record = {
        "key": "A-1",
        "sprint_name": "S",
        "staff_no": "U1",
        "manager": "M1",
        "assignee": "Al",
        "backlog": "N",
    }
    record |= {"issue_type": "Feature", "status": "Shipped", "story_points": 3}
    feed = tables(
        snapshot_feed=make_raw_lines(
            json.dumps({**record, "execution_timestamp": "2025-05-08T02:00:00Z"})
        )
    )
    main(["snapshot_feed_load", "--source", feed, "--output", output])

    def run_and_collect(job, *columns):
        options = [
            "--story",
            "Feature",
            "--done",
            "Shipped",
            "Closed",
            "--team-underallocated",
            "0.2",
        ]
        main(
            [
                job,
                "--source",
                output,
                source,
                "--output",
                output,
                "--sprint-names",
                "S",
                *options,
            ]
        )
        return collect_sorted_rows(
            StoredTable(spark, f"{output}/results/{job}").read(), *columns
        )

    assert run_and_collect(
        "manager_sprint_analysis", "stories_count", "team_allocation_status"
    ) == [(1, "BALANCED")]
    assert run_and_collect(
        "member_points_performance", "assignee", "completion_rate"
    ) == [("Al", 100)]
