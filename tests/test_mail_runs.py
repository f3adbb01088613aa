"""Tests for the output tables written by mail runs. Model replies are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sprintgauge import Settings
from sprintgauge.reports import mail_runs
from sprintgauge.reports.commentary import LanguageModel
from sprintgauge.reports.ingest_run import ingest_to_outbox_run
from sprintgauge.reports.mailing import MailOptions
from sprintgauge.reports.outbox import (
    outbox_table,
    pending_table,
    request_table,
    skipped_table,
)
from sprintgauge.reports.replies import FALLBACK_INSIGHTS
from sprintgauge.sources.readers import read_snapshots
from sprintgauge.sources.tables import StoredTable
from tests.builders import (
    SPRINT_START,
    answer_body,
    make_plan_row,
    make_raw_lines,
    make_reply,
    make_routing_rule,
    make_snapshot,
    write_tables,
)
from tests.compare import collect_sorted_rows

TODAY = date(2025, 5, 8)
LAST_WEEK = date(2025, 5, 1)


def read_outbox_keys_from_manifest(output):
    """Return the sorted report keys from the folders listed in the latest outbox manifest, without using Spark."""
    outbox_dir = Path(output, "outbox")
    manifest = max(
        outbox_dir.glob("*/_COMMITTED*"),
        key=lambda marker: int(marker.parent.name.partition("=")[2]),
    )
    part_files = [
        part_file
        for folder in manifest.read_text().split()
        for part_file in (outbox_dir / folder).glob("*.parquet")
    ]
    return sorted(
        key
        for part_file in part_files
        for key in pq.ParquetFile(part_file).read()["report_key"].to_pylist()
    )


@pytest.fixture(scope="module")
def two_teams(tmp_path_factory):
    attempt = {
        "run_date": TODAY,
        "report_kind": "manager",
        "attempted_at": SPRINT_START,
    }
    return write_tables(
        tmp_path_factory.mktemp("two_teams"),
        issue_snapshots=[
            make_snapshot("A-1"),
            make_snapshot("B-1", sprint_name="unrouted", member_id="U2", manager="M2"),
        ],
        capacity_plan=[make_plan_row(), make_plan_row("U2", "unrouted", "M2")],
        routing_rules=[
            make_routing_rule(1, "S", ["lead@example.com", "m1@example.com"])
        ],
        contacts=[{"manager": "M1", "manager_email": "m1@example.com"}],
        model_replies=[
            make_reply("S", answer_body("<html_output><p>On track</p></html_output>"))
        ],
        prompt_templates=[{"template_name": "report", "body": "Review {sprint_name}"}],
        send_log=[
            {**attempt, "attempt_id": 1, "report_key": "M1", "outcome": "sent"},
            {**attempt, "attempt_id": 2, "report_key": "M2", "outcome": "failed"},
        ],
    )


def test_combined_run_writes_outbox_request_and_skipped_tables(
    spark, two_teams, output
):
    summary_df = mail_runs.combined_mail_run(
        spark, two_teams, output=output, mail=MailOptions(sender="me@example.com")
    )
    assert collect_sorted_rows(summary_df) == [
        ("manager", 2, 0, 0, 2, 2, 2, True),
        ("sprint", 2, 1, 0, 1, 0, 2, True),
    ]

    outbox_df = outbox_table(spark, output).read()
    assert collect_sorted_rows(
        outbox_df, "run_date", "report_kind", "report_key", "sender", "recipients"
    ) == [
        (TODAY, "manager", "M1", "me@example.com", ["m1@example.com"]),
        (TODAY, "manager", "M2", "me@example.com", ["reports@example.com"]),
        (
            TODAY,
            "sprint",
            "S",
            "me@example.com",
            ["lead@example.com", "m1@example.com"],
        ),
    ]
    message = outbox_df.filter("report_kind = 'sprint'").first()
    assert (message.subject, "<p>On track</p>" in message.html) == (
        "Sprint Analysis Report for S",
        True,
    )
    assert collect_sorted_rows(skipped_table(spark, output).read()) == [
        (TODAY, "sprint", "unrouted", "no_recipients")
    ]
    requests_df = request_table(spark, output).read()
    assert collect_sorted_rows(requests_df, "report_key", "prompt") == [
        ("M1", "Review "),
        ("M2", "Review "),
        ("S", "Review S"),
    ]


def test_rerun_overwrites_only_matching_date_and_kind_partitions(
    spark, two_teams, empty, output
):
    def read_and_verify_outbox():
        rows = collect_sorted_rows(
            outbox_table(spark, output).read(), "run_date", "report_kind", "report_key"
        )
        assert read_outbox_keys_from_manifest(output) == sorted(key for *_, key in rows)
        return rows

    unaffected_rows = [(LAST_WEEK, "sprint", "S"), (TODAY, "manager_sprint", "M1|S")]
    mail_runs.sprint_mail_run(
        spark, two_teams, Settings(as_of=datetime(2025, 5, 1)), output
    )
    mail_runs.sprint_mail_run(spark, two_teams, output=output)
    mail_runs.manager_sprint_mail_run(spark, two_teams, output=output)
    mail_runs.sprint_mail_run(spark, two_teams, output=output)
    assert read_and_verify_outbox() == [*unaffected_rows, (TODAY, "sprint", "S")]

    summary_df = mail_runs.combined_mail_run(spark, empty, output=output)
    assert collect_sorted_rows(summary_df) == [
        (kind, 0, 0, 0, 0, 0, 0, False) for kind in ("manager", "sprint")
    ]
    assert read_and_verify_outbox() == unaffected_rows


def test_recipient_overrides_replace_routing_and_failed_model_calls_use_fallback(
    spark, two_teams, output
):
    def fake_call(request):
        if json.loads(request)["input"] != "Review unrouted":
            raise ConnectionError
        return 201, json.dumps({"response": {"answer": "Fresh"}})

    mail_options = MailOptions(
        override_recipients=[["a@example.com"], "b@example.com"],
        model=LanguageModel(fake_call),
    )
    mail_runs.combined_mail_run(spark, two_teams, output=output, mail=mail_options)
    messages = outbox_table(spark, output).read().collect()
    assert [message.recipients for message in messages] == [
        ["a@example.com", "b@example.com"]
    ] * 4
    for message in messages:
        assert (
            "Fresh" if message.report_key == "unrouted" else FALLBACK_INSIGHTS
        ) in message.html


def test_long_report_is_paginated_across_messages(spark, tables, output):
    member_ids = ["U1", "U2", "U3"]
    source = tables(
        issue_snapshots=[
            make_snapshot(f"A-{member_id}", member_id=member_id)
            for member_id in member_ids
        ],
        capacity_plan=[make_plan_row(member_id) for member_id in member_ids],
        routing_rules=[make_routing_rule(1, "S$", ["lead@example.com"])],
        model_replies=[make_reply("S", answer_body("On track"))],
    )
    mail_runs.sprint_mail_run(spark, source, Settings(page_size=2), output)
    first, second = collect_sorted_rows(
        outbox_table(spark, output).read(), "report_key", "subject", "html"
    )
    assert first[:2] == ("S", "Sprint Analysis Report for S")
    assert second[:2] == ("S (page 2)", "Sprint Analysis Report for S (page 2)")
    assert [
        [member_id for member_id in member_ids if member_id in page[2]]
        for page in (first, second)
    ] == [["U1", "U2"], ["U3"]]
    assert "On track" in first[2] and "On track" in second[2]


def test_combined_run_continues_when_one_report_kind_is_empty(spark, tables):
    source = tables(
        issue_snapshots=[make_snapshot(manager=None)],
        capacity_plan=[make_plan_row()],
        routing_rules=[make_routing_rule(1, "", ["all@example.com"])],
    )
    summary_df = mail_runs.combined_mail_run(spark, source)
    assert collect_sorted_rows(summary_df, "report_kind", "messages", "succeeded") == [
        ("manager", 0, False),
        ("sprint", 1, True),
    ]


def test_summary_test_run_skips_model_requests_and_logs_counts(
    spark, two_teams, output, caplog
):
    with caplog.at_level("INFO", "sprintgauge"):
        mail_runs.sprint_summary_test_run(spark, two_teams, output=output)
    assert "Found 2 sprints and wrote 2 messages" in caplog.text
    assert not request_table(spark, output).versions()
    outbox_df = outbox_table(spark, output).read()
    assert (
        collect_sorted_rows(outbox_df, "report_kind", "recipients")
        == [("sprint_summary", list(mail_runs.TEST_RECIPIENTS))] * 2
    )
    assert (
        "<b>LLM insights are not enabled for this test run.</b>"
        in outbox_df.first().html
    )


def test_resume_queues_unsent_reports_idempotently(spark, two_teams, output):
    for _ in range(2):
        mail_runs.mail_run_resume(spark, two_teams, output=output)
    assert collect_sorted_rows(
        pending_table(spark, output).read(), "report_key", "action", "recipients"
    ) == [
        ("M1|S", "first_send", ["m1@example.com"]),
        ("M2", "retry", ["reports@example.com"]),
        ("S", "first_send", ["lead@example.com", "m1@example.com"]),
    ]


def test_manager_run_skips_managers_without_members_and_shows_alerts_when_enabled(
    spark, tables, output
):
    # M2's only issue was reassigned to a manager missing from the capacity plan, so it counts in M2's metrics but is on no member card.
    reassigned = [
        make_snapshot("B-1", 0, member_id="U2", manager="M2"),
        make_snapshot("B-1", 1, member_id="U2", manager="M9"),
    ]
    source = tables(
        issue_snapshots=[
            make_snapshot(story_points="14"),
            make_snapshot("A-2", sprint_name="T"),
            *reassigned,
        ],
        capacity_plan=[
            make_plan_row(),
            make_plan_row(sprint="T", capacity=5.0),
            make_plan_row("U2", manager="M2"),
        ],
        contacts=[
            {"manager": "M1", "manager_email": address}
            for address in ("z@example.com", "a@example.com", "")
        ],
    )
    result_df = mail_runs.manager_mail_run(
        spark, source, output=output, mail=MailOptions(show_alerts=True)
    )
    subject = "Manager-wise Sprint Analysis Report for M1"
    assert collect_sorted_rows(result_df.drop("html")) == [
        (TODAY, "M1", 15, 17, ["a@example.com"], None, subject, 2, FALLBACK_INSIGHTS),
        (TODAY, "M2", 10, 3, ["reports@example.com"], "no_members", None, None, None),
    ]
    assert collect_sorted_rows(skipped_table(spark, output).read()) == [
        (TODAY, "manager", "M2", "no_members")
    ]
    [message] = outbox_table(spark, output).read().collect()
    assert "member overloaded, U1, 140.0% of capacity" in message.html


def test_review_evaluates_listed_sprints_independently_without_model_requests(
    spark, tables, output
):
    ended_sprint = {"sprint_name": "old", "sprint_end_date": SPRINT_START}
    source = tables(
        issue_snapshots=[
            make_snapshot(
                "A-1", story_points="14", assignee="al<@example.com", **ended_sprint
            ),
            make_snapshot("A-2", member_id="U2", status="Done", **ended_sprint),
            make_snapshot("A-3", story_points="6", assignee="al<@example.com"),
            make_snapshot("B-1", member_id="U3", manager="M2", story_points="11"),
            make_snapshot("C-1", sprint_name="unnamed"),
        ],
        capacity_plan=[
            *(make_plan_row(sprint=name) for name in ("old", "S", "unnamed")),
            make_plan_row("U2", "old", capacity=0.0),
            make_plan_row("U3", manager="M2"),
        ],
        review_sprints=[
            {"sprint_name": name} for name in ("old", "S", "S", None, "unknown")
        ],
        contacts=[{"manager": "M1", "manager_email": "m1@example.com"}],
    )
    overallocated_alert = ("overallocated", None, None)
    recipients = ["m1@example.com"]
    member_alerts = [
        ("member_overloaded", "U2", None),
        ("member_overloaded", "al<", 140),
    ]
    assert collect_sorted_rows(
        mail_runs.sprint_review_run(spark, source, output=output).drop("html")
    ) == [
        (
            "M1",
            "S",
            10,
            6,
            0,
            0,
            recipients,
            None,
            ["al<"],
            [("unused_capacity", None, None)],
        ),
        (
            "M1",
            "old",
            10,
            17,
            5.88,
            2,
            recipients,
            None,
            ["U2", "al<"],
            [overallocated_alert, *member_alerts],
        ),
        ("M2", "S", 10, 11, 0, 1, [], "no_recipients", None, [overallocated_alert]),
    ]
    reviews_df = (
        outbox_table(spark, output).read().filter("report_kind = 'sprint_review'")
    )
    pages = dict(collect_sorted_rows(reviews_df, "report_key", "html"))
    assert list(pages) == ["M1|S", "M1|old"]
    for expected_text in (
        "Hello M1!",
        "Take work out of the sprint",
        "al&lt;, 140.0% of capacity",
    ):
        assert expected_text in pages["M1|old"]
    assert "Insights" not in pages["M1|old"]
    assert not request_table(spark, output).versions()


def test_ingest_to_outbox_processes_raw_lines_idempotently(spark, tables, output):
    def make_feed_line(points):
        fields = {
            "key": "A-1",
            "sprint_name": "S",
            "staff_no": "U1",
            "backlog": "N",
            "story_points": points,
        }
        return json.dumps(
            {**fields, "execution_timestamp": f"{SPRINT_START.isoformat()}Z"}
        )

    # The malformed lines are synthetic test data.
    source = tables(
        issue_snapshots=[
            make_snapshot("A-1", snapshot_id=900),
            make_snapshot("A-2", snapshot_id=1),
        ],
        snapshot_feed=make_raw_lines(make_feed_line(5), make_feed_line(8), "{"),
        capacity_plan=[make_plan_row()],
        plan_sheet_lines=make_raw_lines(
            "U1,S,M1,4,,,", "U2,S,M1,6,,,", "U3,S,M1,n/a,,,"
        ),
        routing_rules=[make_routing_rule(1, "S", ["lead@example.com"])],
    )
    for _ in range(2):
        result_df = ingest_to_outbox_run(spark, source, output=output).drop("html")
        assert collect_sorted_rows(result_df) == [
            ("S", 10, 11, 2, 0, 0, "OVERALLOCATED", 1, 2, ["lead@example.com"], None, 2)
        ]
    assert read_snapshots(spark, output).count() == 4
    assert [
        StoredTable(spark, f"{output}/{name}_quarantine").read().count()
        for name in ("feed", "sheet")
    ] == [1, 1]
    assert read_outbox_keys_from_manifest(output) == ["S"]
