"""Test jobs on a small synthetic tracker dataset against rows calculated by hand from each job's definition.

Sprint S is active and has four issues worth 21 points against a planned capacity of 28. Sprint R has ended.
"""

from datetime import datetime, timedelta

import pytest

from sprintgauge.catalog import JOBS
from sprintgauge.reports.replies import FALLBACK_INSIGHTS
from tests.builders import (
    SPRINT_END,
    SPRINT_START,
    answer_body,
    make_plan_row,
    make_reply,
    make_routing_rule,
    make_snapshot,
    write_tables,
)
from tests.compare import collect_sorted_rows

R_START = datetime(2025, 4, 1)
R_END = datetime(2025, 4, 15)
REPORTING_LINE = {"senior_director": "SD", "director": "D", "associate_director": "AD"}


def make_ended_sprint_snapshot(issue_key, day_offset, **fields):
    sprint_fields = {
        "sprint_name": "R",
        "sprint_start_date": R_START,
        "sprint_end_date": R_END,
        "created": R_START,
    }
    return make_snapshot(
        issue_key,
        execution_timestamp=R_START + timedelta(day_offset),
        **sprint_fields,
        **fields
    )


INPUT_TABLES = {
    "issue_snapshots": [
        make_ended_sprint_snapshot("A-1", 0, story_points="6", issue_type="Task"),
        make_ended_sprint_snapshot("A-8", 1, story_points="2", issue_type="Task"),
        make_ended_sprint_snapshot(
            "A-8", 9, story_points="4", issue_type="Task", status="Done"
        ),
        make_ended_sprint_snapshot(
            "A-9", 6, story_points="1", issue_type="Task", status="Done"
        ),
        make_snapshot(
            "A-1",
            story_points="14",
            priority="High",
            spill_over_count=1,
            summary="Export ledger",
            component_s=["web", "api", "api"],
            fix_version_s=["v1", "v1"],
            most_recent_comment="Blocked by A-2, depends on Z-1, see A-3",
        ),
        make_snapshot(
            "A-2",
            member_id="U2",
            story_points="5",
            status="Done",
            priority="Highest",
            summary="LEDGER fix",
            component_s=["web"],
            fix_version_s=["v1"],
            epic_link="A-1",
            subtasks=["A-3"],
        ),
        make_snapshot(
            "A-3",
            member_id="U2",
            story_points="?",
            issue_type="Bug",
            priority="?",
            affects_version_s=["v1"],
        ),
        make_snapshot(
            "A-4",
            48,
            member_id="U3",
            manager="M2",
            email=" U2@example.com",
            story_points="2",
            status=None,
            created=SPRINT_START + timedelta(hours=144),
        ),
    ],
    "capacity_plan": [
        make_plan_row("U1", **REPORTING_LINE),
        make_plan_row("u1 ", manager="M0", capacity=2.0, **REPORTING_LINE),
        make_plan_row("U2", capacity=5.0, **REPORTING_LINE),
        make_plan_row("U3", manager="M3", capacity=4.0, **REPORTING_LINE),
        make_plan_row("U4", manager="M3", capacity=7.0, **REPORTING_LINE),
        make_plan_row("U1", "R"),
    ],
    "review_sprints": [{"sprint_name": "R"}],
    "routing_rules": [make_routing_rule(1, "R", ["lead@example.com"])],
    "contacts": [{"manager": "M1", "manager_email": ""}],
    "model_replies": [
        make_reply("S", answer_body("before <html_output> Fine </html_output> after")),
        make_reply("R", answer_body("superseded")),
        make_reply(
            "R", None, status=429, received_at=SPRINT_START + timedelta(minutes=10)
        ),
    ],
}

# Job name -> (columns excluded from the comparison, expected rows).
EXPECTED = {
    "sprint_metrics_corrected": (
        [],
        [("S", 4, 21, 5, 26, 5 / 21 * 100, "UNDERALLOCATED")],
    ),
    "scorecard_members": (
        [],
        [("M1", "U1", "u1@example.com", 10, 13, 5, 38.46, "OVERALLOCATED")],
    ),
    "capacity_insights": (
        [],
        [
            (
                "S",
                "underutilized",
                7,
                75,
                "75.0%",
                "The team is underutilized by 7.00 points.",
            )
        ],
    ),
    "team_observations": (["advice"], [("M1", "S", "overallocated", 19, 15, 4)]),
    "member_overload_alerts": (
        [],
        [("S", "U1", "u1@example.com", "M1", "U1", 10, 14, 140)],
    ),
    "release_readiness": ([], [("A", "v1", 2, 1, 0, 14, 1)]),
    "sprint_calendar": (
        [],
        [
            ("R", R_START, R_END, False, "April 01, 2025", "April 15, 2025", 6, 14),
            (
                "S",
                SPRINT_START,
                SPRINT_END,
                True,
                "May 01, 2025",
                "May 15, 2025",
                2,
                14,
            ),
        ],
    ),
    "status_distribution": (
        [],
        [
            ("R", "Done", 2, 2 / 3),
            ("R", "Open", 1, 1 / 3),
            ("S", None, 1, 0.25),
            ("S", "Done", 1, 0.25),
            ("S", "Open", 2, 0.5),
        ],
    ),
    "priority_distribution": (
        [],
        [
            ("R", "Medium", "medium", 3),
            ("S", "?", None, 1),
            ("S", "High", "high", 1),
            ("S", "Highest", "high", 1),
            ("S", "Medium", "medium", 1),
        ],
    ),
    "spillover_summary": ([], [("R", 3, 0, 0, 0), ("S", 4, 1, 0.25, 14)]),
    "primary_component": ([], [("R", None, 0), ("S", "web", 2)]),
    "scope_change_points": ([], [("R", 0, 0, 11, 0), ("S", 1, 2, 21, 2 / 21)]),
    "bug_story_ratio": ([], [("R", 0, 0, None), ("S", 1, 3, 1 / 3)]),
    "high_priority_progress": ([], [("R", 0, 0, 0, None), ("S", 1, 1, 14, 0.5)]),
    "sprint_focus_terms": ([], [("S", 1, "ledger", 2, 2)]),
    "idle_capacity": ([], [("U4", "S", 7, "M3", 0)]),
    "manager_card_reconciliation": (
        [],
        [("M1", 19, 2, 19, 0, "equal"), ("M2", 0, 1, 2, 2, "no_header")],
    ),
    "reporting_line_rollup": (
        ["utilization"],
        [
            (0, None, None, None, None, 4, 26, 21, 5),
            (1, "SD", None, None, None, 4, 26, 21, 5),
            (2, "SD", "D", None, None, 4, 26, 21, 5),
            (3, "SD", "D", "AD", None, 4, 26, 21, 5),
            (4, "SD", "D", "AD", "M1", 2, 15, 19, 5),
            (4, "SD", "D", "AD", "M3", 2, 11, 2, 0),
        ],
    ),
    "sprint_predictability": ([], [("R", 2, 8, 2, 1, 25)]),
    "spillover_journeys": ([], [("A-1", ["R", "S"], 1, 1, 6, 14, False)]),
    "issue_dependencies": (
        [],
        [("A-1", "A-2", False, "done", False), ("A-1", "Z-1", False, "unknown", None)],
    ),
    "epic_hierarchy_rollup": (
        [],
        [
            ("A-1", None, "A-1", 0, 3, 19, 5),
            ("A-2", "A-1", "A-1", 1, 2, 5, 5),
            ("A-3", "A-2", "A-1", 2, 1, 0, 0),
            ("A-4", None, "A-4", 0, 1, 2, 0),
            ("A-8", None, "A-8", 0, 1, 4, 4),
            ("A-9", None, "A-9", 0, 1, 1, 1),
        ],
    ),
    "person_identity_groups": (
        [],
        [("U1", "U1", 1, 1, "U1"), ("U2", "U2", 2, 1, "U3"), ("U3", "U2", 2, 1, "U3")],
    ),
    "unrouted_sprints": ([], [("S", SPRINT_END, True)]),
    "contact_gaps": ([], [("M1", 1, 0, "no_address")]),
    "model_reply_insights": (
        ["reply_id", "answer"],
        [("sprint", "R", False, FALLBACK_INSIGHTS), ("sprint", "S", True, "Fine")],
    ),
    "snapshot_freshness": (
        [],
        [("S", SPRINT_START + timedelta(days=2), 111, 4, 3, 19)],
    ),
    "plan_conflicts": ([], [("U1", "S", 2, ["M0", "M1"], 10, 12, 2)]),
    "stream_model_health": (
        ["report_kind"],
        [
            (SPRINT_START - timedelta(minutes=20), 2, 0, 0, 0),
            (SPRINT_START - timedelta(minutes=10), 3, 1, 1, 1 / 3),
            (SPRINT_START, 3, 1, 1, 1 / 3),
            (SPRINT_START + timedelta(minutes=10), 1, 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def tracker(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tracker"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tracker, name):
    excluded_columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_rows(JOBS[name](spark, tracker).drop(*excluded_columns))
        == expected_rows
    )


def test_report_contexts_include_member_cards_per_sprint_or_manager(spark, tracker):
    member_cards = [
        ("U1", "u1@example.com", 10, 14, 0, "danger"),
        ("U2", "u2@example.com", 5, 5, 20, "danger"),
    ]
    assert collect_sorted_rows(JOBS["report_contexts"](spark, tracker)) == [
        ("manager", "M1", 15, 19, 1, 5.26, member_cards),
        (
            "sprint",
            "S",
            28,
            21,
            1,
            4.76,
            [*member_cards, ("U3", " U2@example.com", 4, 2, 0, "danger")],
        ),
    ]
