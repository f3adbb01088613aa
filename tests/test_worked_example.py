"""Tests against hand-calculated results for eleven snapshots on which every analysis gives different output."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from sprintgauge import Settings, Thresholds, Vocabulary
from sprintgauge.plans import metrics, scorecards
from tests.builders import make_plan_row, make_snapshot, write_tables
from tests.compare import collect_sorted_rows

JUNE_10_SETTINGS = Settings(as_of=datetime(2025, 6, 10))
SPRINT_A_START = datetime(2025, 6, 1, 9)
SPRINT_DATES = {
    "A": (SPRINT_A_START, datetime(2025, 6, 15, 9)),
    "B": (datetime(2025, 6, 15, 9), datetime(2025, 6, 29, 9)),
    "Z": (datetime(2025, 5, 27), JUNE_10_SETTINGS.as_of),
}
LOAD_COLUMNS = (
    "team_capacity",
    "assigned_points",
    "team_members_count",
    "total_issues_count",
    "completed_issues_count",
)
ALLOCATION_COLUMNS = (
    "team_capacity_utilization",
    "team_allocation_status",
    "unused_capacity",
)
OVER, UNDER = "OVERALLOCATED", "UNDERALLOCATED"


def make_issue_snapshot(
    key,
    sprint,
    hour,
    member,
    points,
    status,
    priority,
    issue_type,
    created_after=0,
    **overrides
):
    start, end = SPRINT_DATES[sprint]
    return make_snapshot(
        key,
        hour,
        sprint_name=sprint,
        sprint_start_date=start,
        sprint_end_date=end,
        created=SPRINT_A_START + timedelta(hours=created_after),
        member_id=member,
        story_points=points,
        status=status,
        priority=priority,
        issue_type=issue_type,
        **overrides,
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        issue_snapshots=[
            make_issue_snapshot("I1", "A", 1, "U1", "5", "Open", "High", "Story"),
            make_issue_snapshot("I1", "A", 2, "U1", "5", "Done", "High", "Story"),
            make_issue_snapshot("I1", "B", 3, "U1", "5", "Open", "High", "Story"),
            make_issue_snapshot(
                "I2", "A", 1, " u1 ", "5", "Done", "Medium", "Task", created_after=143
            ),
            make_issue_snapshot(
                "I3", "A", 1, "U2", "3", "Hold", "Low", "Bug", created_after=144
            ),
            make_issue_snapshot(
                "I3",
                "A",
                2,
                "U2",
                "3",
                "Done",
                "Low",
                "Bug",
                created_after=144,
                backlog="Y",
            ),
            make_issue_snapshot(
                "I4", "A", 1, "U2", "8", "DONE", None, None, manager="M9"
            ),
            make_issue_snapshot(
                "I5",
                "A",
                1,
                "U4",
                "2",
                "APPROVE DEFINITION OF DONE",
                "Highest",
                "Epic",
                manager="M2",
            ),
            make_issue_snapshot(
                "I6", "A", 1, None, "1", "Open", "Medium", "Task", manager=None
            ),
            make_issue_snapshot("I7", "Z", 1, "U1", "3", "Done", "Low", "Task"),
            make_issue_snapshot("I8", "A", 1, "U2", None, "Open", "Lowest", "Task"),
        ],
        capacity_plan=[
            make_plan_row("U1", "A", "M1", 10),
            make_plan_row("U2", "A", "M1", 10),
            make_plan_row("U2", "A", "M1", 4),
            make_plan_row("U3", "A", "M1", 6),
            make_plan_row("U4", "A", "M2", 0),
            make_plan_row("U1", "B", "M1", 8),
            make_plan_row("U1", "Z", "M1", 9),
        ],
    )


def test_sprint_metrics_returns_expected_rows_in_order(spark, example):
    assert [
        tuple(row)
        for row in metrics.sprint_metrics(spark, example, JUNE_10_SETTINGS).collect()
    ] == [
        (
            "A",
            *SPRINT_DATES["A"],
            30,
            23,
            3,
            6,
            3,
            1,
            2,
            1,
            2,
            1,
            2,
            1,
            1,
            13.04,
            76.67,
            UNDER,
            7,
        ),
        (
            "B",
            *SPRINT_DATES["B"],
            8,
            5,
            1,
            1,
            0,
            0,
            1,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            62.5,
            UNDER,
            3,
        ),
    ]


def test_manager_metrics_counts_only_issues_where_tracker_and_plan_match(
    spark, example
):
    result = metrics.manager_metrics(spark, example, JUNE_10_SETTINGS)
    assert collect_sorted_rows(
        result, "manager", *LOAD_COLUMNS, "team_completion_rate", *ALLOCATION_COLUMNS
    ) == [
        ("M1", 38, 18, 2, 4, 2, 11.11, 47.37, UNDER, 20),
        ("M2", 0, 2, 1, 1, 1, 50, 0, OVER, 0),
    ]


def test_manager_sprint_analysis_repeats_overallocated_members_in_every_sprint(
    spark, example
):
    result = metrics.manager_sprint_analysis(spark, example, JUNE_10_SETTINGS)
    columns = (
        "manager_name",
        "sprint_name",
        *LOAD_COLUMNS,
        "team_efficiency",
        *ALLOCATION_COLUMNS,
        "overallocated_individuals",
    )
    assert collect_sorted_rows(result, *columns) == [
        ("M1", "A", 30, 13, 2, 4, 2, 15.38, 43.33, UNDER, 17, (1, [("U1",)])),
        ("M1", "B", 8, 5, 1, 1, 0, 0, 62.5, UNDER, 3, (1, [("U1",)])),
        ("M2", "A", 0, 2, 1, 1, 1, 50, 0, OVER, 0, (1, [("U4",)])),
    ]


def test_member_sprint_metrics_groups_by_tracker_manager(spark, example):
    result = metrics.member_sprint_metrics(spark, example, JUNE_10_SETTINGS)
    metric_columns = (
        "individual_capacity",
        "assigned_points",
        "completed_issues_count",
        "completion_rate",
    )
    assert collect_sorted_rows(
        result, "sprint_name", "assignee", "manager", *metric_columns
    ) == [
        ("A", "U1", "M1", 10, 10, 2, 20),
        ("A", "U2", "M1", 10, 3, 0, 0),
        ("A", "U2", "M9", 10, 8, 0, 0),
        ("A", "U4", "M2", 0, 2, 1, 50),
        ("B", "U1", "M1", 8, 5, 0, 0),
    ]


@pytest.mark.parametrize(
    ("latest_only", "expected"),
    [
        (False, [("U1", 10, 15, 5, 33.33), ("U2", 10, 22, 0, 0)]),
        (True, [("U1", 10, 15, 10, 66.67), ("U2", 10, 11, 0, 0)]),
    ],
)
def test_member_points_performance_for_single_manager(
    spark, example, latest_only, expected
):
    result = scorecards.member_points_performance(
        spark, example, JUNE_10_SETTINGS, manager="M1", latest_only=latest_only
    )
    assert collect_sorted_rows(result.drop("manager", "email")) == expected


def test_team_scorecard_counts_every_distinct_issue_state(spark, example):
    result = scorecards.team_scorecard(spark, example, sprint_names=["A", "B"])
    assert collect_sorted_rows(
        result,
        "manager_name",
        "sprint_name",
        *LOAD_COLUMNS,
        "team_efficiency",
        *ALLOCATION_COLUMNS,
    ) == [
        ("M1", "A", 22, 37, 2, 5, 2, 27.03, 168.18, OVER, 0),
        ("M1", "B", 22, 5, 1, 1, 0, 0, 22.73, UNDER, 17),
        ("M2", "A", 0, 2, 1, 1, 1, 100, 0, OVER, 0),
    ]


def test_team_scorecard_can_deduplicate_issues_and_use_planned_capacity(spark, example):
    result = scorecards.team_scorecard(
        spark, example, sprint_names=["A"], latest_only=True, planned_capacity=True
    )
    assert collect_sorted_rows(result, "manager_name", *LOAD_COLUMNS) == [
        ("M1", 30, 21, 2, 5, 2),
        ("M2", 0, 2, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"latest_first": True}, (20, 3, 0, 15, UNDER)),
        ({"completion_in_points": True}, (23, 3, 1, 52.17, UNDER)),
        ({"vocabulary": Vocabulary(done=("DONE",))}, (23, 1, 1, 4.35, UNDER)),
        (
            {"thresholds": Thresholds(underallocated=0.7, grace_days=4)},
            (23, 3, 2, 13.04, "BALANCED"),
        ),
    ],
)
def test_sprint_metrics_applies_settings_overrides(spark, example, change, expected):
    result = metrics.sprint_metrics(
        spark, example, replace(JUNE_10_SETTINGS, **change)
    ).filter("sprint_name = 'A'")
    metric_columns = (
        "assigned_points",
        "completed_issues_count",
        "scope_creep",
        "team_completion_rate",
    )
    assert collect_sorted_rows(result, *metric_columns, "team_allocation_status") == [
        expected
    ]


def test_member_allocation_supports_per_sprint_status(spark, example):
    result = metrics.member_allocation(
        spark, example, JUNE_10_SETTINGS, per_sprint=True
    ).filter("individual_name = 'U1'")
    assert collect_sorted_rows(
        result, "sprint_name", "individual_allocation_status"
    ) == [("A", "BALANCED"), ("B", UNDER)]
