"""Tests for analysis options, ordering and invariants."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from sprintgauge import Settings
from sprintgauge.plans import issues, metrics, scorecards, staffing
from tests.builders import make_plan_row, make_snapshot
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.messy import make_messy_tables

NAME_WITH_QUOTES = 'O\'Hara "Jo"'


def test_strict_mode_rejects_unparseable_points_but_allows_null(spark, tables):
    strict_settings = Settings(strict_points=True)
    null_source = tables(
        issue_snapshots=[make_snapshot(story_points=None)],
        capacity_plan=[make_plan_row()],
    )
    assert collect_sorted_rows(
        metrics.planned_issue_rows(spark, null_source, strict_settings), "points"
    ) == [(None,)]
    invalid_source = tables(
        issue_snapshots=[make_snapshot(story_points="TBD")],
        capacity_plan=[make_plan_row()],
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable story_points: TBD"):
        metrics.planned_issue_rows(spark, invalid_source, strict_settings).collect()


def test_sprint_metrics_ignore_row_order_and_duplicate_snapshots(spark, messy, tables):
    rows_by_table = make_messy_tables(seed=1)
    duplicated_snapshots = rows_by_table["issue_snapshots"] * 2
    random.Random(0).shuffle(duplicated_snapshots)
    shuffled_source = tables(
        issue_snapshots=duplicated_snapshots,
        capacity_plan=rows_by_table["capacity_plan"][::-1],
    )
    assert collect_sorted_rows(
        metrics.sprint_metrics(spark, shuffled_source)
    ) == collect_sorted_rows(metrics.sprint_metrics(spark, messy))


def test_member_metrics_sum_to_sprint_totals(spark, messy):
    metric_columns = ("assigned_points", "total_issues_count", "completed_issues_count")
    totals_df = (
        metrics.member_sprint_metrics(spark, messy)
        .groupBy("sprint_name")
        .sum(*metric_columns)
    )
    assert_same_rows(
        collect_sorted_rows(totals_df),
        collect_sorted_rows(
            metrics.sprint_metrics(spark, messy), "sprint_name", *metric_columns
        ),
    )


def test_member_performance_is_sorted_by_completion_rate_descending(spark, messy):
    rates = [
        row.completion_rate
        for row in scorecards.member_points_performance(spark, messy).collect()
    ]
    assert rates == sorted(rates, reverse=True)


def test_member_metrics_filter_by_manager_after_selecting_latest_snapshot(
    spark, tables
):
    snapshots = [
        make_snapshot("A-1", 0, manager=NAME_WITH_QUOTES),
        make_snapshot("A-1", 1),
        make_snapshot("A-2", manager=NAME_WITH_QUOTES, story_points="8"),
    ]
    source = tables(issue_snapshots=snapshots, capacity_plan=[make_plan_row()])
    members_df = metrics.member_sprint_metrics(
        spark, source, sprint_name="S", manager=NAME_WITH_QUOTES
    )
    assert collect_sorted_rows(members_df, "manager", "assigned_points") == [
        (NAME_WITH_QUOTES, 8)
    ]


def test_issue_details_filter_by_manager_before_selecting_latest_snapshot(
    spark, tables
):
    source = tables(
        issue_snapshots=[
            make_snapshot(hour=0, manager=NAME_WITH_QUOTES),
            make_snapshot(hour=1, status="Done"),
        ]
    )
    assert collect_sorted_rows(
        issues.latest_issue_detail(spark, source, manager=NAME_WITH_QUOTES), "status"
    ) == [("Open",)]
    manager_issues_df = issues.manager_issue_detail(
        spark, source, manager=NAME_WITH_QUOTES
    )
    assert collect_sorted_rows(
        manager_issues_df, "manager", "current_manager", "still_owned"
    ) == [(NAME_WITH_QUOTES, "M1", False)]


def test_unnamed_assignees_and_managers_can_be_dropped(spark, tables):
    source = tables(
        issue_snapshots=[
            make_snapshot("A-1"),
            make_snapshot("A-2", assignee=""),
            make_snapshot("A-3", assignee=None),
            make_snapshot("A-4", manager=""),
        ],
        capacity_plan=[make_plan_row(), make_plan_row(manager="")],
    )
    result_df = metrics.manager_sprint_analysis(spark, source, drop_unnamed=True)
    assert collect_sorted_rows(result_df, "manager_name", "total_issues_count") == [
        ("M1", 1)
    ]


def test_rebalancing_ignores_floating_point_error(spark, tables):
    capacities = {"G1": 0.0, "G2": 0.0, "T1": 0.3, "T2": 0.25}
    source = tables(
        issue_snapshots=[
            make_snapshot("A-1", member_id="G1", story_points="0.2"),
            make_snapshot("A-2", member_id="G2", story_points="0.1"),
        ],
        capacity_plan=[
            make_plan_row(member_id, capacity=capacity)
            for member_id, capacity in capacities.items()
        ],
    )
    assert collect_sorted_rows(staffing.workload_rebalancing(spark, source)) == [
        ("S", "G1", "T1", 0.2),
        ("S", "G2", "T1", 0.1),
    ]
