"""Workload and progress metrics for active sprints and their teams and members."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from sprintgauge.functions.measures import (
    allocation_status,
    sum_points_where,
    ratio,
    total,
)
from sprintgauge.operators import workload
from sprintgauge.operators.capacity import (
    plan_entries,
    planned_rows,
    person_sprint_capacity,
    with_team_capacity,
)
from sprintgauge.operators.joins import KeyList
from sprintgauge.operators.snapshots import (
    active_sprints,
    last_ending_sprint,
    filter_non_empty,
    named_sprints,
    filter_by_values,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_capacity_plan, read_snapshots
from sprintgauge.sources.workspace import materialize


def read_active_sprint_inputs(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    sprint_names: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame, KeyList]:
    """Return the snapshots, the capacity plan and the active sprint names (or `sprint_names`, if given)."""
    snapshots = read_snapshots(spark, source)
    plan = read_capacity_plan(spark, source)
    if sprint_names is not None:
        return snapshots, plan, named_sprints(spark, sprint_names)
    return snapshots, plan, active_sprints(snapshots, settings.as_of)


def planned_issue_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest planned, non-backlog snapshot per issue and active sprint, with the assignee's capacity.

    This is the base dataset for the other metrics. It excludes unassigned issues and assignees missing from the plan.
    """
    return planned_rows(*read_active_sprint_inputs(spark, source, settings), settings)


def sprint_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute load against planned capacity, progress, work mix and scope creep for each active sprint."""
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    issues_df = planned_rows(snapshots, plan, sprints, settings)
    return workload.compute_sprint_metrics(issues_df, plan, settings).orderBy(
        "sprint_name"
    )


def manager_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute load, progress and work mix for each manager's team across all active sprints.

    Only rows whose manager matches in the tracker and the plan are included. An issue in two sprints counts
    once in `total_issues_count`, but twice in the points and the other counts.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    issues_df = planned_rows(snapshots, plan, sprints, settings, same_manager=True)
    return workload.compute_manager_metrics(issues_df, plan, sprints, settings).orderBy(
        "manager"
    )


def manager_sprint_analysis(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    drop_unnamed: bool = False,
    sprint_names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute team health per manager and active sprint, with a list of the manager's overallocated members.

    `drop_unnamed` filters out snapshots whose assignee or manager is null or empty. `sprint_names` overrides
    the active sprints, regardless of sprint dates.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(
        spark, source, settings, sprint_names
    )
    if drop_unnamed:
        snapshots = filter_non_empty(snapshots, "assignee", "manager")
    return _compute_team_health(snapshots, plan, sprints, settings).orderBy(
        "manager_name", "sprint_name"
    )


def most_recent_sprint(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute team health per manager for the sprint with the latest end date, whether or not it is active."""
    snapshots = read_snapshots(spark, source)
    plan = read_capacity_plan(spark, source)
    return _compute_team_health(
        snapshots,
        plan,
        last_ending_sprint(snapshots),
        replace(settings, page_size=None),
    ).select(
        "sprint_name",
        "manager_name",
        *workload.LOAD_COLUMNS,
        "total_issues_count",
        "completed_issues_count",
        "team_efficiency",
        "team_allocation_status",
        col("overallocated_individuals.count").alias("overallocated_count"),
    )


def member_sprint_metrics(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    sprint_name: str | None = None,
    manager: str | None = None,
) -> DataFrame:
    """Compute capacity, load, progress and work mix per member and active sprint.

    The manager comes from the tracker, not the plan. The `sprint_name` and `manager` filters apply after aggregation.
    """
    members = workload.compute_member_metrics(
        planned_issue_rows(spark, source, settings), settings
    )
    return filter_by_values(members, sprint_name=sprint_name, manager=manager).orderBy(
        *workload.SPRINT_MEMBER_KEYS
    )


def member_allocation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    per_sprint: bool = False,
) -> DataFrame:
    """Classify each member as overallocated, underallocated or balanced across all active sprints.

    Total load across sprints is compared with a single sprint's capacity; `per_sprint` evaluates each sprint separately.
    """
    issues_df = planned_rows(
        *read_active_sprint_inputs(spark, source, settings), settings, same_manager=True
    )
    return workload.compute_member_allocation(issues_df, settings, per_sprint).drop(
        "rate_of_completion"
    )


def sprint_metrics_corrected(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute sprint load and progress using stricter rules than `sprint_metrics`.

    Uses only each issue's latest snapshot, counts each member's capacity once and measures completion in story points.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    workload_df = (
        planned_rows(snapshots, plan, sprints, replace(settings, latest_first=True))
        .groupBy("sprint_name")
        .agg(
            count("*").alias("issues"),
            total("points").alias("assigned_points"),
            sum_points_where(col("done")).alias("completed_points"),
        )
    )
    load = col("assigned_points")
    capacity = col("team_capacity")
    return with_team_capacity(
        workload_df,
        person_sprint_capacity(plan_entries(plan, sprints)),
        ["sprint_name"],
    ).withColumns(
        {
            "completion_rate": zeroifnull(ratio(col("completed_points"), load) * 100),
            "team_allocation_status": allocation_status(
                load, capacity, settings.thresholds.underallocated
            ),
        }
    )


def _compute_team_health(
    snapshots: DataFrame, plan: DataFrame, sprints: KeyList, settings: Settings
) -> DataFrame:
    issues_df = materialize(
        planned_rows(snapshots, plan, sprints, settings, same_manager=True)
    )
    teams = workload.compute_team_metrics(issues_df, plan, settings)
    return workload.with_overallocated_individuals(
        teams,
        workload.compute_member_allocation(issues_df, settings),
        settings.page_size,
    )
