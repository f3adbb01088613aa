"""Workload, progress and work mix metrics for sprints, teams and members, computed from `capacity.planned_rows`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sprintgauge.functions import measures
from sprintgauge.functions.lists import coalesce_array
from sprintgauge.functions.measures import OVERALLOCATED, WORK_MIX_COLUMNS
from sprintgauge.functions.text import format_fixed_point
from sprintgauge.operators.capacity import plan_entries, with_team_capacity
from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.ordering import group_by_page, sum_across_pages
from sprintgauge.settings import DEFAULT_SETTINGS, Settings

SPRINT_COLUMNS = ("sprint_name", "sprint_start_date", "sprint_end_date")
LOAD_COLUMNS = ("team_capacity", "assigned_points")
COUNT_COLUMNS = ("team_members_count", "total_issues_count", "completed_issues_count")
RATE_COLUMNS = ("team_completion_rate", "team_capacity_utilization")
ALLOCATION_COLUMNS = ("team_allocation_status", "unused_capacity")
TEAM_KEYS = ("manager", "sprint_name")
TEAM_MEMBER_KEYS = ("manager", "assignee", "email")
SPRINT_MEMBER_KEYS = ("sprint_name", "assignee", "email", "manager")

SPRINT_METRIC_COLUMNS = (
    *SPRINT_COLUMNS,
    *LOAD_COLUMNS,
    *COUNT_COLUMNS,
    "scope_creep",
    *WORK_MIX_COLUMNS,
    *RATE_COLUMNS,
    *ALLOCATION_COLUMNS,
)
TEAM_METRIC_COLUMNS = (
    *SPRINT_COLUMNS,
    "manager_name",
    *LOAD_COLUMNS,
    "team_efficiency",
    "team_capacity_utilization",
    *COUNT_COLUMNS,
    *WORK_MIX_COLUMNS,
    *ALLOCATION_COLUMNS,
)


def aggregate_workload(
    issues_df: DataFrame,
    keys: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    issues_repeat: bool = False,
) -> DataFrame:
    """Compute all workload sums and counts by `keys` in one aggregation; Spark prunes unused aggregates.

    Set `issues_repeat` if a group can contain duplicate issue keys. Otherwise a row count avoids a distinct count.
    """
    issue_count = count_distinct("issue_key") if issues_repeat else count("*")
    return issues_df.groupBy(*keys).agg(
        *measures.sprint_bounds(),
        F.max("capacity").alias("individual_capacity"),
        F.sum("points").alias("assigned_points"),
        measures.sum_completed_points().alias("completed_points"),
        count_distinct("assignee").alias("team_members_count"),
        issue_count.alias("total_issues_count"),
        count_if("done").alias("completed_issues_count"),
        count_if(measures.is_added_late(settings.thresholds)).alias("scope_creep"),
        *measures.work_mix_counts(settings.vocabulary),
    )


def with_team_allocation_status(
    teams: DataFrame,
    settings: Settings,
    underallocated_threshold: float,
    unused_threshold: float,
) -> DataFrame:
    """Add `RATE_COLUMNS` and `ALLOCATION_COLUMNS` to workload aggregates that include `team_capacity`."""
    load = col("assigned_points")
    capacity = col("team_capacity")
    return teams.withColumns(
        {
            "team_completion_rate": _completion_rate(settings),
            "team_capacity_utilization": measures.percentage(load, capacity),
            "team_allocation_status": measures.allocation_status(
                load, capacity, underallocated_threshold
            ),
            "unused_capacity": measures.unused_capacity(
                load, capacity, unused_threshold
            ),
        }
    )


def compute_sprint_metrics(
    issues_df: DataFrame,
    plan: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `SPRINT_METRIC_COLUMNS`, grouped by sprint and any `extra_keys`."""
    thresholds = settings.thresholds
    workload_df = aggregate_workload(issues_df, [*extra_keys, "sprint_name"], settings)
    teams = with_team_capacity(workload_df, plan_entries(plan), ["sprint_name"])
    return with_team_allocation_status(
        teams, settings, thresholds.underallocated, thresholds.unused
    ).select(*extra_keys, *SPRINT_METRIC_COLUMNS)


def compute_manager_metrics(
    issues_df: DataFrame,
    plan: DataFrame,
    sprints: KeyList,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute metrics per manager. Capacity covers all `sprints`, including those where the team has no work."""
    thresholds = settings.thresholds
    workload_df = aggregate_workload(
        issues_df, ["manager"], settings, issues_repeat=True
    )
    teams = with_team_capacity(workload_df, plan_entries(plan, sprints), ["manager"])
    metrics = with_team_allocation_status(
        teams, settings, thresholds.underallocated, thresholds.unused
    )
    return metrics.select(
        "manager",
        *LOAD_COLUMNS,
        *COUNT_COLUMNS,
        *WORK_MIX_COLUMNS,
        *RATE_COLUMNS,
        *ALLOCATION_COLUMNS,
    )


def compute_team_metrics(
    issues_df: DataFrame, plan: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute `TEAM_METRIC_COLUMNS` for each manager and sprint."""
    return derive_team_metrics(
        with_team_capacity(
            aggregate_workload(issues_df, TEAM_KEYS, settings),
            plan_entries(plan),
            TEAM_KEYS,
        ),
        settings,
    )


def derive_team_metrics(
    teams: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive `TEAM_METRIC_COLUMNS` from workload aggregated by manager and sprint. Requires `team_capacity`."""
    threshold = settings.thresholds.team_underallocated
    column_renames = {
        "manager": "manager_name",
        "team_completion_rate": "team_efficiency",
    }
    return (
        with_team_allocation_status(teams, settings, threshold, threshold)
        .withColumnsRenamed(column_renames)
        .select(*TEAM_METRIC_COLUMNS)
    )


def compute_member_metrics(
    issues_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute metrics per member and sprint, identifying members by their tracker fields."""
    return aggregate_workload(issues_df, SPRINT_MEMBER_KEYS, settings).select(
        *SPRINT_MEMBER_KEYS,
        "individual_capacity",
        "assigned_points",
        "total_issues_count",
        "completed_issues_count",
        _completion_rate(settings).alias("completion_rate"),
        *WORK_MIX_COLUMNS,
    )


def compute_member_allocation(
    issues_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    per_sprint: bool = False,
) -> DataFrame:
    """Compute load, story point completion rate and allocation status per manager and member.

    Unless `per_sprint` is set, the total load across sprints is compared with the maximum single-sprint capacity.
    """
    extra_keys = ["sprint_name"] if per_sprint else []
    members = issues_df.groupBy(*TEAM_MEMBER_KEYS, *extra_keys).agg(
        F.max("capacity").alias("individual_capacity"),
        F.sum("points").alias("assigned_points"),
        measures.sum_completed_points().alias("completed_points"),
    )
    return derive_member_allocation(members, settings, extra_keys)


def derive_member_allocation(
    members: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Derive the output of `compute_member_allocation` from workload aggregated by `TEAM_MEMBER_KEYS`."""
    load = col("assigned_points")
    capacity = col("individual_capacity")
    status = measures.allocation_status(
        load, capacity, settings.thresholds.member_underallocated
    )
    return members.select(
        "manager",
        col("assignee").alias("individual_name"),
        "email",
        *extra_keys,
        capacity.alias("capacity_points"),
        load,
        col("completed_points").alias("completed_story_points"),
        measures.percentage(col("completed_points"), load).alias("rate_of_completion"),
        status.alias("individual_allocation_status"),
    )


def with_overallocated_individuals(
    teams: DataFrame, members: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Add `overallocated_individuals`: the count and sorted names of each manager's overallocated members."""
    overallocated = members.filter(col("individual_allocation_status") == OVERALLOCATED)
    pages = group_by_page(
        overallocated, ["manager"], ["individual_name", "email"], page_size
    ).agg(
        count("*").alias("count"),
        sort_array(collect_list(struct("individual_name"))).alias("names"),
    )
    overallocated_by_manager = sum_across_pages(
        pages, ["manager"], "count"
    ).withColumnRenamed("manager", "manager_name")
    overallocated_struct = struct(
        zeroifnull("count").alias("count"), coalesce_array("names").alias("individuals")
    )
    joined = join_on(teams, overallocated_by_manager, ["manager_name"], "left")
    return joined.withColumn("overallocated_individuals", overallocated_struct).drop(
        "count", "names"
    )


def aggregate_workload_by_member_id(issues_df: DataFrame) -> DataFrame:
    """Aggregate workload by member ID and sprint."""
    return issues_df.groupBy("person", "sprint_name").agg(
        count("*").alias("issues"),
        F.sum("points").alias("assigned_points"),
        measures.sum_completed_points().alias("completed_points"),
        F.max("capacity").alias("capacity"),
        F.min("sprint_start_date").alias("sprint_start_date"),
    )


def with_capacity_insight(
    teams: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `capacity_insight`: the capacity status, summary text and utilization bar for a report header."""
    load = col("assigned_points")
    capacity = col("team_capacity")
    is_overallocated = load > capacity
    is_underutilized = load < capacity * settings.thresholds.unused
    gap_points = (
        when(is_overallocated, load - capacity)
        .when(is_underutilized, capacity - load)
        .otherwise(0.0)
    )
    status = (
        when(is_overallocated, "overallocated")
        .when(is_underutilized, "underutilized")
        .otherwise("balanced")
    )
    gap_suffix = when(
        is_overallocated | is_underutilized,
        format_string(" by %s points", format_fixed_point(gap_points, 2)),
    ).otherwise("")
    insight = struct(
        status.alias("kind"),
        gap_points.alias("points"),
        measures.bar_width(col("team_capacity_utilization")).alias("bar_width"),
        concat(
            format_fixed_point(measures.ratio(load, capacity) * 100, 1), lit("%")
        ).alias("utilization_label"),
        format_string("The team is %s%s.", status, gap_suffix).alias("sentence"),
    )
    return teams.withColumn("capacity_insight", insight)


def _completion_rate(settings: Settings) -> Column:
    completed_col = (
        "completed_points"
        if settings.completion_in_points
        else "completed_issues_count"
    )
    return measures.percentage(col(completed_col), col("assigned_points"))
