"""Story point completion metrics, computed over distinct issue states.

These metrics include superseded snapshots: an issue counts once per distinct state and per distinct
plan row of its assignee. With `latest_only`, it counts once per manager, in its latest state.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from sprintgauge.functions import measures
from sprintgauge.functions.lists import coalesce_array, collect_ordered_list
from sprintgauge.operators.capacity import (
    REPORTING_LINE,
    PERSON_SPRINT_KEY,
    plan_entries,
    person_sprint_capacity,
    with_team_capacity,
)
from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.ordering import group_by_page, sum_across_pages
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    exclude_backlog,
    latest_snapshot,
    filter_non_empty,
    filter_by_sprints,
    with_person,
    with_progress,
)
from sprintgauge.operators.workload import (
    TEAM_KEYS,
    TEAM_MEMBER_KEYS,
    compute_member_allocation,
    derive_member_allocation,
    derive_team_metrics,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.workspace import materialize

_WORK_STATE_COLUMNS = ("assignee", "email", "points", "status", "done")
_ISSUE_DETAIL_COLUMNS = (
    "issue_key",
    "member_id",
    "sprint_start_date",
    "sprint_end_date",
    "priority",
    "issue_type",
    "created",
)
_SUM_COLUMNS = (
    "assigned_points",
    "completed_points",
    "completed_issues_count",
    *measures.WORK_MIX_COLUMNS,
)


def points_performance(
    snapshots: DataFrame,
    plan: DataFrame,
    sprints: KeyList,
    settings: Settings = DEFAULT_SETTINGS,
    latest_only: bool = False,
    per_sprint: bool = False,
) -> DataFrame:
    """Compute story points and completion rate per named assignee and plan manager.

    States are deduplicated without the issue key or sprint, so issues with equal points and status count once.
    With `latest_only` they count separately. `per_sprint` computes each sprint independently.
    """
    work = filter_non_empty(
        _sprint_work(snapshots, sprints, settings, latest_only), "assignee"
    ).select(*PERSON_SPRINT_KEY, *_WORK_STATE_COLUMNS)
    entries = _distinct_plan_entries(
        plan.filter(col("manager").isNotNull()), sprints, ["manager"], latest_only
    )
    team_keys = TEAM_KEYS if per_sprint else ["manager"]
    if latest_only:
        states = join_on(work, entries, PERSON_SPRINT_KEY)
    else:
        states = (
            join_on(work.distinct(), entries, PERSON_SPRINT_KEY)
            .select(*team_keys, *_WORK_STATE_COLUMNS, "capacity")
            .distinct()
        )
    return compute_member_allocation(states, settings, per_sprint).select(
        *team_keys,
        col("individual_name").alias("assignee"),
        "email",
        col("capacity_points").alias("capacity"),
        col("assigned_points").alias("story_points"),
        "completed_story_points",
        col("rate_of_completion").alias("completion_rate"),
    )


def score_members(
    snapshots: DataFrame,
    plan: DataFrame,
    sprints: KeyList,
    settings: Settings = DEFAULT_SETTINGS,
    latest_only: bool = False,
) -> DataFrame:
    """Compute workload, completion and allocation per person and plan manager from their issue states."""
    states = _issue_states(snapshots, sprints, settings, latest_only)
    assignments = _weighted_assignments(
        _distinct_plan_entries(plan, sprints, REPORTING_LINE, latest_only)
    )
    return _aggregate_members(
        _aggregate_weighted_work(states, assignments, settings), settings
    )


def score_teams(
    snapshots: DataFrame,
    plan: DataFrame,
    sprints: KeyList,
    settings: Settings = DEFAULT_SETTINGS,
    latest_only: bool = False,
    planned_capacity: bool = False,
) -> DataFrame:
    """Build one scorecard per plan manager and sprint, including the manager's ranked team members.

    Team capacity is the sum of the distinct capacity values of members with assigned work, so two members
    with the same capacity count once. `planned_capacity` uses the plan's total for the sprint instead.
    """
    states = materialize(_issue_states(snapshots, sprints, settings, latest_only))
    entries = _distinct_plan_entries(plan, sprints, REPORTING_LINE, latest_only)
    assignments = _weighted_assignments(entries)
    work = materialize(_aggregate_weighted_work(states, assignments, settings))

    # No row has both an assignee and an issue key, so a single groupBy deduplicates members and issues.
    agg_exprs = [
        *measures.sprint_bounds(),
        *_sum_expressions(),
        measures.total("kept_issues").alias("kept_issues"),
    ]
    teams = (
        work.unionByName(_team_issues(states, assignments), allowMissingColumns=True)
        .groupBy(*TEAM_KEYS, "assignee", "issue_key")
        .agg(*agg_exprs)
        .groupBy(*TEAM_KEYS)
        .agg(
            *agg_exprs,
            count("assignee").alias("team_members_count"),
            count("issue_key").alias("passed_on_issues"),
        )
        .withColumn("total_issues_count", col("kept_issues") + col("passed_on_issues"))
    )
    if planned_capacity:
        teams = with_team_capacity(teams, plan_entries(plan), TEAM_KEYS)
    else:
        capacities = (
            join_on(entries, work, PERSON_SPRINT_KEY, "left_semi")
            .select("manager", "capacity")
            .distinct()
        )
        teams = with_team_capacity(teams, capacities, ["manager"])
    teams = derive_team_metrics(teams, replace(settings, completion_in_points=True))
    return _with_ranked_members(
        teams, _aggregate_members(work, settings), settings.page_size
    )


def _sprint_work(
    snapshots: DataFrame, sprints: KeyList, settings: Settings, latest_only: bool
) -> DataFrame:
    work = exclude_backlog(filter_by_sprints(snapshots, sprints), settings)
    return with_person(
        with_progress(latest_snapshot(work) if latest_only else work, settings)
    )


def _issue_states(
    snapshots: DataFrame, sprints: KeyList, settings: Settings, latest_only: bool
) -> DataFrame:
    work = _sprint_work(snapshots, sprints, settings, latest_only).filter(
        col("member_id").isNotNull()
    )
    return work.select(
        *PERSON_SPRINT_KEY, *_WORK_STATE_COLUMNS, *_ISSUE_DETAIL_COLUMNS
    ).distinct()


def _distinct_plan_entries(
    plan: DataFrame,
    sprints: KeyList,
    reporting_columns: Sequence[str],
    latest_only: bool,
) -> DataFrame:
    entries = plan_entries(plan, sprints)
    if latest_only:
        return person_sprint_capacity(entries, [*PERSON_SPRINT_KEY, "manager"])
    return entries.select(*PERSON_SPRINT_KEY, *reporting_columns, "capacity").distinct()


def _weighted_assignments(entries: DataFrame) -> DataFrame:
    """Return one row per person, sprint and manager, with the count of distinct plan rows as `weight`."""
    return entries.groupBy(*PERSON_SPRINT_KEY, "manager").agg(
        count("*").alias("weight"), F.max("capacity").alias("capacity")
    )


def _aggregate_weighted_work(
    states: DataFrame, assignments: DataFrame, settings: Settings
) -> DataFrame:
    """Compute `_SUM_COLUMNS` per assignment. Weighting the sums avoids joining every state to every plan row."""
    totals = states.groupBy(*PERSON_SPRINT_KEY, "assignee", "email").agg(
        *measures.sprint_bounds(),
        F.sum("points").alias("assigned_points"),
        measures.sum_completed_points().alias("completed_points"),
        count_if("done").alias("completed_issues_count"),
        *measures.work_mix_counts(settings.vocabulary),
    )
    return join_on(totals, assignments, PERSON_SPRINT_KEY).withColumns(
        {name: col(name) * col("weight") for name in _SUM_COLUMNS}
    )


def _sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _aggregate_members(work: DataFrame, settings: Settings) -> DataFrame:
    capacity = F.max("capacity").alias("individual_capacity")
    return derive_member_allocation(
        work.groupBy(*TEAM_MEMBER_KEYS).agg(capacity, *_sum_expressions()), settings
    )


def _team_issues(states: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each team's reassigned issues by `issue_key`, and its other issues as counts in `kept_issues`."""
    issue_owners = states.groupBy(*ISSUE_SPRINT_KEY).agg(
        F.min("person").alias("person"),
        (F.min("person") != F.max("person")).alias("changed_hands"),
    )
    single_owner_counts = (
        issue_owners.filter(~col("changed_hands"))
        .groupBy(*PERSON_SPRINT_KEY)
        .agg(count("*").alias("kept_issues"))
    )
    reassigned = join_on(
        states.select(*PERSON_SPRINT_KEY, "issue_key"),
        issue_owners.filter("changed_hands"),
        ISSUE_SPRINT_KEY,
        "left_semi",
    )
    issues = join_on(
        single_owner_counts.unionByName(reassigned, allowMissingColumns=True),
        assignments,
        PERSON_SPRINT_KEY,
    )
    return issues.select(*TEAM_KEYS, "issue_key", "kept_issues")


def _with_ranked_members(
    teams: DataFrame, members: DataFrame, page_size: int | None
) -> DataFrame:
    rank_order = [-col("rate_of_completion"), "individual_name", "email"]
    rankings = group_by_page(members, ["manager"], rank_order, page_size).agg(
        count_if(col("individual_allocation_status") == measures.OVERALLOCATED).alias(
            "overallocated"
        ),
        collect_ordered_list(
            struct(*members.drop("manager").columns), rank_order
        ).alias("ranked"),
    )
    rankings = sum_across_pages(rankings, ["manager"], "overallocated")
    return (
        join_on(
            teams,
            rankings.withColumnRenamed("manager", "manager_name"),
            ["manager_name"],
            "left",
        )
        .withColumn("overallocated_individuals_count", zeroifnull("overallocated"))
        .withColumn("team_members_performance", coalesce_array("ranked"))
        .drop("overallocated", "ranked")
    )
