"""Join snapshots to the capacity plan.

A person can have multiple plan rows in a sprint. Individual capacity is the maximum of those
rows, while team capacity is the sum of all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    SNAPSHOT_ORDER,
    exclude_backlog,
    latest_snapshot,
    filter_by_sprints,
    with_person,
    with_progress,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.workspace import materialize

PERSON_SPRINT_KEY = ("person", "sprint_name")
REPORTING_LINE = ("senior_director", "director", "associate_director", "manager")

# Snapshot columns required by the workload metrics.
WORK_COLUMNS = (
    *ISSUE_SPRINT_KEY,
    *SNAPSHOT_ORDER,
    "sprint_start_date",
    "sprint_end_date",
    "backlog",
    "member_id",
    "assignee",
    "email",
    "manager",
    "story_points",
    "status",
    "priority",
    "issue_type",
    "created",
)

PLANNED_ROW_COLUMNS = (
    "issue_key",
    "sprint_name",
    "snapshot_id",
    "sprint_start_date",
    "sprint_end_date",
    "person",
    "assignee",
    "email",
    "manager",
    "points",
    "capacity",
    "status",
    "done",
    "priority",
    "issue_type",
    "created",
)


def plan_entries(plan_df: DataFrame, sprints: KeyList | None = None) -> DataFrame:
    """Return plan rows with `person`, `sprint_name`, `capacity` and the reporting line, optionally filtered by sprint."""
    column_mapping = {
        "current_sprint": "sprint_name",
        "total_capacity_story_points": "capacity",
    }
    entries_df = (
        with_person(plan_df).drop("member_id").withColumnsRenamed(column_mapping)
    )
    return sprints.keep(entries_df) if sprints else entries_df


def person_sprint_capacity(
    entries_df: DataFrame, keys: Sequence[str] = PERSON_SPRINT_KEY
) -> DataFrame:
    """Return the maximum capacity per person and sprint from the output of `plan_entries`."""
    return (
        entries_df.filter(col("person").isNotNull())
        .groupBy(*keys)
        .agg(F.max("capacity").alias("capacity"))
    )


def with_team_capacity(
    teams_df: DataFrame, entries_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add `team_capacity`, the sum of all matching plan entries, including duplicates and people with no assigned work.

    Both sides are already aggregated by team, so there is no key skew and a plain join can reuse their shuffles.
    """
    return teams_df.join(
        entries_df.groupBy(*join_keys).agg(F.sum("capacity").alias("team_capacity")),
        list(join_keys),
        "left",
    )


def eligible_snapshots(
    snapshots_df: DataFrame,
    entries_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    same_manager: bool = False,
) -> DataFrame:
    """Return non-backlog snapshots whose assignee is in the sprint's capacity plan, adding `person` and `capacity`.

    With `same_manager`, the manager is also part of the join key. The plan is aggregated to one row
    per key first, so the join never duplicates snapshots.
    """
    join_keys = [*PERSON_SPRINT_KEY, "manager"] if same_manager else PERSON_SPRINT_KEY
    return join_on(
        with_person(exclude_backlog(snapshots_df, settings)),
        person_sprint_capacity(entries_df, join_keys),
        join_keys,
    )


def planned_rows(
    snapshots_df: DataFrame,
    plan_df: DataFrame,
    sprints: KeyList | None,
    settings: Settings = DEFAULT_SETTINGS,
    same_manager: bool = False,
) -> DataFrame:
    """Return the latest eligible snapshot per issue in each of the given sprints, or in all sprints if `None`."""
    snapshots_df = filter_by_sprints(snapshots_df, sprints) if sprints else snapshots_df
    entries_df = plan_entries(plan_df, sprints)
    if settings.latest_first:
        planned_df = eligible_snapshots(
            latest_snapshot(snapshots_df), entries_df, settings, same_manager
        )
    else:
        planned_df = latest_snapshot(
            eligible_snapshots(snapshots_df, entries_df, settings, same_manager)
        )
    return with_progress(planned_df, settings).select(*PLANNED_ROW_COLUMNS)


def candidate_snapshots(snapshots_df: DataFrame, sprints: KeyList) -> DataFrame:
    """Materialize the small subset of snapshots that `planned_rows` could select under any of its options.

    This lets a job compute the planned rows both with and without `same_manager` from one scan of the history.
    """
    dedup_keys = [*ISSUE_SPRINT_KEY, "backlog", "member_id", "manager"]
    return materialize(
        latest_snapshot(filter_by_sprints(snapshots_df, sprints), dedup_keys).select(
            *WORK_COLUMNS
        )
    )
