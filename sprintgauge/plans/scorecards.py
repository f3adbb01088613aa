"""Member and team rankings by story point completion rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sprintgauge.functions.measures import completion_band
from sprintgauge.operators.joins import KeyList
from sprintgauge.operators.ordering import SLICE, OrderedWindow
from sprintgauge.operators.scorecards import (
    points_performance,
    score_members,
    score_teams,
)
from sprintgauge.operators.snapshots import (
    named_sprints,
    filter_by_values,
    distinct_sprints,
)
from sprintgauge.plans.metrics import read_active_sprint_inputs
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import (
    Source,
    read_capacity_plan,
    read_snapshots,
    read_table,
)


def member_points_performance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    manager: str | None = None,
    latest_only: bool = False,
    sprint_names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute story point completion rate per member and plan manager in the active sprints, highest first.

    `manager` filters the capacity plan to one manager. `latest_only` counts each issue once, using its latest
    snapshot, instead of counting the distinct states of a member's work. `sprint_names` overrides the
    active sprints, regardless of sprint dates.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(
        spark, source, settings, sprint_names
    )
    members = points_performance(
        snapshots,
        filter_by_values(plan, manager=manager),
        sprints,
        settings,
        latest_only,
    )
    return members.orderBy(*_ranking_order())


def completion_leaderboard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank members by story point completion rate, overall and within their team, and assign a colour band."""
    members = points_performance(
        *read_active_sprint_inputs(spark, source, settings), settings
    )
    global_window = OrderedWindow([], _ranking_order())
    team_window = OrderedWindow(["manager"], _ranking_order())
    rates = global_window.split(
        members.select("manager", "assignee", "email", "completion_rate")
    )
    ranked = global_window.number(rates, "position")
    band = completion_band(col("completion_rate"), settings.thresholds)
    return (
        team_window.number(ranked, "team_position")
        .drop(SLICE)
        .withColumn("band", band)
        .orderBy("position")
    )


def scorecard_members(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    sprint_names: Sequence[str] | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Compute load, completed points and allocation per member across the selected sprints, regardless of their dates.

    `sprint_names` defaults to the sprints in the `review_sprints` table.
    """
    sprints = get_sprints_to_score(spark, source, sprint_names)
    return score_members(
        read_snapshots(spark, source),
        read_capacity_plan(spark, source),
        sprints,
        settings,
        latest_only,
    )


def team_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    sprint_names: Sequence[str] | None = None,
    latest_only: bool = False,
    planned_capacity: bool = False,
) -> DataFrame:
    """Build a scorecard per manager and selected sprint, with the manager's ranked members in a nested column.

    `sprint_names` defaults to the sprints in the `review_sprints` table. `planned_capacity` takes team
    capacity from that sprint's plan instead of summing the members' distinct capacities.
    """
    snapshots = read_snapshots(spark, source)
    plan = read_capacity_plan(spark, source)
    sprints = get_sprints_to_score(spark, source, sprint_names)
    teams = score_teams(
        snapshots, plan, sprints, settings, latest_only, planned_capacity
    )
    return teams.orderBy("manager_name", "sprint_name")


def get_sprints_to_score(
    spark: SparkSession, source: Source, sprint_names: Sequence[str] | None
) -> KeyList:
    """Return the given sprints, or those in the `review_sprints` table if `sprint_names` is None."""
    if sprint_names is None:
        return distinct_sprints(read_table(spark, source, "review_sprints"))
    return named_sprints(spark, sprint_names)


def _ranking_order() -> list[Column | str]:
    return [desc("completion_rate"), "assignee", "email", "manager"]
