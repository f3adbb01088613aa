"""Capacity status and workload alerts for sprints, teams and members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from sprintgauge.functions.alerts import is_overloaded, load_percent, team_alerts
from sprintgauge.functions.text import display_name
from sprintgauge.operators import workload
from sprintgauge.operators.capacity import planned_rows
from sprintgauge.plans.metrics import planned_issue_rows, read_active_sprint_inputs
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source


def capacity_insights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the capacity status and utilization bar for each active sprint's report header."""
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    metrics = workload.compute_sprint_metrics(
        planned_rows(snapshots, plan, sprints, settings), plan, settings
    )
    return workload.with_capacity_insight(metrics, settings).select(
        "sprint_name", "capacity_insight.*"
    )


def team_observations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an alert with advice for each team that is overallocated or far below capacity in an active sprint."""
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    issues_df = planned_rows(snapshots, plan, sprints, settings, same_manager=True)
    alerts = team_alerts(
        col("assigned_points"), col("team_capacity"), settings.thresholds
    )
    return (
        workload.compute_team_metrics(issues_df, plan, settings)
        .select("*", inline(alerts))
        .select(
            "manager_name",
            "sprint_name",
            "alert",
            "assigned_points",
            "team_capacity",
            "gap_points",
            "advice",
        )
    )


def member_overload_alerts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return members whose load in an active sprint exceeds the overload threshold (default: 130% of capacity)."""
    load = col("assigned_points")
    capacity = col("individual_capacity")
    members = workload.compute_member_metrics(
        planned_issue_rows(spark, source, settings), settings
    )
    return members.filter(is_overloaded(load, capacity, settings.thresholds)).select(
        *workload.SPRINT_MEMBER_KEYS,
        display_name(col("assignee")).alias("display_name"),
        capacity,
        load,
        load_percent(load, capacity).alias("load_percent"),
    )
