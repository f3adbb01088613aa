"""Incremental refresh and historical backfill of the stored sprint metrics."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.operators.capacity import (
    eligible_snapshots,
    plan_entries,
    planned_rows,
)
from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    active_sprints,
    latest_snapshot,
    latest_first_order,
    distinct_sprints,
    with_progress,
)
from sprintgauge.operators.workload import compute_sprint_metrics
from sprintgauge.plans.metrics import read_active_sprint_inputs
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import Source, read_capacity_plan, read_snapshots
from sprintgauge.sources.tables import PartitionedTable
from sprintgauge.sources.workspace import resolve_output_folder

BACKFILL_RUNS = 18

_TRACKED_COLUMNS = (
    "assigned_points",
    "total_issues_count",
    "completed_issues_count",
    "team_allocation_status",
)
_METRICS_SCHEMA = """
    sprint_name string, sprint_start_date timestamp_ntz, sprint_end_date timestamp_ntz, team_capacity double,
    assigned_points double, team_members_count bigint, total_issues_count bigint, completed_issues_count bigint,
    scope_creep bigint, high_priority_count bigint, medium_priority_count bigint, low_priority_count bigint,
    stories_count bigint, tasks_count bigint, bugs_count bigint, others_count bigint, team_completion_rate double,
    team_capacity_utilization double, team_allocation_status string, unused_capacity double
"""
_HISTORY_SCHEMA = """
    run_date date, sprint_name string, team_capacity double, assigned_points double, total_issues_count bigint,
    completed_issues_count bigint, scope_creep bigint, team_completion_rate double, team_allocation_status string
"""


def sprint_metrics_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    loaded_since: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh `sprint_metrics` after a load and report which sprints changed.

    Only sprints with snapshots loaded since `loaded_since` are recomputed; sprints that have ended are
    deleted. The watermark defaults to one day before the run, or the last refresh if that is earlier.
    The first run initializes the table with the metrics from before the load. After changing the plan,
    pass an early timestamp to recompute all sprints.
    """
    snapshots, plan, active_keys = read_active_sprint_inputs(spark, source, settings)
    table = sprint_metrics_table(spark, resolve_output_folder(spark, output))
    current_refresh = settings.as_of.isoformat()
    last_refresh = table.log.latest_label()
    if loaded_since is None:
        loaded_since = min(
            settings.as_of - timedelta(days=1),
            datetime.fromisoformat(last_refresh or current_refresh),
        )
    is_new = col("loaded_at") >= timestamp_ntz_literal(loaded_since)

    def compute_metrics(df: DataFrame, sprints: KeyList) -> DataFrame:
        return compute_sprint_metrics(
            planned_rows(df, plan, sprints, settings), plan, settings
        )

    if table.log.latest() is None:
        prior_snapshots = snapshots.filter(~is_new)
        table.upsert(
            compute_metrics(
                prior_snapshots, active_sprints(prior_snapshots, settings.as_of)
            )
        )

    previous_metrics = table.read()
    updated_sprints = active_keys.keep(
        snapshots.filter(is_new).select("sprint_name").distinct()
    )
    affected_keys = distinct_sprints(
        updated_sprints.union(
            active_keys.exclude(previous_metrics.select("sprint_name"))
        )
    )
    label = current_refresh if current_refresh != last_refresh else ""
    table.reconcile(
        active_keys.keep(compute_metrics(snapshots, affected_keys)),
        affected_keys,
        label,
    )
    return _diff_metrics(previous_metrics, table.read())


def sprint_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `sprint_metrics_refresh` in the output folder."""
    return KeyedTable(
        spark, f"{output}/sprint_metrics", _METRICS_SCHEMA, ["sprint_name"]
    )


def sprint_metrics_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Backfill `sprint_metrics_history` with point-in-time metrics for each weekly run.

    Runs are one week apart from `first_date` to `last_date`, defaulting to the 18 runs ending on the run date.
    Existing partitions are skipped unless `rerun` is set.
    """
    last_date = last_date or settings.run_date
    first_date = first_date or last_date - timedelta(weeks=BACKFILL_RUNS - 1)
    run_dates = [
        first_date + timedelta(days=days)
        for days in range(0, (last_date - first_date).days + 1, 7)
    ]
    table = metrics_history_table(spark, resolve_output_folder(spark, output))
    existing_partitions = table.partitions()
    if pending_dates := [
        day for day in run_dates if rerun or (str(day),) not in existing_partitions
    ]:
        plan = read_capacity_plan(spark, source)
        as_of_rows = planned_rows_as_of(
            pending_dates, read_snapshots(spark, source), plan, settings
        )
        table.replace_partitions(
            compute_sprint_metrics(as_of_rows, plan, settings, ["run_date"]),
            [[day] for day in pending_dates],
        )
    return table.read().filter(col("run_date").isin(run_dates))


def metrics_history_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by `sprint_metrics_backfill` in the output folder."""
    return PartitionedTable(
        spark, f"{output}/sprint_metrics_history", _HISTORY_SCHEMA, ["run_date"]
    )


def planned_rows_as_of(
    run_dates: Sequence[date], snapshots: DataFrame, plan: DataFrame, settings: Settings
) -> DataFrame:
    """Return the planned rows as of the start of each `run_date`, computing all dates in a single pass.

    A snapshot is valid from the first run after it was loaded until the first run that sees a newer one. It is
    replicated only for those runs, and only after snapshots not used by any run have been dropped.
    """
    run_dates_array = lit(sorted(run_dates))
    load_date = to_date("loaded_at")
    first_run = coalesce(*(when(load_date < day, day) for day in sorted(run_dates)))
    visible_snapshots = snapshots.filter(load_date < max(run_dates)).withColumn(
        "first_run", first_run
    )

    active_run_dates = F.filter(
        run_dates_array,
        lambda run_date: (run_date >= col("first_run"))
        & (run_date.cast("timestamp_ntz") < col("end")),
    )
    active_dates_by_sprint = (
        visible_snapshots.groupBy("sprint_name", "first_run")
        .agg(F.max("sprint_end_date").alias("end"))
        .select("sprint_name", explode(active_run_dates).alias("run_date"))
        .groupBy("sprint_name")
        .agg(collect_set("run_date").alias("active_on"))
    )

    def filter_eligible(df: DataFrame) -> DataFrame:
        return eligible_snapshots(df, plan_entries(plan), settings)

    def with_expiry(df: DataFrame) -> DataFrame:
        newer_rows_window = (
            Window.partitionBy(*ISSUE_SPRINT_KEY)
            .orderBy(*latest_first_order())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        latest_per_run = latest_snapshot(df, [*ISSUE_SPRINT_KEY, "first_run"])
        return latest_per_run.withColumn(
            "superseded_on", F.min("first_run").over(newer_rows_window)
        )

    states = (
        filter_eligible(with_expiry(visible_snapshots))
        if settings.latest_first
        else with_expiry(filter_eligible(visible_snapshots))
    )
    run_date = col("run_date")
    expiry_date = col("superseded_on")
    return (
        join_on(
            with_progress(states, settings), active_dates_by_sprint, ["sprint_name"]
        )
        .withColumn("run_date", explode("active_on"))
        .filter(
            (run_date >= col("first_run"))
            & (expiry_date.isNull() | (run_date < expiry_date))
        )
    )


def _diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    tracked_metrics = struct(*_TRACKED_COLUMNS)
    previous = col("previous")
    change_type = (
        when(previous.isNull(), "inserted")
        .when(previous == tracked_metrics, "unchanged")
        .otherwise("updated")
    )
    return after.join(
        before.select("sprint_name", tracked_metrics.alias("previous")),
        "sprint_name",
        "left",
    ).select(
        "sprint_name",
        *_TRACKED_COLUMNS,
        previous["assigned_points"].alias("previous_points"),
        previous["completed_issues_count"].alias("previous_completed"),
        previous["team_allocation_status"].alias("previous_status"),
        change_type.alias("change"),
    )
