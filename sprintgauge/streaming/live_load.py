"""Streaming workload per sprint and person. Changing the capacity plan or settings requires a new output folder.

A newer snapshot supersedes its issue's earlier contribution, which a streaming sum cannot retract. These jobs
therefore store the state of planned issues and re-aggregate only the sprints affected by each micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sprintgauge.functions.alerts import is_overloaded
from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.operators.capacity import (
    WORK_COLUMNS,
    eligible_snapshots,
    plan_entries,
)
from sprintgauge.operators.changes import overload_changes
from sprintgauge.operators.joins import KeyList
from sprintgauge.operators.snapshots import (
    SNAPSHOT_ORDER,
    latest_snapshot,
    latest_first_order,
    distinct_sprints,
    with_progress,
)
from sprintgauge.operators.workload import (
    aggregate_workload_by_member_id,
    compute_sprint_metrics,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import Source, read_capacity_plan
from sprintgauge.sources.workspace import materialize
from sprintgauge.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
)

_ISSUE_KEYS = ("sprint_name", "issue_key")


def stream_sprint_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update each active sprint's workload, progress and allocation status as snapshots arrive.

    State is retained for all sprints, since a later snapshot can extend a sprint's end date and make it active.
    """
    job = StreamJob(spark, output, "sprint_load", stream)
    table = sprint_load_table(spark, job.output)
    issue_state = _PlannedIssueState(job, source, settings, WORK_COLUMNS, _ISSUE_KEYS)
    active_sprints = KeyedTable(
        spark, f"{job.work}/active_sprints", "sprint_name string", ["sprint_name"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        issue_state.absorb(batch_df, label)
        active_df = batch_df.filter(
            col("sprint_end_date") > timestamp_ntz_literal(settings.as_of)
        )
        active_sprints.upsert(active_df.select("sprint_name").distinct(), label)
        sprints = distinct_sprints(
            batch_df.select("sprint_name")
            .distinct()
            .join(active_sprints.read_unmerged(), "sprint_name", "semi")
        )
        table.upsert(
            compute_sprint_metrics(issue_state.of(sprints), issue_state.plan, settings),
            label,
        )

    job.run(issue_state.snapshots, process_batch)
    return table.read()


def stream_overload_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Raise and clear per-person overload alerts as issues are assigned, re-estimated and reassigned.

    Returns the alerts still active when the stream ends. The job also maintains the alert log.
    """
    return overload_alerts_table(
        spark, _run_alert_stream(spark, source, settings, output, stream)
    ).read()


def overload_alert_log(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Log each overload alert raised or cleared, with the timestamp of the extraction that triggered it.

    Runs the same job as `stream_overload_alerts` but returns the log table. The log is independent of
    batching and arrival order: a late-arriving snapshot corrects the entries for its sprint.
    """
    return alert_log_table(
        spark, _run_alert_stream(spark, source, settings, output, stream)
    ).read()


def sprint_load_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_sprint_load` maintains under `output`."""
    schema = """
        sprint_name string, team_capacity double, assigned_points double, total_issues_count bigint,
        completed_issues_count bigint, scope_creep bigint, team_capacity_utilization double,
        team_allocation_status string
    """
    return KeyedTable(spark, f"{output}/sprint_load", schema, ["sprint_name"])


def overload_alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_overload_alerts` maintains under `output`."""
    schema = "person string, sprint_name string, issues bigint, assigned_points double, capacity double"
    return KeyedTable(
        spark, f"{output}/overload_alerts", schema, ["sprint_name", "person"]
    )


def alert_log_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `overload_alert_log` maintains under `output`."""
    schema = """
        person string, sprint_name string, changed_at timestamp_ntz, change string, issues bigint,
        assigned_points double, capacity double
    """
    return KeyedTable(
        spark,
        f"{output}/overload_alert_log",
        schema,
        ["sprint_name", "person", "changed_at"],
    )


def _run_alert_stream(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output: str | None,
    stream: StreamOptions,
) -> str:
    """Run the stream that maintains the active alerts and the alert log, and return its output folder."""
    job = StreamJob(spark, output, "overload_alerts", stream)
    alerts = overload_alerts_table(spark, job.output)
    alert_log = alert_log_table(spark, job.output)
    columns = [
        *_ISSUE_KEYS,
        *SNAPSHOT_ORDER,
        "sprint_start_date",
        "backlog",
        "member_id",
        "story_points",
        "status",
    ]
    issue_state = _PlannedIssueState(
        job, source, settings, columns, [*_ISSUE_KEYS, "execution_timestamp"]
    )
    overloaded = is_overloaded(
        col("assigned_points"), col("capacity"), settings.thresholds
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        issue_state.absorb(batch_df, label)
        sprints = distinct_sprints(batch_df)
        alerts.reconcile(
            aggregate_workload_by_member_id(issue_state.of(sprints)).filter(overloaded),
            sprints,
            label,
        )
        alert_log.reconcile(
            overload_changes(issue_state.states.read_unmerged(sprints), settings),
            sprints,
            label,
        )

    job.run(issue_state.snapshots, process_batch)
    return job.output


class _PlannedIssueState:
    """A projection of a job's snapshot stream, plus a state table of the latest eligible snapshot per key."""

    def __init__(
        self,
        job: StreamJob,
        source: Source,
        settings: Settings,
        columns: Sequence[str],
        keys: Sequence[str],
    ):
        if settings.latest_first:
            raise ValueError(
                "Live load tables keep only eligible snapshots, so they do not support latest_first"
            )
        self.settings = settings
        self.plan = read_capacity_plan(job.spark, source)
        self.snapshots = job.read(source, "issue_snapshots", columns)
        schema = self._eligible(self.snapshots).schema
        self.states = KeyedTable(
            job.spark, f"{job.work}/issue_states", schema, keys, latest_first_order()
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.states.upsert(
            latest_snapshot(self._eligible(batch_df), self.states.keys), label
        )

    def of(self, sprints: KeyList) -> DataFrame:
        return with_progress(
            latest_snapshot(self.states.read_unmerged(sprints)), self.settings
        )

    def _eligible(self, snapshots: DataFrame) -> DataFrame:
        return eligible_snapshots(snapshots, plan_entries(self.plan), self.settings)
