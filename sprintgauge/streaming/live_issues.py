"""Streaming jobs that maintain issue-level tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from sprintgauge.operators.changes import status_changes
from sprintgauge.operators.joins import KeyList
from sprintgauge.operators.snapshots import SNAPSHOT_ORDER, latest_first_order
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import Source
from sprintgauge.sources.workspace import materialize
from sprintgauge.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
)


def stream_current_issues(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of the latest snapshot of each issue, regardless of arrival order."""
    job = StreamJob(spark, output, "current_issues", stream)
    table = current_issues_table(spark, job.output)
    latest_record = max_by(struct(*table.columns), struct(*SNAPSHOT_ORDER))
    snapshots = job.read(source, "issue_snapshots", table.columns)
    job.mirror(
        snapshots.groupBy("issue_key")
        .agg(latest_record.alias("newest"))
        .select("newest.*"),
        table,
    )
    return table.read()


def stream_status_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a log of status changes, flagging completions, reopenings and holds.

    A late-arriving snapshot can add a change, or shift or invalidate one already written. Each micro-batch
    therefore recomputes the changes for its issues from their full history and writes only the differences.
    """
    job = StreamJob(spark, output, "status_changes", stream)
    table = status_changes_table(spark, job.output)
    snapshots = job.read(
        source, "issue_snapshots", ["issue_key", *SNAPSHOT_ORDER, "status"]
    )
    history_keys = ["issue_key", "execution_timestamp"]
    status_history = KeyedTable(
        spark,
        f"{job.work}/sightings",
        snapshots.schema,
        history_keys,
        latest_first_order(),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        status_history.upsert(batch_df, label)
        issue_keys = KeyList(batch_df, "issue_key")
        table.reconcile(
            status_changes(status_history.read_unmerged(issue_keys), settings),
            issue_keys,
            label,
        )

    job.run(snapshots, process_batch)
    return table.read()


def current_issues_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_current_issues` maintains under `output`."""
    schema = """
        issue_key string, snapshot_id bigint, execution_timestamp timestamp_ntz, sprint_name string, backlog string,
        status string, priority string, assignee string, story_points string
    """
    return KeyedTable(spark, f"{output}/current_issues", schema, ["issue_key"])


def status_changes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_status_changes` maintains under `output`."""
    schema = "issue_key string, changed_at timestamp_ntz, from_status string, to_status string, kind string"
    return KeyedTable(
        spark, f"{output}/status_changes", schema, ["issue_key", "changed_at"]
    )
