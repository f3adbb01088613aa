"""Compact tables derived from the snapshots, so readers can avoid scanning the full history."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from sprintgauge.operators.changes import state_periods
from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.ordering import detect_hot_keys
from sprintgauge.operators.snapshots import ISSUE_SPRINT_KEY, SNAPSHOT_ORDER
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import resolve_output_folder, stage

_LATEST_STATE_COLUMNS = (
    *SNAPSHOT_ORDER,
    "status",
    "backlog",
    "member_id",
    "story_points",
)
_ISSUE_STATE_SCHEMA = """
    issue_key string, sprint_name string, snapshot_id bigint, execution_timestamp timestamp_ntz, status string,
    backlog string, member_id string, story_points string, first_seen timestamp_ntz, snapshots bigint,
    batch_counts array<struct<batch: date, snapshots: bigint>>
"""
# Each task sorts its snapshots by issue and then their summaries by batch, at a few hundred bytes per row.
_SNAPSHOTS_PER_TASK = 125_000
# An issue with more snapshots than this in one sprint is a hot key and is spread across tasks to avoid skew.
_MAX_ISSUE_SNAPSHOTS = _SNAPSHOTS_PER_TASK // 5


def current_issues_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally upsert snapshots into the `issue_states` table, in one batch per load month.

    Each merge is logged with the month's row count. Later runs process only the months that are
    new, were interrupted, or have gained rows.
    """
    batch = col("batch")
    snapshots = read_snapshots(spark, source).withColumn(
        "batch", trunc(to_date("loaded_at"), "month")
    )
    table = issue_state_table(spark, resolve_output_folder(spark, output))
    row_counts = dict(snapshots.groupBy(batch).count().collect())
    labels = {
        month: f"{month:%Y-%m}-with-{row_count}-rows"
        for month, row_count in row_counts.items()
    }
    committed_labels = table.log.labels()
    if pending_months := sorted(
        month for month, label in labels.items() if label not in committed_labels
    ):
        pending_row_count = sum(row_counts[month] for month in pending_months)
        summaries = stage(
            _summarize_batches(
                snapshots.filter(batch.isin(pending_months)), pending_row_count
            ),
            "batch",
        )
        states = stage(table.read(KeyList(summaries, "issue_key")))
        for month in pending_months:
            table.upsert(merge_batch(states, summaries, month), labels[month])
    return table.read().drop("batch_counts")


def issue_state_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `current_issues_merge` in the output folder."""
    return KeyedTable(
        spark, f"{output}/issue_states", _ISSUE_STATE_SCHEMA, ISSUE_SPRINT_KEY
    )


def merge_batch(states: DataFrame, summaries: DataFrame, batch: date) -> DataFrame:
    """Return the issue states to upsert for a batch. A late-arriving older snapshot never overwrites a newer one.

    Summaries are cumulative within a run, so every merge can reuse the `states` stored before the run.
    Snapshots are counted per batch, so reprocessing a batch replaces its count instead of adding to it.
    Duplicates of a snapshot share its first arrival time, so they always fall in the same batch.
    """
    state = struct(
        struct(*_LATEST_STATE_COLUMNS).alias("newest"), "first_seen", "batch_counts"
    )
    stored_states = states.select(*ISSUE_SPRINT_KEY, state.alias("stored"))
    other_batch_counts = F.filter(
        "stored.batch_counts",
        lambda entry: ~array_contains("counts.batch", entry["batch"]),
    )
    merged_columns = {
        "newest": greatest("stored.newest", "newest"),
        "first_seen": least("stored.first_seen", "first_seen"),
        "batch_counts": concat(coalesce(other_batch_counts, array()), "counts"),
    }
    total_snapshots = F.aggregate(
        "batch_counts.snapshots", lit(0).cast("long"), lambda acc, count: acc + count
    )
    return (
        join_on(
            summaries.filter(col("batch") == batch),
            stored_states,
            ISSUE_SPRINT_KEY,
            "left",
            nulls_match=True,
        )
        .withColumns(merged_columns)
        .select(
            *ISSUE_SPRINT_KEY,
            "newest.*",
            "first_seen",
            total_snapshots.alias("snapshots"),
            "batch_counts",
        )
    )


def issue_state_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compact the snapshots into one validity period per unchanged state, stored as `issue_state_history`."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/issue_state_history"
    )
    table.replace(state_periods(read_snapshots(spark, source), settings))
    return table.read()


def _summarize_batches(snapshots: DataFrame, row_count: int) -> DataFrame:
    """Aggregate to one row per batch, issue and sprint, so merges do not have to read the snapshots.

    A single shuffle by issue and sprint serves both the distinct count and the running totals. Only hot keys
    use Spark's default distinct count plan, which distributes them by id but shuffles twice.
    """
    repartition_args = [math.ceil(row_count / _SNAPSHOTS_PER_TASK), *ISSUE_SPRINT_KEY]
    is_hot_key = detect_hot_keys(snapshots, ISSUE_SPRINT_KEY, _MAX_ISSUE_SNAPSHOTS)
    if is_hot_key is None:
        return _running_summaries(snapshots.repartition(*repartition_args))
    non_skewed = snapshots.filter(~is_hot_key).repartition(*repartition_args)
    return _running_summaries(non_skewed).unionByName(
        _running_summaries(snapshots.filter(is_hot_key))
    )


def _running_summaries(snapshots: DataFrame) -> DataFrame:
    """Return a cumulative summary per issue and sprint as of the end of each batch in which the pair appears."""
    running_window = (
        Window.partitionBy(*ISSUE_SPRINT_KEY)
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_count = struct("batch", "snapshots")

    def accumulate(aggregate: Column, batch_value: Column) -> Column:
        # Rows with a null issue key never match a stored issue, so they do not accumulate across batches either.
        return when(isnull("issue_key"), batch_value).otherwise(
            aggregate.over(running_window)
        )

    per_batch = snapshots.groupBy(*ISSUE_SPRINT_KEY, "batch").agg(
        F.max(struct(*_LATEST_STATE_COLUMNS)).alias("newest"),
        F.min("execution_timestamp").alias("first_seen"),
        count_distinct("snapshot_id").alias("snapshots"),
    )
    return per_batch.select(
        *ISSUE_SPRINT_KEY,
        accumulate(F.max("newest"), col("newest")).alias("newest"),
        accumulate(F.min("first_seen"), col("first_seen")).alias("first_seen"),
        accumulate(collect_list(batch_count), array(batch_count)).alias("counts"),
        "batch",
    )
