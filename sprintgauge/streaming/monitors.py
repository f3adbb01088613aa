"""Streaming health metrics for snapshot extraction and the model service."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, window

from sprintgauge.functions.measures import is_loaded_late
from sprintgauge.reports.replies import call_succeeded
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import Source
from sprintgauge.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
)

HEALTH_WINDOW = "30 minutes"
HEALTH_WINDOW_SLIDE = "10 minutes"
TOO_MANY_REQUESTS = 429


def stream_extraction_volume(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count total, in-sprint and late-arriving snapshots per project and extraction date."""
    job = StreamJob(spark, output, "extraction_volume", stream)
    table = extraction_volume_table(spark, job.output)
    columns = ["snapshot_id", "project", "backlog", "execution_timestamp", "loaded_at"]
    volume_df = (
        _deduplicate_stream(job.read(source, "issue_snapshots", columns), "snapshot_id")
        .groupBy("project", to_date("execution_timestamp").alias("day"))
        .agg(
            count("*").alias("snapshots"),
            count_if(col("backlog") == settings.vocabulary.in_sprint).alias(
                "sprint_snapshots"
            ),
            count_if(is_loaded_late(settings.thresholds)).alias("late_snapshots"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    job.mirror(volume_df, table)
    return table.read()


def stream_model_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count failed and throttled model calls in sliding windows, to detect an outage before emails are sent."""
    job = StreamJob(spark, output, "model_health", stream)
    table = model_health_table(spark, job.output)
    health_df = (
        _deduplicate_stream(
            job.read(
                source,
                "model_replies",
                ["reply_id", "report_kind", "status", "received_at"],
            ),
            "reply_id",
        )
        .groupBy(
            "report_kind", window("received_at", HEALTH_WINDOW, HEALTH_WINDOW_SLIDE)
        )
        .agg(
            count("*").alias("calls"),
            count_if(~call_succeeded()).alias("failures"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "failure_share": col("failures") / col("calls"),
            }
        )
    )
    job.mirror(health_df, table)
    return table.read()


def extraction_volume_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_extraction_volume` maintains under `output`."""
    schema = """
        project string, day date, snapshots bigint, sprint_snapshots bigint, late_snapshots bigint,
        last_loaded_at timestamp_ntz
    """
    return KeyedTable(spark, f"{output}/extraction_volume", schema, ["project", "day"])


def model_health_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that `stream_model_health` maintains under `output`."""
    schema = """
        report_kind string, window_start timestamp_ntz, calls bigint, failures bigint, throttled bigint,
        failure_share double
    """
    return KeyedTable(
        spark, f"{output}/model_health", schema, ["report_kind", "window_start"]
    )


def _deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column` to remove redelivered rows.

    On a stream, dropDuplicates shuffles all rows with the same ID to one task. Deduplicating within each
    Arrow batch first limits the skew caused by a burst of redeliveries.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
