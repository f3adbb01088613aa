"""Output tables for mail runs. A mail relay delivers the messages in `outbox`."""

from pyspark.sql import SparkSession

from sprintgauge.sources.tables import PartitionedTable


def outbox_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of rendered messages, one per sendable report."""
    return _run_partitioned_table(
        spark,
        f"{output}/outbox",
        "sender string, recipients array<string>, subject string, html string",
    )


def skipped_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of skipped reports and their skip reasons."""
    return _run_partitioned_table(
        spark, f"{output}/skipped_reports", "skip_reason string"
    )


def request_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of model requests, one per sendable report."""
    return _run_partitioned_table(
        spark, f"{output}/model_requests", "prompt string, request string"
    )


def pending_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of reports left unsent by an interrupted run."""
    return _run_partitioned_table(
        spark, f"{output}/pending_reports", "action string, recipients array<string>"
    )


def _run_partitioned_table(
    spark: SparkSession, location: str, columns_ddl: str
) -> PartitionedTable:
    schema = f"run_date date, report_kind string, report_key string, {columns_ddl}"
    return PartitionedTable(spark, location, schema, ["run_date", "report_kind"])
