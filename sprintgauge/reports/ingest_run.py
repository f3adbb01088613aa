"""End-to-end pipeline from the raw tracker export and uploaded plan sheets to the outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sprintgauge.maintenance.plan_sheets import capacity_plan_upsert, plan_sheet_load
from sprintgauge.maintenance.snapshot_feed import snapshot_feed_load, snapshot_table
from sprintgauge.operators.workload import LOAD_COLUMNS
from sprintgauge.plans.metrics import planned_issue_rows
from sprintgauge.reports.mail_runs import DEFAULT_MAIL_OPTIONS
from sprintgauge.reports.mailing import SPRINT_MAILING, MailOptions, MailRun
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import resolve_output_folder


def ingest_to_outbox_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Load the raw feed and plan sheets into stored tables, then generate the sprint messages from them.

    The output folder holds the full snapshot history and the merged plan, so any analysis can use it as a source.
    Each load is a single atomic, incremental write, and reporting starts only after the last one, so an
    interrupted job can safely be rerun. The result also counts feed issues and revised plan rows per sprint.
    """
    output = resolve_output_folder(spark, output)
    history_table = snapshot_table(spark, output)
    new_snapshots = read_snapshots(spark, source).join(
        history_table.read(), "snapshot_id", "left_anti"
    )
    history_table.append(
        new_snapshots.withColumn("line_digest", lit(None).cast("string"))
    )
    snapshot_feed_load(spark, source, settings, output)
    plan_sheet_load(spark, source, output)
    snapshots = history_table.read()
    plan = capacity_plan_upsert(spark, source, output)

    loaded_source = [{"issue_snapshots": snapshots, "capacity_plan": plan}, source]
    reports = MailRun(
        spark, loaded_source, settings, output, mail, [SPRINT_MAILING]
    ).send()

    feed_snapshots = snapshots.dropna(subset="line_digest")
    feed_issues = planned_issue_rows(spark, loaded_source, settings).join(
        feed_snapshots, "snapshot_id", "left_semi"
    )
    revised_plan_rows = plan.filter(col("change") != "kept").withColumnRenamed(
        "current_sprint", "sprint_name"
    )
    changes = {"feed_issues": feed_issues, "revised_plan_rows": revised_plan_rows}
    for name, df in changes.items():
        reports = reports.join(
            df.groupBy("sprint_name").agg(count("*").alias(name)), "sprint_name", "left"
        )
    metric_columns = (
        "total_issues_count",
        "completed_issues_count",
        "scope_creep",
        "team_allocation_status",
    )
    message_columns = ("recipients", "skip_reason", "card_count", "html")
    return reports.fillna(0, list(changes)).select(
        "sprint_name", *LOAD_COLUMNS, *metric_columns, *changes, *message_columns
    )
