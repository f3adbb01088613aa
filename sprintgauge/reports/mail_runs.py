"""Email report jobs. Each writes to the tables in `reports.outbox` and returns report details or a summary.

A rerun overwrites only the partitions for its own run date and report kinds.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, when

from sprintgauge.functions.text import first_name
from sprintgauge.operators.workload import LOAD_COLUMNS, RATE_COLUMNS
from sprintgauge.plans.scorecards import get_sprints_to_score
from sprintgauge.reports.contexts import build_reviews
from sprintgauge.reports.mailing import (
    MANAGER_MAILING,
    REVIEW_MAILING,
    SPRINT_MAILING,
    SUMMARY_MAILING,
    TEAM_MAILING,
    MailOptions,
    MailRun,
)
from sprintgauge.reports.outbox import pending_table
from sprintgauge.reports.replies import REPORT_KEYS
from sprintgauge.reports.routing import flatten_addresses
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import (
    Source,
    read_capacity_plan,
    read_snapshots,
    read_table,
)
from sprintgauge.sources.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_MAIL_OPTIONS = MailOptions()
TEST_MAIL_OPTIONS = MailOptions(use_model=False)
TEST_RECIPIENTS = ("qa1@example.com", "qa2@example.com")


def sprint_mail_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Write one message per active sprint, using the recipients of the first routing rule that matches its name."""
    reports = MailRun(spark, source, settings, output, mail, [SPRINT_MAILING]).send()
    message_columns = ("subject", "period", "card_count", "insights", "html")
    return reports.select(
        "run_date",
        "sprint_name",
        *LOAD_COLUMNS,
        "recipients",
        "skip_reason",
        *message_columns,
    )


def manager_mail_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Write one message per manager covering all active sprints, with a card for each member and sprint."""
    reports = MailRun(spark, source, settings, output, mail, [MANAGER_MAILING]).send()
    message_columns = ("subject", "card_count", "insights", "html")
    return reports.select(
        "run_date",
        "manager",
        *LOAD_COLUMNS,
        "recipients",
        "skip_reason",
        *message_columns,
    )


def manager_sprint_mail_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Write one message per manager and active sprint, with team members ranked by completion rate."""
    reports = MailRun(spark, source, settings, output, mail, [TEAM_MAILING]).send()
    is_sendable = col("skip_reason").isNull()
    return reports.select(
        "run_date",
        col("manager").alias("manager_name"),
        "sprint_name",
        "recipients",
        "skip_reason",
        "subject",
        when(is_sendable, first_name(col("manager"))).alias("first_name"),
        when(is_sendable, col("team_members.assignee_name")).alias("card_names"),
        "insights",
        "html",
    )


def sprint_review_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
    sprint_names: Sequence[str] | None = None,
) -> DataFrame:
    """Write one review per manager and selected sprint, with workload alerts instead of model commentary.

    `sprint_names` defaults to the sprints in the review_sprints table, whether finished or active. Metrics
    are computed independently for each sprint, so a member's work in other sprints is excluded.
    """
    sprints = get_sprints_to_score(spark, source, sprint_names)
    reviews = build_reviews(
        read_snapshots(spark, source),
        read_capacity_plan(spark, source),
        sprints,
        settings,
    )
    reports = MailRun(spark, source, settings, output, mail, [REVIEW_MAILING]).send(
        reviews
    )
    return reports.select(
        col("manager").alias("manager_name"),
        "sprint_name",
        *LOAD_COLUMNS,
        col("team_completion_rate").alias("team_efficiency"),
        "overallocated_count",
        "recipients",
        "skip_reason",
        when(col("skip_reason").isNull(), col("team_members.assignee_name")).alias(
            "card_names"
        ),
        "observations",
        "html",
    )


def combined_mail_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Write the weekly sprint and manager messages for the same as-of time and return a run summary."""
    run = MailRun(
        spark, source, settings, output, mail, [SPRINT_MAILING, MANAGER_MAILING]
    )
    return run.summarize(run.send())


def sprint_summary_test_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = TEST_MAIL_OPTIONS,
    test_mode: bool = True,
) -> DataFrame:
    """Write sprint messages addressed to test recipients, with the model disabled by default.

    Override recipients, if set, replace the default test recipients. If `test_mode` is false, normal routing
    applies. Test messages have their own report kind in the outbox, so they never overwrite production messages.
    """
    if test_mode and not flatten_addresses(mail.override_recipients):
        mail = replace(mail, override_recipients=TEST_RECIPIENTS)
    run = MailRun(spark, source, settings, output, mail, [SUMMARY_MAILING])
    reports = run.send()
    sprint_count, message_count = reports.agg(count("*"), count("subject")).first()
    log.info(
        "Found %d sprints and wrote %d messages to %s",
        sprint_count,
        message_count,
        run.output,
    )
    to_header = array_join("recipients", ",").alias("to_header")
    return reports.select(
        "sprint_name",
        *RATE_COLUMNS,
        to_header,
        "subject",
        "card_count",
        "insights",
        "html",
    )


def mail_run_resume(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    mail: MailOptions = DEFAULT_MAIL_OPTIONS,
) -> DataFrame:
    """Reconcile the run date's sendable reports with the relay's send log and store unsent ones as pending."""
    run = MailRun(
        spark,
        source,
        settings,
        output,
        mail,
        [SPRINT_MAILING, MANAGER_MAILING, TEAM_MAILING],
    )
    # Deduplicate by report key, since a '|' in a name can make two teams' keys collide.
    sendable_reports = (
        run.address()
        .filter(col("skip_reason").isNull())
        .groupBy(*REPORT_KEYS, "mailing", "run_date")
        .agg(F.min("recipients").alias("recipients"))
    )
    attempts = (
        read_table(spark, source, "send_log")
        .filter(col("run_date") == settings.run_date)
        .groupBy(*REPORT_KEYS)
        .agg(
            count_distinct("attempt_id").alias("attempts"),
            F.min(when(col("outcome") == "sent", col("attempted_at"))).alias("sent_at"),
        )
    )
    is_sent = col("sent_at").isNotNull()
    action = (
        when(is_sent, "already_sent")
        .when(col("attempts") > 0, "retry")
        .otherwise("first_send")
    )
    reports = materialize(
        sendable_reports.join(attempts, list(REPORT_KEYS), "left")
        .fillna({"attempts": 0})
        .withColumn("action", action)
    )
    run.store(pending_table(spark, run.output), reports.filter(~is_sent))
    return reports.select(*attempts.columns, "action")
