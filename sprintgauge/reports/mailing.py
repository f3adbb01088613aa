"""Shared mail pipeline: resolve recipients, request model commentary, render, write and summarize."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    when,
)

from sprintgauge.functions.text import fill_template
from sprintgauge.operators.joins import union_all
from sprintgauge.reports import contexts
from sprintgauge.reports.commentary import LanguageModel, with_commentary
from sprintgauge.reports.outbox import outbox_table, request_table, skipped_table
from sprintgauge.reports.pages import with_observations, with_html_page
from sprintgauge.reports.prompts import read_template, with_report_request
from sprintgauge.reports.replies import FALLBACK_INSIGHTS
from sprintgauge.reports.routing import (
    flatten_addresses,
    with_manager_recipient,
    with_routed_recipients,
)
from sprintgauge.settings import Settings
from sprintgauge.sources.readers import Source, read_table
from sprintgauge.sources.tables import PartitionedTable
from sprintgauge.sources.workspace import materialize, resolve_output_folder

NO_RECIPIENTS, NO_MEMBERS = SKIP_REASONS = ("no_recipients", "no_members")

# Placeholder shown instead of commentary when the model is disabled.
MODEL_DISABLED_INSIGHTS = "<b>LLM insights are not enabled for this test run.</b>"


@dataclass(frozen=True)
class MailOptions:
    """Addressing and commentary options for a mail run.

    Attributes:
        override_recipients: if non-empty, replaces the recipients of every message.
            Nested lists are flattened.
        fallback_recipient: receives the cross-sprint report of a manager who has no email address.
        use_model: if false, no requests are made and messages show a placeholder instead of commentary.
        model: the model service to call. If unset, commentary is read from the model_replies table.
        trust_model_html: insert commentary into pages without validating or escaping its HTML.
        show_alerts: include team and member workload alerts in each page.
    """

    sender: str = "sprint-reports@example.com"
    override_recipients: Sequence[str | Sequence[str]] = ()
    fallback_recipient: str | None = "reports@example.com"
    use_model: bool = True
    model: LanguageModel | None = None
    trust_model_html: bool = False
    show_alerts: bool = False


@dataclass(frozen=True)
class Mailing:
    """A message type, defined by its `name` in the outbox, its report kind and its subject template.

    A `rule_based` mailing shows workload alerts instead of commentary and makes no model requests.
    """

    name: str
    report_kind: str
    subject: str
    rule_based: bool = False


# Recipients filter on these exact subject lines, including the double space in TEAM_MAILING.
SPRINT_MAILING = Mailing(
    "sprint", contexts.SPRINT, "Sprint Analysis Report for {sprint_name}"
)
MANAGER_MAILING = Mailing(
    "manager", contexts.MANAGER, "Manager-wise Sprint Analysis Report for {manager}"
)
TEAM_MAILING = Mailing(
    "manager_sprint",
    contexts.MANAGER_SPRINT,
    "Sprint Analysis Report for  {sprint_name} - {manager}",
)
SUMMARY_MAILING = Mailing(
    "sprint_summary",
    contexts.SPRINT,
    "Comprehensive Sprint Performance Summary - {sprint_name}",
)
REVIEW_MAILING = Mailing(
    "sprint_review",
    contexts.SPRINT_REVIEW,
    "Review of {sprint_name} - {manager}",
    rule_based=True,
)


class MailRun:
    """Runs mailings of distinct report kinds with a shared as-of time and output folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings,
        output: str | None,
        options: MailOptions,
        mailings: Sequence[Mailing],
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.output = resolve_output_folder(spark, output)
        self.options = options
        self.mailings = mailings

    def address(self, *report_dfs: DataFrame) -> DataFrame:
        """Return all reports with `mailing`, `run_date`, `recipients` and either `subject` or `skip_reason`.

        `report_dfs` holds one DataFrame per mailing. If omitted, reports are built for the active sprints.
        """
        report_kinds = [mailing.report_kind for mailing in self.mailings]
        report_dfs = report_dfs or contexts.build_reports(
            self.spark, self.source, report_kinds, self.settings
        )
        return union_all(map(self._addressed, self.mailings, report_dfs))

    def send(self, *report_dfs: DataFrame) -> DataFrame:
        """Write messages to the outbox and return all reports. Skipped reports have a null `html`."""
        is_sendable = col("skip_reason").isNull()
        rule_based = all(mailing.rule_based for mailing in self.mailings)
        reports = self.address(*report_dfs)
        if rule_based or self.options.show_alerts:
            reports = with_observations(reports, self.settings)
        if use_model := self.options.use_model and not rule_based:
            reports = self._with_commentary(reports, is_sendable)
        else:
            reports = reports.withColumn(
                "insights",
                lit(None if rule_based else MODEL_DISABLED_INSIGHTS).cast("string"),
            )
        pages = with_html_page(
            reports.drop("member_table"), self.settings, self.options.trust_model_html
        )
        reports = materialize(
            _nullify_unless(
                pages, is_sendable, "card_count", "insights", "period", "html"
            )
        )

        if use_model:
            self.store(
                request_table(self.spark, self.output), reports.filter(is_sendable)
            )
        self.store(skipped_table(self.spark, self.output), reports.filter(~is_sendable))
        messages = reports.filter(is_sendable).withColumn(
            "sender", lit(self.options.sender)
        )
        self.store(outbox_table(self.spark, self.output), messages)
        return reports

    def summarize(self, reports: DataFrame) -> DataFrame:
        """Return one row of counts per mailing, aggregated from the result of `send` and the outbox."""
        mailing_names = [mailing.name for mailing in self.mailings]
        report_counts = reports.groupBy(col("mailing").alias("report_kind")).agg(
            count("*").alias("reports_found"),
            *(
                count_if(col("skip_reason") == reason).alias(reason)
                for reason in SKIP_REASONS
            ),
            count_if(col("insights") == FALLBACK_INSIGHTS).alias("fallback_insights"),
        )
        outbox_counts = (
            outbox_table(self.spark, self.output)
            .read()
            .filter(
                (col("run_date") == self.settings.run_date)
                & col("report_kind").isin(mailing_names)
            )
            .select("report_kind", posexplode("recipients").alias("place", "address"))
            .groupBy("report_kind")
            .agg(
                count_if(col("place") == 0).alias("messages"),
                count_distinct("address").alias("addresses"),
            )
        )
        report_kinds = self.spark.range(1).select(
            explode(lit(mailing_names)).alias("report_kind")
        )
        return (
            report_kinds.join(report_counts, "report_kind", "left")
            .join(outbox_counts, "report_kind", "left")
            .select(
                "report_kind",
                "reports_found",
                *SKIP_REASONS,
                "messages",
                "fallback_insights",
                "addresses",
            )
            .fillna(0)
            .withColumn("succeeded", col("reports_found") > 0)
        )

    def store(self, table: PartitionedTable, reports: DataFrame) -> None:
        """Write `reports` to `table`, overwriting only the partitions for this run's date and mailings."""
        partitions = [
            (self.settings.run_date, mailing.name) for mailing in self.mailings
        ]
        table.replace_partitions(
            reports.withColumn("report_kind", col("mailing")), partitions
        )

    def _addressed(self, mailing: Mailing, reports: DataFrame) -> DataFrame:
        skip_reason = when(size("recipients") == 0, NO_RECIPIENTS).when(
            col("card_count") == 0, NO_MEMBERS
        )
        subject = fill_template(
            mailing.subject, {name: col(name) for name in ("sprint_name", "manager")}
        )
        return self._with_recipients(reports, mailing.report_kind).withColumns(
            {
                "mailing": lit(mailing.name),
                "run_date": lit(self.settings.run_date),
                "skip_reason": skip_reason,
                "subject": when(skip_reason.isNull(), concat(subject, "page_suffix")),
            }
        )

    def _with_recipients(self, reports: DataFrame, report_kind: str) -> DataFrame:
        if override_recipients := flatten_addresses(self.options.override_recipients):
            return reports.withColumn("recipients", lit(override_recipients))
        if report_kind == contexts.SPRINT:
            return with_routed_recipients(
                reports, read_table(self.spark, self.source, "routing_rules")
            )
        fallback = (
            self.options.fallback_recipient if report_kind == contexts.MANAGER else None
        )
        return with_manager_recipient(
            reports, read_table(self.spark, self.source, "contacts"), fallback
        )

    def _with_commentary(self, reports: DataFrame, is_sendable: Column) -> DataFrame:
        requests = with_report_request(
            reports, read_template(self.spark, self.source, "report"), self.settings
        )
        return with_commentary(
            self.source,
            _nullify_unless(requests, is_sendable, "prompt"),
            self.output,
            self.options.model,
        )


def _nullify_unless(reports: DataFrame, condition: Column, *columns: str) -> DataFrame:
    return reports.withColumns({name: when(condition, col(name)) for name in columns})
