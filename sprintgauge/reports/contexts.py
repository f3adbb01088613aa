"""Report contexts: one row per report, with summary metrics and a nested array of team members."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from sprintgauge.functions.lists import coalesce_array
from sprintgauge.functions.measures import OVERALLOCATED, completion_band
from sprintgauge.functions.text import display_name, format_prompt_value
from sprintgauge.operators import workload
from sprintgauge.operators.capacity import candidate_snapshots, planned_rows
from sprintgauge.operators.joins import KeyList, join_on, union_all
from sprintgauge.operators.ordering import group_by_page, page_suffix
from sprintgauge.operators.scorecards import points_performance
from sprintgauge.plans.metrics import read_active_sprint_inputs
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source
from sprintgauge.sources.workspace import materialize

SPRINT, MANAGER, MANAGER_SPRINT = REPORT_KINDS = ("sprint", "manager", "manager_sprint")
SPRINT_REVIEW = "sprint_review"

# Columns specific to some report kinds; they are added as typed nulls to the others.
_OPTIONAL_COLUMNS = {
    "manager": "string",
    "sprint_name": "string",
    "sprint_start_date": "timestamp_ntz",
    "sprint_end_date": "timestamp_ntz",
    "scope_creep": "long",
}


def report_contexts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary metrics and ordered member cards of every sprint and manager report, routed or not."""
    cards = transform(
        "team_members", lambda card: card.dropFields("sprint_name")
    ).alias("team_members")
    reports = union_all(build_reports(spark, source, [SPRINT, MANAGER], settings))
    return reports.select(
        "report_kind",
        "report_key",
        *workload.LOAD_COLUMNS,
        "completed_issues_count",
        "team_completion_rate",
        cards,
    )


def build_reports(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> list[DataFrame]:
    """Build one DataFrame of active-sprint reports for each of the given kinds.

    Each report is a row with `report_kind`, `report_key`, `manager`, the `SPRINT_METRIC_COLUMNS`,
    `card_count` cards in `team_members`, and the member rows as pipe-delimited text in `member_table`.
    Subsequent pages of a report are keyed by its `first_page_key` followed by their `page_suffix`.
    """
    data = _SharedReportData(
        *read_active_sprint_inputs(spark, source, settings),
        settings,
        thin_out=MANAGER in kinds or len(kinds) > 1,
    )
    builders = {
        SPRINT: data.sprint_reports,
        MANAGER: data.manager_reports,
        MANAGER_SPRINT: data.team_reports,
    }
    return [_with_report_kind(builders[kind](), kind) for kind in kinds]


def build_reviews(
    snapshots: DataFrame,
    plan: DataFrame,
    sprints: KeyList,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a single-sprint review for each manager and given sprint, including its `overallocated_count`."""
    return _with_report_kind(
        _SharedReportData(snapshots, plan, sprints, settings, thin_out=False).reviews(),
        SPRINT_REVIEW,
    )


class _SharedReportData:
    """Intermediate DataFrames shared across report kinds, computed lazily on first use."""

    def __init__(
        self,
        snapshots: DataFrame,
        plan: DataFrame,
        sprints: KeyList,
        settings: Settings,
        thin_out: bool,
    ):
        self.snapshots = snapshots
        self.plan = plan
        self.sprints = sprints
        self.settings = settings
        self.candidates = (
            candidate_snapshots(snapshots, sprints) if thin_out else snapshots
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            planned_rows(self.candidates, self.plan, self.sprints, self.settings)
        )

    @cached_property
    def _team_rows(self) -> DataFrame:
        return planned_rows(
            self.candidates, self.plan, self.sprints, self.settings, same_manager=True
        )

    def sprint_reports(self) -> DataFrame:
        return self._with_sprint_members(
            workload.compute_sprint_metrics(self._rows, self.plan, self.settings),
            "sprint_name",
        )

    def manager_reports(self) -> DataFrame:
        metrics = workload.compute_manager_metrics(
            self._team_rows, self.plan, self.sprints, self.settings
        )
        return self._with_sprint_members(metrics, "manager")

    def team_reports(self) -> DataFrame:
        return self._teams_with_ranking(self._team_rows, per_sprint=False)

    def reviews(self) -> DataFrame:
        team_rows = materialize(self._team_rows)
        overallocated_count = count_if(
            col("individual_allocation_status") == OVERALLOCATED
        ).alias("overallocated_count")
        allocations = workload.compute_member_allocation(
            team_rows, self.settings, per_sprint=True
        )
        counts = allocations.groupBy(*workload.TEAM_KEYS).agg(overallocated_count)
        return self._teams_with_ranking(team_rows, per_sprint=True).join(
            counts, list(workload.TEAM_KEYS)
        )

    def _teams_with_ranking(self, team_rows: DataFrame, per_sprint: bool) -> DataFrame:
        def build_card(member: Column) -> Column:
            name = display_name(member["assignee"])
            return self._card(
                member, name, "capacity", "story_points", lit(None).cast("string")
            )

        column_mapping = {
            "manager_name": "manager",
            "team_efficiency": "team_completion_rate",
        }
        metrics = workload.compute_team_metrics(
            team_rows, self.plan, self.settings
        ).withColumnsRenamed(column_mapping)
        members = points_performance(
            self.snapshots,
            self.plan,
            self.sprints,
            self.settings,
            per_sprint=per_sprint,
        )
        join_keys = workload.TEAM_KEYS if per_sprint else ["manager"]
        return self._with_members(
            metrics,
            workload.TEAM_KEYS,
            members,
            join_keys,
            build_card,
            -col("completion_rate"),
        )

    def _with_sprint_members(self, metrics: DataFrame, key: str) -> DataFrame:
        def build_card(member: Column) -> Column:
            name = member["assignee"]
            sprint = member["sprint_name"]
            return self._card(
                member, name, "individual_capacity", "assigned_points", sprint
            )

        return self._with_members(
            metrics,
            [key],
            workload.compute_member_metrics(self._rows, self.settings),
            [key],
            build_card,
        )

    def _with_members(
        self,
        metrics: DataFrame,
        report_keys: Sequence[str],
        members: DataFrame,
        join_keys: Sequence[str],
        build_card: Callable[[Column], Column],
        *order_by: Column,
    ) -> DataFrame:
        """Build reports keyed by `report_keys`, with nested members sorted by `order_by` and then by their columns."""

        def format_row(member: Column) -> Column:
            return concat_ws(
                "|",
                *(
                    format_prompt_value(member[field.name], field.dataType)
                    for field in members.schema
                ),
            )

        sort_columns = [*order_by, *members.columns]
        member_pages = group_by_page(
            members, join_keys, sort_columns, self.settings.page_size
        ).agg(sort_array(collect_list(struct(*sort_columns))).alias("members"))
        first_page_key = concat_ws("|", *report_keys)
        member_array = coalesce_array("members")
        return join_on(metrics, member_pages, join_keys, "left").select(
            concat(first_page_key, page_suffix(member_pages)).alias("report_key"),
            first_page_key.alias("first_page_key"),
            page_suffix(member_pages).alias("page_suffix"),
            *metrics.columns,
            size(member_array).cast("long").alias("card_count"),
            transform(member_array, build_card).alias("team_members"),
            concat_ws(
                "\n",
                lit("|".join(members.columns)),
                transform(member_array, format_row),
            ).alias("member_table"),
        )

    def _card(
        self,
        member: Column,
        name: Column,
        capacity_field: str,
        points_field: str,
        sprint: Column,
    ) -> Column:
        return struct(
            name.alias("assignee_name"),
            member["email"].alias("email"),
            member[capacity_field].alias("individual_capacity"),
            member[points_field].alias("assigned_points"),
            member["completion_rate"].alias("completion_rate"),
            completion_band(member["completion_rate"], self.settings.thresholds).alias(
                "band"
            ),
            sprint.alias("sprint_name"),
        )


def _with_report_kind(reports: DataFrame, kind: str) -> DataFrame:
    missing_columns = sorted(_OPTIONAL_COLUMNS.keys() - reports.columns)
    null_columns = {
        name: lit(None).cast(_OPTIONAL_COLUMNS[name]) for name in missing_columns
    }
    return reports.withColumns({"report_kind": lit(kind), **null_columns})
