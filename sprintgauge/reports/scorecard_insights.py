"""Generate language model reviews of full sprint scorecards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct

from sprintgauge.functions.json_values import to_json_with_nulls
from sprintgauge.functions.lists import collect_ordered_list
from sprintgauge.operators.ordering import PAGE, group_by_page, page_suffix
from sprintgauge.operators.scorecards import score_teams
from sprintgauge.operators.snapshots import filter_by_sprints
from sprintgauge.plans.issues import roll_up_assignees
from sprintgauge.plans.scorecards import get_sprints_to_score
from sprintgauge.reports.commentary import LanguageModel, with_commentary
from sprintgauge.reports.prompts import read_template, with_request
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_capacity_plan, read_snapshots
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import resolve_output_folder

SCORECARD = "scorecard"


def scorecard_insight_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    sprint_names: Sequence[str] | None = None,
    with_assignees: bool = False,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Serialize each selected sprint's scorecards to JSON, build a prompt and store the model's answer.

    `sprint_names` defaults to the sprints in the review_sprints table. `with_assignees` adds the
    sprint's per-assignee rollup to its prompt. If `model` is unset, answers come from the recorded replies.
    The result is also written to the `scorecard_insights` table; `answer` is null for failed calls.
    """
    snapshots = read_snapshots(spark, source)
    selected_sprints = get_sprints_to_score(spark, source, sprint_names)
    scorecards = score_teams(
        snapshots, read_capacity_plan(spark, source), selected_sprints, settings
    )
    sprints = _records_by_sprint(scorecards, settings.page_size)
    assignees = lit("None")
    if with_assignees:
        sprints = sprints.join(
            _assignee_records(filter_by_sprints(snapshots, selected_sprints), settings),
            "sprint_name",
            "left",
        )
        assignees = coalesce("assignees", lit("[]"))

    template_values = {"records": col("records"), "assignees": assignees}
    requests = with_request(
        sprints, read_template(spark, source, "dataset"), template_values, settings
    )
    output = resolve_output_folder(spark, output)
    responses = with_commentary(source, requests, output, model)
    table = StoredTable(spark, f"{output}/scorecard_insights")
    table.replace(
        responses.select(
            "sprint_name", "record_count", "managers", "records", "prompt", "answer"
        )
    )
    return table.read()


def _records_by_sprint(scorecards: DataFrame, page_size: int | None) -> DataFrame:
    scorecards = scorecards.withColumnRenamed(PAGE, "member_page")
    sort_columns = ["manager_name", "member_page"] if page_size else ["manager_name"]
    records = collect_ordered_list(struct(*scorecards.columns), sort_columns)
    sprints = group_by_page(scorecards, ["sprint_name"], sort_columns, page_size).agg(
        count("*").alias("record_count"),
        records["manager_name"].alias("managers"),
        to_json_with_nulls(records).alias("records"),
    )
    key_columns = {
        "report_key": concat("sprint_name", page_suffix(sprints)),
        "first_page_key": col("sprint_name"),
    }
    return sprints.withColumns({"report_kind": lit(SCORECARD), **key_columns})


def _assignee_records(snapshots: DataFrame, settings: Settings) -> DataFrame:
    assignee_rollup = roll_up_assignees(
        snapshots, ["sprint_name", "assignee"], settings
    )
    records = collect_ordered_list(
        struct(*assignee_rollup.drop("sprint_name").columns), ["assignee"]
    )
    return assignee_rollup.groupBy("sprint_name").agg(
        to_json_with_nulls(records).alias("assignees")
    )
