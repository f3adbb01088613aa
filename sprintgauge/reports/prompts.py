"""Build language model prompts and request payloads from reports."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from sprintgauge.functions.json_values import to_json_with_nulls
from sprintgauge.functions.text import fill_template, format_prompt_value
from sprintgauge.operators.workload import SPRINT_METRIC_COLUMNS
from sprintgauge.reports.contexts import SPRINT, build_reports
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_table

# Request field that holds the model name.
MODEL_FIELD = "usecase_context_id"


def insight_requests(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the member table, rendered prompt and model request payload for each active sprint."""
    [reports] = build_reports(spark, source, [SPRINT], settings)
    requests = with_report_request(
        reports, read_template(spark, source, "report"), settings
    )
    return requests.select("sprint_name", "member_table", "prompt", "request")


def read_template(spark: SparkSession, source: Source, name: str) -> str | None:
    """Return the body of the named prompt template, or `None` if it does not exist."""
    template = (
        read_table(spark, source, "prompt_templates")
        .filter(col("template_name") == name)
        .first()
    )
    return template.body if template else None


def with_report_request(
    reports: DataFrame, template: str | None, settings: Settings
) -> DataFrame:
    """Add `prompt` and `request` to reports. Placeholders are `{team_members_table}` and any sprint metric."""
    column_types = {field.name: field.dataType for field in reports.schema}
    metric_values = {
        name: format_prompt_value(col(name), column_types[name])
        for name in SPRINT_METRIC_COLUMNS
    }
    return with_request(
        reports,
        template,
        {**metric_values, "team_members_table": col("member_table")},
        settings,
    )


def with_request(
    df: DataFrame,
    template: str | None,
    template_values: Mapping[str, Column],
    settings: Settings,
) -> DataFrame:
    """Add the rendered `prompt` (null if `template` is `None`) and its JSON `request` payload."""
    prompt = (
        lit(None).cast("string")
        if template is None
        else fill_template(template, template_values)
    )
    generation_config = asdict(settings.generation)
    model_fields = (
        [lit(model_name).alias(MODEL_FIELD)]
        if (model_name := generation_config.pop("model_name"))
        else []
    )
    parameters = struct(
        *(lit(value).alias(key) for key, value in generation_config.items())
    )
    request = struct(
        col("prompt").alias("input"), parameters.alias("llm_parameter"), *model_fields
    )
    return df.withColumn("prompt", prompt).withColumn(
        "request", to_json_with_nulls(request)
    )
