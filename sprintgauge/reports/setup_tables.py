"""Build the configuration tables for a mail run, for teams that define them in code instead of in files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sprintgauge.reports.templates import read_template_file
from sprintgauge.sources.schemas import SCHEMAS


def routing_rules(spark: SparkSession, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Build the routing_rules table from a mapping of patterns to recipients. Earlier patterns take precedence."""
    rows = [
        (order, pattern, list(recipients))
        for order, (pattern, recipients) in enumerate(rules.items(), 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["routing_rules"])


def prompt_templates(
    spark: SparkSession,
    report_template: str | None = None,
    dataset_template: str | None = None,
) -> DataFrame:
    """Build the prompt_templates table, using the bundled default for any template that is not provided."""
    overrides = {"report": report_template, "dataset": dataset_template}
    rows = [
        (name, body or read_template_file(f"{name}_prompt.txt"))
        for name, body in overrides.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["prompt_templates"])
