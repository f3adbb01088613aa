"""Load uploaded CSV revisions and upsert them into the capacity plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    desc,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    zeroifnull,
)

from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import first_per_key
from sprintgauge.operators.snapshots import with_person
from sprintgauge.sources.readers import Source, read_capacity_plan, read_table
from sprintgauge.sources.schemas import SCHEMAS
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import materialize, resolve_output_folder

PLAN_SCHEMA = SCHEMAS["capacity_plan"]
HEADER_START = "Staff No"
REJECT_REASONS = ("bad_shape", "no_key", "bad_capacity")

# Matches one cell and its trailing comma, anchored to the previous match: quoted (inner quotes doubled), unquoted
# or empty. Spark's CSV reader would repair malformed quotes, but lines containing them must be rejected.
_CELL_PATTERN = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|),'
_CAPACITY_PATTERN = r"\A *\d+(\.\d+)? *\z"


def plan_sheet_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load uploaded sheet lines into the plan schema and return each line's validation result.

    Valid rows are appended to `plan_revisions` with their source metadata, and invalid lines to `sheet_quarantine`.
    Previously loaded lines are not appended again.
    """
    lines = materialize(
        parse_sheet_lines(read_table(spark, source, "plan_sheet_lines"))
    )
    output = resolve_output_folder(spark, output)
    line_keys = ["line_id", "file_name"]
    accepted = lines.filter(col("verdict") == "ok").select(
        *PLAN_SCHEMA.names, *line_keys, "uploaded_at"
    )
    rejected = lines.filter(col("verdict").isin(*REJECT_REASONS)).select(
        *line_keys, "raw_line", "verdict"
    )
    StoredTable(spark, f"{output}/plan_revisions").append_new(accepted, line_keys)
    StoredTable(spark, f"{output}/sheet_quarantine").append_new(rejected, line_keys)
    return lines.select("line_id", "verdict", *PLAN_SCHEMA.names)


def capacity_plan_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the uploaded revisions into the plan and overwrite `capacity_plan` with the full result."""
    lines = parse_sheet_lines(read_table(spark, source, "plan_sheet_lines"))
    revisions = materialize(lines.drop("raw_line")).filter(col("verdict") == "ok")
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/capacity_plan")
    table.replace(merge_revisions(read_capacity_plan(spark, source), revisions))
    return table.read()


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, adding `verdict` and the plan columns (null unless the verdict is 'ok')."""
    terminated_line = concat("raw_line", lit(","))
    first_cell, sprint, capacity = (get("cells", index) for index in (0, 1, 3))
    is_well_formed = (size("pieces") == len(PLAN_SCHEMA)) & (
        array_join("pieces", "") == terminated_line
    )
    validation_status = (
        when(col("raw_line").isNull() | ~col("raw_line").rlike("[^, ]"), "blank")
        .when(~is_well_formed, "bad_shape")
        .when(first_cell == HEADER_START, "header")
        .when(first_cell.isNull() | sprint.isNull(), "no_key")
        .when(~capacity.rlike(_CAPACITY_PATTERN), "bad_capacity")
        .otherwise("ok")
    )
    plan_columns = {
        field.name: when(
            col("verdict") == "ok", get("cells", index).try_cast(field.dataType)
        )
        for index, field in enumerate(PLAN_SCHEMA)
    }
    return (
        lines.withColumn(
            "pieces", regexp_extract_all(terminated_line, lit(_CELL_PATTERN), 0)
        )
        .withColumn("cells", transform("pieces", _unquote_cell))
        .withColumn("verdict", validation_status)
        .withColumns(plan_columns)
        .drop("pieces", "cells")
    )


def merge_revisions(plan: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision per person and sprint, replacing all existing plan rows for that key."""
    join_keys = ["person", "current_sprint"]
    plan = with_person(plan)
    latest_revisions = first_per_key(
        with_person(revisions), join_keys, [desc("uploaded_at"), desc("line_id")]
    )
    upserts = latest_revisions.join(
        plan.groupBy(*join_keys).count(), join_keys, "left"
    ).select(
        *PLAN_SCHEMA.names,
        when(col("count").isNull(), "inserted").otherwise("updated").alias("change"),
        zeroifnull("count").alias("replaced_rows"),
    )
    return upserts.union(
        join_on(plan, latest_revisions, join_keys, "left_anti").select(
            *PLAN_SCHEMA.names, lit("kept"), lit(0)
        )
    )


def _unquote_cell(piece: Column) -> Column:
    """Strip a cell's trailing comma and CSV quoting, returning null if it is empty."""
    plain_value = left(piece, length(piece) - 1)
    unescaped_value = replace(
        piece.substr(lit(2), length(piece) - 3), lit('""'), lit('"')
    )
    return (
        when(piece.isin(",", '"",'), None)
        .when(piece.startswith('"'), unescaped_value)
        .otherwise(plain_value)
    )
