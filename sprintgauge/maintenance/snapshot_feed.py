"""Ingest the tracker's raw JSON Lines feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from sprintgauge.functions.cleaning import parse_points
from sprintgauge.functions.dates import timestamp_ntz_literal, parse_iso_time
from sprintgauge.functions.json_values import json_type, parse_object
from sprintgauge.functions.text import coalesce_string
from sprintgauge.operators.ordering import OrderedWindow
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_table
from sprintgauge.sources.schemas import (
    ARRAY_FIELDS,
    SCHEMAS,
    TIMESTAMP_NTZ,
    TRACKER_FIELDS,
)
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import materialize, resolve_output_folder

# Maps schema column names to feed field names where they differ.
FEED_FIELD_MAPPING = {"issue_key": "key", "member_id": "staff_no"}
# Feed snapshot IDs start above this offset to avoid collisions with the row numbers assigned by other loaders.
MIN_FEED_ID = 2**62


def snapshot_feed_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    feed_names: Mapping[str, str] = FEED_FIELD_MAPPING,
) -> DataFrame:
    """Load raw JSON lines into the snapshot table and return the validation result for each line.

    Valid lines are appended to `issue_snapshots`, so the output folder can be used as a source for the analyses.
    Their load time is `settings.as_of`, and their snapshot IDs continue from the highest stored ID in `line_id` order.
    Invalid lines go to `feed_quarantine`. The load is idempotent: previously loaded lines add no rows and keep their IDs.
    """
    parsed_df = materialize(
        parse_feed_lines(read_table(spark, source, "snapshot_feed"), feed_names)
    )
    output = resolve_output_folder(spark, output)
    is_valid = col("verdict") == "ok"
    table = snapshot_table(spark, output)
    table.append(
        _build_new_snapshots(parsed_df.filter(is_valid), table.read(), settings)
    )
    rejected_df = parsed_df.filter(~is_valid).select(
        "line_id", "file_name", "raw_line", "verdict"
    )
    StoredTable(spark, f"{output}/feed_quarantine").append_new(
        rejected_df, ["line_id", "file_name"]
    )
    return parsed_df.select("line_id", "verdict", "snapshot.*").select(
        "line_id",
        "verdict",
        "issue_key",
        "sprint_name",
        "execution_timestamp",
        "member_id",
        "status",
        parse_points(col("story_points"), settings.strict_points).alias("points"),
        "summary",
        "labels",
    )


def snapshot_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the snapshot table in an output folder. Feed rows store the hash of their raw line in `line_digest`."""
    schema = StructType(list(SCHEMAS["issue_snapshots"])).add("line_digest", "string")
    return StoredTable(spark, f"{output}/issue_snapshots", schema)


def parse_feed_lines(
    lines_df: DataFrame, feed_names: Mapping[str, str] = FEED_FIELD_MAPPING
) -> DataFrame:
    """Parse and validate lines, populating the typed `snapshot` if `verdict` is 'ok' and `raw_line` otherwise."""
    field_names = {
        column: feed_names.get(column, column) for column in TRACKER_FIELDS.names
    }
    raw_schema = ", ".join(
        f"`{name}` {'variant' if column in ARRAY_FIELDS else 'string'}"
        for column, name in field_names.items()
    )
    array_schema = ", ".join(
        f"`{field_names[column]}` array<string>" for column in ARRAY_FIELDS
    )
    fields = col("fields")
    snapshot = struct(
        *(_cast_field(field_names[column.name], column) for column in TRACKER_FIELDS)
    )
    array_checks = array(
        *(
            json_type(fields[field_names[column]]).isin("ARRAY", "VOID")
            for column in ARRAY_FIELDS
        )
    )
    validation_result = (
        when(fields.isNull(), "malformed")
        .when(coalesce_string(col("snapshot.issue_key")) == "", "no_key")
        .when(col("snapshot.execution_timestamp").isNull(), "bad_time")
        .when(array_contains(array_checks, False), "bad_list")
        .when(col("line_digest").isNull(), "repeat")
        .otherwise("ok")
    )
    # Only the first occurrence of a duplicated line gets a digest. Joining on the unique line ID
    # avoids data skew when the same line is delivered many times.
    deduplicated_df = lines_df.groupBy(sha2("raw_line", 256).alias("line_digest")).agg(
        F.min("line_id").alias("line_id")
    )
    is_valid = col("verdict") == "ok"
    return (
        lines_df.join(deduplicated_df, "line_id", "left")
        .withColumns(
            {
                "fields": parse_object(col("raw_line"), raw_schema),
                "lists": from_json("raw_line", array_schema),
            }
        )
        .withColumn("snapshot", snapshot)
        .withColumn("verdict", validation_result)
        .withColumns(
            {
                "snapshot": when(is_valid, col("snapshot")),
                "raw_line": when(~is_valid, col("raw_line")),
            }
        )
        .drop("fields", "lists")
    )


def _build_new_snapshots(
    valid_df: DataFrame, existing_df: DataFrame, settings: Settings
) -> DataFrame:
    last_id = max(MIN_FEED_ID, existing_df.agg(F.max("snapshot_id")).first()[0] or 0)
    window = OrderedWindow([], ["line_id"])
    numbered_df = window.number(
        window.split(valid_df.join(existing_df, "line_digest", "left_anti")), "place"
    )
    snapshot_id = (col("place") + last_id).alias("snapshot_id")
    loaded_at = timestamp_ntz_literal(settings.as_of).alias("loaded_at")
    return numbered_df.select(snapshot_id, "snapshot.*", loaded_at, "line_digest")


def _cast_field(source_name: str, target_field: StructField) -> Column:
    """Cast a parsed feed field to its schema type, returning null if the cast fails."""
    value = col("lists" if target_field.name in ARRAY_FIELDS else "fields")[source_name]
    typed_value = (
        parse_iso_time(value)
        if target_field.dataType == TIMESTAMP_NTZ
        else value.try_cast(target_field.dataType)
    )
    return typed_value.alias(target_field.name)
