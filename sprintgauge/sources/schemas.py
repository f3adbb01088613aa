"""Declared schemas of the input tables. Timestamps are timezone-naive and hold UTC values."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
STRING_ARRAY = ArrayType(TEXT)
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRACKER_FIELDS = build_schema(
    project=TEXT,
    issue_key=TEXT,
    summary=TEXT,
    description=TEXT,
    priority=TEXT,
    labels=STRING_ARRAY,
    component_s=STRING_ARRAY,
    fix_version_s=STRING_ARRAY,
    resolution=TEXT,
    affects_version_s=STRING_ARRAY,
    created=TIMESTAMP_NTZ,
    creator=TEXT,
    reporter=TEXT,
    issue_type=TEXT,
    status=TEXT,
    subtasks=STRING_ARRAY,
    spill_over_sprints=STRING_ARRAY,
    spill_over_count=LONG,
    most_recent_comment=TEXT,
    assignee=TEXT,
    member_id=TEXT,
    email=TEXT,
    story_points=TEXT,
    sprint_name=TEXT,
    sprint_start_date=TIMESTAMP_NTZ,
    sprint_end_date=TIMESTAMP_NTZ,
    backlog=TEXT,
    epic_link=TEXT,
    user_story_type=TEXT,
    compliance_impacts=TEXT,
    acceptance_criteria=TEXT,
    total_capacity_story_points=DOUBLE,
    manager=TEXT,
    associate_director=TEXT,
    director=TEXT,
    senior_director=TEXT,
    execution_timestamp=TIMESTAMP_NTZ,
)

ARRAY_FIELDS = tuple(
    field.name for field in TRACKER_FIELDS if field.dataType == STRING_ARRAY
)

SCHEMAS = {
    "issue_snapshots": StructType(
        [
            StructField("snapshot_id", LONG),
            *TRACKER_FIELDS,
            StructField("loaded_at", TIMESTAMP_NTZ),
        ]
    ),
    "capacity_plan": build_schema(
        member_id=TEXT,
        current_sprint=TEXT,
        manager=TEXT,
        total_capacity_story_points=DOUBLE,
        associate_director=TEXT,
        director=TEXT,
        senior_director=TEXT,
    ),
    "snapshot_feed": build_schema(line_id=LONG, file_name=TEXT, raw_line=TEXT),
    "plan_sheet_lines": build_schema(
        line_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP_NTZ, raw_line=TEXT
    ),
    "contacts": build_schema(manager=TEXT, manager_email=TEXT),
    "review_sprints": build_schema(sprint_name=TEXT, requested_by=TEXT),
    "model_replies": build_schema(
        reply_id=LONG,
        report_kind=TEXT,
        report_key=TEXT,
        status=IntegerType(),
        body=TEXT,
        received_at=TIMESTAMP_NTZ,
    ),
    "send_log": build_schema(
        attempt_id=LONG,
        run_date=DATE,
        report_kind=TEXT,
        report_key=TEXT,
        outcome=TEXT,
        attempted_at=TIMESTAMP_NTZ,
    ),
    "routing_rules": build_schema(
        rule_order=LONG, pattern=TEXT, recipients=STRING_ARRAY
    ),
    "prompt_templates": build_schema(template_name=TEXT, body=TEXT),
}
