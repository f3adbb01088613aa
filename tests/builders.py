"""Test data builders with simple defaults. All names and email addresses are fictional."""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sprintgauge.sources.schemas import SCHEMAS

SPRINT_START = datetime(2025, 5, 1, 9)
SPRINT_END = datetime(2025, 5, 15, 9)

_ids = itertools.count(1)


def make_snapshot(issue_key="A-1", hour=0, **fields):
    """Build a snapshot taken `hour` hours into active sprint S. Defaults to an open 3-point issue assigned to U1."""
    extracted_at = fields.pop(
        "execution_timestamp", SPRINT_START + timedelta(hours=hour)
    )
    member_id = fields.get("member_id", "U1")
    assignee = member_id and member_id.strip().upper()
    defaults = {
        "snapshot_id": next(_ids),
        "project": "A",
        "sprint_name": "S",
        "sprint_start_date": SPRINT_START,
        "sprint_end_date": SPRINT_END,
        "created": SPRINT_START,
        "backlog": "N",
        "status": "Open",
        "priority": "Medium",
        "issue_type": "Story",
        "story_points": "3",
        "member_id": member_id,
        "assignee": assignee,
        "email": assignee and f"{assignee.lower()}@example.com",
        "manager": "M1",
        "execution_timestamp": extracted_at,
        "loaded_at": extracted_at,
    }
    return {**defaults, "issue_key": issue_key, **fields}


def make_plan_row(member_id="U1", sprint="S", manager="M1", capacity=10.0, **fields):
    return {
        "member_id": member_id,
        "current_sprint": sprint,
        "manager": manager,
        "total_capacity_story_points": capacity,
        **fields,
    }


def make_routing_rule(order, pattern, recipients):
    return {"rule_order": order, "pattern": pattern, "recipients": recipients}


def answer_body(answer):
    return json.dumps({"response": {"answer": answer}})


def make_reply(report_key, body, status=200, kind="sprint", received_at=SPRINT_START):
    return {
        "reply_id": next(_ids),
        "report_kind": kind,
        "report_key": report_key,
        "status": status,
        "body": body,
        "received_at": received_at,
    }


def make_raw_lines(*lines, first_id=1, file_name="upload", uploaded_at=SPRINT_START):
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "uploaded_at": uploaded_at,
            "raw_line": line,
        }
        for line_id, line in enumerate(lines, first_id)
    ]


def write_table(path: Path, table: str, rows) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every input table to a folder. Tables that are not provided are written empty."""
    assert rows_by_table.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)
