"""Generate random tables with frequent nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed lines and model replies.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    answer_body,
    make_plan_row,
    make_raw_lines,
    make_reply,
    make_routing_rule,
)

NOW = datetime(2025, 5, 8)
SPRINT_STARTS = {
    **{
        f"P{index}": datetime(2025, 1, 6, 9) + timedelta(days=12 * index)
        for index in range(8)
    },
    "ends now": NOW - timedelta(days=14),
    "R&D <1>, 'é'": datetime(2025, 4, 28, 9),
    "Run {team_capacity}": datetime(2025, 5, 1, 23, 30),
    "unplanned": datetime(2025, 5, 2),
    "future": datetime(2025, 5, 20),
    "": datetime(2025, 5, 3),
    None: datetime(2025, 5, 3),
}
MEMBERS = [
    "U1",
    "u1",
    " U1\t",
    "U2",
    "\u00a0u2",
    "U3",
    "U4\u2003",
    "U5",
    "U6",
    "U7",
    "é1",
    "",
    " ",
    None,
]
NAMES = [
    "Ann",
    "ann",
    "Bo O'Neil <x>",
    "cy@example.com",
    "@",
    "Émile",
    "Ｚ",
    "😀",
    "",
    None,
]
MANAGERS = ["M One", "M One", "M ONE", " M|Two", "D'Arc & Co", "", None]
STATUSES = [
    "Done",
    "Done",
    "APPROVE DEFINITION OF DONE",
    "DONE",
    "Done ",
    "Open",
    "Open",
    "Hold",
    "",
    None,
]
POINTS = [
    "1",
    "3",
    "3.0",
    " 5 ",
    "0.5",
    ".25",
    "+2",
    "1e1",
    "0",
    "-1",
    "",
    "NaN",
    "3,5",
    "2d",
    "1e999",
    None,
]
PRIORITIES = ["Highest", "Very High", "High", "high", "Medium", "Low", "Lowest", None]
TYPES = ["Story", "Story", "story", "Task", "Bug", "Epic", "", None]
WORDS = [
    "Ledger",
    "LEDGER",
    "café",
    "fix",
    "export2csv",
    "über-long",
    "移行計画",
    "queue",
    "it's",
]
ISSUES = [f"{project}-{number}" for project in "AB" for number in range(1, 71)]
REPORT_TEMPLATE = """{sprint_name} {sprint_start_date} 5% {x} {{team_capacity}}
{assigned_points}/{scope_creep}/{team_allocation_status}
{team_members_table}{sprint_name}"""


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "issue_snapshots": _with_duplicates(rng, _random_snapshots(rng)),
        "capacity_plan": _with_duplicates(
            rng, [_random_plan_row(rng) for _ in range(260)]
        ),
        "snapshot_feed": make_raw_lines(
            *_with_duplicates(rng, [_random_feed_line(rng) for _ in range(120)])
        ),
        "plan_sheet_lines": [
            {**line, "uploaded_at": NOW - timedelta(days=rng.randrange(3))}
            for line in make_raw_lines(
                *_with_duplicates(rng, [_random_sheet_line(rng) for _ in range(250)])
            )
        ],
        "contacts": [
            {
                "manager": rng.choice(MANAGERS),
                "manager_email": rng.choice(
                    ["a@example.com", "B@example.com", "", None]
                ),
            }
            for _ in range(9)
        ],
        "review_sprints": [
            {"sprint_name": name}
            for name in ("P1", "P1", "p2", "P3", "", "R&D <1>, 'é'", None)
        ],
        "model_replies": _with_duplicates(
            rng, [_random_reply(rng) for _ in range(150)]
        ),
        "send_log": _with_duplicates(
            rng, [_random_attempt(rng, attempt_id) for attempt_id in range(90)]
        ),
        "routing_rules": [
            make_routing_rule(
                5, r"P[12]$|future", ["lead@example.com", None, "lead@example.com"]
            ),
            make_routing_rule(7, "R&D", ["research@example.com"]),
            make_routing_rule(8, "P3", None),
            make_routing_rule(9, "^P1", ["never@example.com"]),
            make_routing_rule(20, "R", ["run@example.com"]),
            make_routing_rule(3, "x|now", []),
        ],
        "prompt_templates": [
            {"template_name": "report", "body": REPORT_TEMPLATE},
            {
                "template_name": "dataset",
                "body": "{records} $1 100% {assignees} {sprint_name}",
            },
        ],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_null(rng, value):
    return None if rng.random() < 0.1 else value


def _random_string_list(rng, values):
    return _maybe_null(rng, rng.choices([*values, "", None], k=rng.randrange(4)))


def _random_reporting_line(rng):
    return {
        level: rng.choice(["X", "Y", None])
        for level in ("associate_director", "director", "senior_director")
    }


def _random_snapshots(rng):
    rows = []
    for issue_key in ISSUES:
        for sprint in rng.sample(list(SPRINT_STARTS), rng.randint(1, 5)):
            state = _random_issue_state(rng, issue_key, sprint)
            for _ in range(rng.randint(1, 5)):
                if rng.random() < 0.6:
                    state = _random_issue_state(rng, issue_key, sprint)
                extracted_at = SPRINT_STARTS[sprint] + timedelta(
                    hours=rng.choice([-30, 0, 15, 143, 144, 144, 200, 400])
                )
                loaded_at = extracted_at + timedelta(
                    hours=rng.choice([0, 1, 24, 25, 500])
                )
                rows.append(
                    {
                        **state,
                        "execution_timestamp": extracted_at,
                        "loaded_at": loaded_at,
                    }
                )
    rng.shuffle(rows)
    return [
        {**row, "snapshot_id": snapshot_id} for snapshot_id, row in enumerate(rows, -5)
    ]


def _random_issue_state(rng, issue_key, sprint):
    start = SPRINT_STARTS[sprint]
    use_alternate_id = rng.random() < 0.05
    phrases = [
        "Blocked by",
        "DEPENDS ON",
        "unblocked by",
        "waiting on",
        "waiting  on",
        "see",
    ]
    mentions = (
        f"{rng.choice(phrases)} {rng.choice([*ISSUES, 'Z-1', 'a-1'])}"
        for _ in range(rng.randrange(5))
    )
    return {
        "project": _maybe_null(rng, issue_key[0]),
        "issue_key": issue_key,
        "sprint_name": sprint,
        "sprint_start_date": _maybe_null(
            rng, start + timedelta(hours=rng.choice([0, 0, 0, 20]))
        ),
        "sprint_end_date": _maybe_null(
            rng, start + timedelta(days=rng.choice([14, 14, 14, 10, 0, -2]))
        ),
        "created": _maybe_null(
            rng, start + timedelta(hours=rng.choice([-2000, -150, 0, 143.99, 144, 300]))
        ),
        "backlog": rng.choice(["N"] * 9 + ["Y", "n", "", None]),
        "status": rng.choice(STATUSES),
        "priority": rng.choice(PRIORITIES),
        "issue_type": rng.choice(TYPES),
        "story_points": rng.choice(POINTS),
        "member_id": (
            f"V{rng.randrange(30)}" if use_alternate_id else rng.choice(MEMBERS)
        ),
        "assignee": rng.choice(NAMES),
        "email": (
            f" V{rng.randrange(40)}@example.com"
            if use_alternate_id
            else rng.choice(["a@example.com", "", None])
        ),
        "manager": rng.choice(MANAGERS),
        "total_capacity_story_points": rng.choice([0.0, 8.0, 13.5, None]),
        "spill_over_count": rng.choice([0, 0, 1, 3, -1, None]),
        "summary": _maybe_null(rng, " ".join(rng.choices(WORDS, k=rng.randrange(5)))),
        "description": _maybe_null(
            rng, "\n".join(rng.choices(WORDS, k=rng.randrange(8)))
        ),
        "most_recent_comment": _maybe_null(rng, ".\n".join(mentions)),
        "labels": _random_string_list(rng, ["ux", "UX", "tech debt", "é"]),
        "component_s": _random_string_list(rng, ["Billing", "Search", "search"]),
        "fix_version_s": _random_string_list(rng, ["1.0", "1.10", "2"]),
        "affects_version_s": _random_string_list(rng, ["0.9", "1.0"]),
        "spill_over_sprints": _random_string_list(rng, ["P1", "P2"]),
        "subtasks": _random_string_list(rng, [rng.choice(ISSUES), "Z-1"]),
        "epic_link": rng.choice(
            [rng.choice(ISSUES)] * 12 + [issue_key, "Z-1", "", None, None, None, None]
        ),
        **_random_reporting_line(rng),
    }


def _random_plan_row(rng):
    sprint = rng.choice(
        [name for name in SPRINT_STARTS if name != "unplanned"] + ["future "]
    )
    capacity = rng.choice([0.0, 0.5, 1.0, 1.0, 2.0, 4.0, 5.5, 10.0, -2.0, None])
    return make_plan_row(
        rng.choice([*MEMBERS, "U8", "U9"]),
        sprint,
        rng.choice(MANAGERS),
        capacity,
        **_random_reporting_line(rng),
    )


def _random_report_key(rng):
    sprint = rng.choice(list(SPRINT_STARTS)[1:-1])
    manager = rng.choice(MANAGERS[:-1])
    keys = {
        "sprint": sprint,
        "scorecard": sprint,
        "manager": manager,
        "manager_sprint": f"{manager}|{sprint}",
    }
    return rng.choice(list(keys.items()))


def _random_reply(rng):
    kind, key = _random_report_key(rng)
    answers = [
        "x <html_output>\n <p>a</p>\u00a0</html_output><html_output>b</html_output>",
        "</html_output><html_output>open",
        "<HTML_OUTPUT>a</HTML_OUTPUT>",
        "<html_output></html_output>",
        "<html_output><script>x()</script></html_output>",
        ' plain "text" ',
        None,
        7,
        {"a": 1},
    ]
    malformed_bodies = [
        "{}",
        "[]",
        "OK",
        "",
        None,
        '{"response":null}',
        '{"response":"{}"}',
        '{"response":{}} x',
        "{'a':1}",
    ]
    body = rng.choice([*map(answer_body, answers * 2), *malformed_bodies])
    received_at = NOW + timedelta(minutes=rng.choice([0, 9.99, 10, 10, 45, -3000]))
    return make_reply(
        _maybe_null(rng, key),
        body,
        rng.choice([200] * 6 + [201, 202, 429, 500, None]),
        kind,
        received_at,
    )


def _random_attempt(rng, attempt_id):
    kind, key = _random_report_key(rng)
    return {
        "attempt_id": attempt_id,
        "run_date": rng.choice([date(2025, 5, 8), date(2025, 5, 8), date(2025, 5, 1)]),
        "report_kind": kind,
        "report_key": key,
        "outcome": rng.choice(["sent", "SENT", "failed", None]),
        "attempted_at": NOW + timedelta(minutes=rng.randrange(5)),
    }


def _random_feed_line(rng):
    valid_timestamps = [
        "2025-05-08T02:00:00Z",
        "2025-03-09T02:30:00.123456Z",
        "2025-05-07T23:00:00.5-05:30",
    ]
    invalid_timestamps = [
        "2025-02-30T02:00:00Z",
        "2025-05-08T02:00:00",
        "2025-05-08",
        "2025-05-08T25:00:00Z",
        5,
        None,
    ]
    fields = {
        "key": rng.choice([*ISSUES[:9], "", None]),
        "execution_timestamp": rng.choice(valid_timestamps * 6 + invalid_timestamps),
        "staff_no": rng.choice(MEMBERS),
        "sprint_name": rng.choice(list(SPRINT_STARTS)),
        "status": rng.choice(STATUSES),
        "story_points": rng.choice([*POINTS, 3, 0.5, 1e21, True, [1]]),
        "summary": rng.choice(['line\n"two"', "😀", None]),
        "labels": rng.choice(
            [_random_string_list(rng, ["ux", "é"])] * 9 + ["ux, docs", '["ux"]', {}]
        ),
        "subtasks": rng.choice([[], None] * 9 + [0]),
        "created": rng.choice(valid_timestamps + invalid_timestamps),
        "spill_over_count": rng.choice([1, "many", None]),
        "watchers": {"key": "B-1"},
    }
    line = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.95}
    )
    edge_cases = [
        f" {line} ",
        line[:-1],
        line + "x",
        line + "," + line,
        f"[{line}]",
        "null",
        "",
        None,
    ]
    return rng.choice([line] * 25 + edge_cases)


def _random_sheet_line(rng):
    cells = [
        rng.choice(
            ["U1", " u2 ", '"U3"', "N1", "N2", " ", "", '""', "Staff No", '"Staff No"']
        ),
        rng.choice(["P1", "P2", "\"R&D <1>, 'é'\"", "future", ""]),
        rng.choice(
            [
                "M One",
                'a"b',
                '"say ""hi"", twice"',
                ' "x',
                '""""',
                "",
                "M Two",
                "M Three",
                '"open',
                '"a"b',
            ]
        ),
        rng.choice(
            [
                "5",
                " 7.5 ",
                '"3"',
                "0",
                "",
                '""',
                "12",
                "4.25",
                "n/a",
                '"7,5"',
                "-3",
                "5.",
                ".5",
                " ",
            ]
        ),
        *rng.choices(
            ["X", "", '"Y, Z"', '"two\nlines"'], k=rng.choice([3] * 10 + [2, 4])
        ),
    ]
    return rng.choice([",".join(cells)] * 25 + [" , ,", "", None])
