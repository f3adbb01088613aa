"""Tests for report routing, prompts, HTML pages and model calls. All model replies are synthetic test data."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PythonException

from sprintgauge import Generation, Settings, TableSource
from sprintgauge.crosscheck import build_crosscheck_sql
from sprintgauge.reports import routing, setup_tables
from sprintgauge.reports.commentary import (
    LanguageModel,
    call_model,
    model_commentary,
    refresh_commentary,
    reply_table,
)
from sprintgauge.reports.pages import report_pages
from sprintgauge.reports.prompts import insight_requests
from sprintgauge.reports.replies import FALLBACK_INSIGHTS, get_latest_insights
from sprintgauge.reports.scorecard_insights import scorecard_insight_run
from sprintgauge.sources.tables import StoredTable
from tests.builders import (
    answer_body,
    make_plan_row,
    make_reply,
    make_routing_rule,
    make_snapshot,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

# Synthetic XSS payloads for an assignee name and model commentary.
XSS_NAME = "<img src=x onerror='go()'>"
XSS_COMMENTARY = '<p onclick="go()">Hi</p><script>go()</script>'


def str_or_empty(value):
    if isinstance(value, float):
        return str(Decimal(repr(value + 0.0)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return "" if value is None else str(value)


def make_recording_model(log_file, failing=()):
    """Return a fake model that echoes each request. Requests are logged to a file because calls run in other processes."""

    def fake_call(request):
        with open(log_file, "a") as log:
            log.write(f"{request}\n")
        if request in failing:
            raise TimeoutError("no answer")
        return 200, json.dumps({"response": {"answer": request}})

    return LanguageModel(fake_call, concurrency=2)


def make_requests_df(spark, **requests_by_key):
    rows = [("sprint", key, request) for key, request in requests_by_key.items()]
    return spark.createDataFrame(
        rows, "report_kind string, report_key string, request string"
    )


def test_invalid_routing_pattern_raises_error_identifying_rule(spark, tables):
    source = tables(
        routing_rules=[make_routing_rule(1, "S", []), make_routing_rule(20, "a)(b", [])]
    )
    with pytest.raises(routing.RoutingRuleError, match="rule 20"):
        routing.routing_rule_audit(spark, source)


def test_long_rule_lists_are_applied_in_passes(spark, messy, monkeypatch):
    monkeypatch.setattr(routing, "RULES_PER_PASS", 2)
    assert_matches_sql(
        routing.routing_rule_audit(spark, messy), "routing_rule_audit", messy
    )


def test_routing_rules_and_default_prompts_can_be_built_in_code(spark, tables):
    input_dir = tables(
        issue_snapshots=[make_snapshot()], capacity_plan=[make_plan_row()]
    )
    source = {
        "issue_snapshots": TableSource(f"{input_dir}/issue_snapshots.parquet"),
        "capacity_plan": TableSource(f"{input_dir}/capacity_plan.parquet"),
        "routing_rules": setup_tables.routing_rules(
            spark, {"S$": ["lead@example.com"], ".": ["all@example.com"]}
        ),
        "prompt_templates": setup_tables.prompt_templates(spark),
    }
    assert collect_sorted_rows(routing.routing_rule_audit(spark, source)) == [
        (1, 1, 1, "live"),
        (2, 1, 0, "shadowed"),
    ]
    request = json.loads(
        insight_requests(spark, source, Settings(generation=Generation(top_k=1)))
        .first()
        .request
    )
    assert "3.00 taken on, 10.00 available" in request["input"]
    assert "{" not in request["input"]
    assert request["llm_parameter"]["top_k"] == 1


def test_prompt_is_null_without_template(spark, tables):
    source = tables(issue_snapshots=[make_snapshot()], capacity_plan=[make_plan_row()])
    assert collect_sorted_rows(insight_requests(spark, source), "prompt") == [(None,)]


@pytest.fixture(scope="module")
def team(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("team"),
        issue_snapshots=[
            make_snapshot("A-1", member_id="U1", assignee=XSS_NAME, story_points="40"),
            make_snapshot(
                "A-2",
                member_id="U2",
                assignee="bo@example.com",
                story_points="1",
                status="Done",
            ),
            make_snapshot(
                "A-3", member_id="U3", assignee="Al", story_points=None, email=None
            ),
        ],
        capacity_plan=[
            make_plan_row("U1"),
            make_plan_row("U2"),
            make_plan_row("U3", capacity=None),
        ],
        model_replies=[
            make_reply(
                "S",
                answer_body(
                    '<html_output><p style="color: #333">Q&A "helped"</p></html_output>'
                ),
            ),
            make_reply("M1", answer_body(XSS_COMMENTARY), kind="manager"),
        ],
        prompt_templates=[
            {"template_name": "report", "body": "{sprint_name}\n{assigned_points}"},
            {"template_name": "dataset", "body": "{records}\n{assignees}"},
        ],
    )


@pytest.fixture(scope="module")
def pages(spark, team):
    return dict(collect_sorted_rows(report_pages(spark, team), "report_kind", "html"))


def test_sprint_page_renders_metrics(pages):
    page = pages["sprint"]
    for expected_text in (
        "<h1>S</h1>",
        "May 01, 2025 - May 15, 2025",
        ">20.00<",
        ">41.00<",
        ">2.44<",
        "205.00%",
        "Medium: 3",
    ):
        assert expected_text in page
    assert "overallocated by 21.00 points" in page
    assert max(map(float, re.findall(r'style="width: ([\d.]+)%', page))) == 100


def test_member_cards_render_two_per_row_in_report_sort_order(pages):
    def extract_names_by_row(page):
        rows = re.findall(r'<tr>(<td class="card.*?)</tr>', page, re.DOTALL)
        return [[name[:7] for name in re.findall("<b>(.*?)</b>", row)] for row in rows]

    assert extract_names_by_row(pages["sprint"]) == [["&lt;img", "Al"], ["bo@exam"]]
    assert extract_names_by_row(pages["manager_sprint"]) == [["bo", "&lt;img"], ["Al"]]


def test_manager_page_heading_omits_sprint(pages):
    assert "<h1>M1</h1>" in pages["manager"]
    assert "May 01" not in pages["manager"]


def test_pages_contain_no_unescaped_input_nulls_or_placeholders(pages):
    for page in pages.values():
        assert not re.search(r"<img|<script|null|None|\{\w+\}", page)


def test_commentary_html_is_sanitized(pages):
    assert '<p style="color: #333">Q&A "helped"</p>' in pages["sprint"]
    assert "&lt;p onclick=" in pages["manager"]
    assert FALLBACK_INSIGHTS in pages["manager_sprint"]


def test_trusted_commentary_html_is_not_sanitized(spark, team):
    page = (
        report_pages(spark, team, trust_model_html=True)
        .filter("report_kind = 'manager'")
        .first()
        .html
    )
    assert XSS_COMMENTARY in page


def test_rerun_sends_only_failed_or_changed_requests(spark, output, tmp_path):
    first_log = tmp_path / "first"
    second_log = tmp_path / "second"
    table = reply_table(spark, output)
    replies_df = call_model(
        make_requests_df(spark, A="a", B="b", C="c"),
        make_recording_model(first_log, failing=["b"]),
        table,
    )
    assert collect_sorted_rows(
        get_latest_insights(replies_df), "report_key", "insights"
    ) == [
        ("A", "a"),
        ("B", FALLBACK_INSIGHTS),
        ("C", "c"),
    ]

    replies_df = call_model(
        make_requests_df(spark, A="a", B="b", C="new"),
        make_recording_model(second_log),
        table,
    )
    assert collect_sorted_rows(
        get_latest_insights(replies_df), "report_key", "insights"
    ) == [("A", "a"), ("B", "b"), ("C", "new")]
    assert sorted(first_log.read_text().split()) == ["a", "b", "c"]
    assert sorted(second_log.read_text().split()) == ["b", "new"]


def test_malformed_response_is_recorded_as_failed_call(spark, output):
    model = LanguageModel(lambda request: (200, {"already": "parsed"}), concurrency=1)
    replies_df = call_model(
        make_requests_df(spark, A="a"), model, reply_table(spark, output)
    )
    assert collect_sorted_rows(replies_df, "status", "body") == [(None, "TypeError")]


def test_run_interrupted_mid_task_retries_only_in_flight_call(
    spark, team, output, tmp_path
):
    log_file = tmp_path / "calls"

    def fake_call(request):
        with open(log_file, "a") as log:
            log.write("x")
        if log_file.read_text() == "xxx":
            raise KeyboardInterrupt
        return 200, "{}"

    model = LanguageModel(fake_call, concurrency=1)
    with pytest.raises(PythonException, match="KeyboardInterrupt"):
        model_commentary(spark, team, output=output, model=model)
    assert (
        collect_sorted_rows(
            model_commentary(spark, team, output=output, model=model), "usable"
        )
        == [(True,)] * 3
    )
    assert log_file.read_text() == "xxxx"


def test_success_response_with_invalid_json_is_retried_on_rerun(spark, tmp_path):
    table = reply_table(spark, str(tmp_path / "100% odd name"))
    for body in ("{", answer_body("mended")):
        replies_df = call_model(
            make_requests_df(spark, A="a"),
            LanguageModel(lambda _, body=body: (200, body), 1),
            table,
        )
    assert collect_sorted_rows(get_latest_insights(replies_df), "insights") == [
        ("mended",)
    ]


def test_spark_job_count_is_independent_of_request_count(spark, tmp_path):
    sc = spark.sparkContext
    model = LanguageModel(lambda _: (200, "{}"), 2)
    job_counts = []
    for request_count in (10, 10_000):
        requests_df = make_requests_df(
            spark, **{f"S{n}": "text" for n in range(request_count)}
        )
        sc.setLocalProperty("spark.jobGroup.id", f"calls-{request_count}")
        replies_df = call_model(
            requests_df, model, reply_table(spark, f"{tmp_path}/{request_count}")
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert replies_df.count() == request_count
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"calls-{request_count}"))
        )
    assert job_counts[0] == job_counts[1]


def test_refresh_reuses_cached_reply_unless_model_or_settings_differ(
    spark, team, output
):
    def fake_call(request):
        model_name = json.loads(request)["usecase_context_id"]
        return 503 if model_name == "down" else 200, json.dumps(
            {"response": {"answer": model_name}}
        )

    def run_refresh(**generation_kwargs):
        settings = Settings(generation=Generation(**generation_kwargs))
        result_df = refresh_commentary(
            spark, team, settings, output, LanguageModel(fake_call, 1)
        )
        return collect_sorted_rows(result_df, "run", "action", "answered_in", "answer")

    assert run_refresh(model_name="one") == [(1, "called", 1, "one")]
    assert run_refresh(model_name="down") == [(2, "called", 2, None)]
    assert run_refresh(model_name="one") == [(3, "reused", 1, "one")]
    assert run_refresh(model_name="one", top_k=1) == [(4, "called", 4, "one")]


def test_dry_run_generates_commentary_for_all_reports_under_separate_model_name(
    spark, team, output
):
    rows = collect_sorted_rows(
        model_commentary(spark, team, output=output), "report_key", "prompt", "insights"
    )
    assert [row[:2] for row in rows] == [
        ("M1", "\n41.00"),
        ("M1|S", "S\n41.00"),
        ("S", "S\n41.00"),
    ]
    assert rows[2][2] == "<p>Dry run: the prompt has 2 lines and 7 characters.</p>"
    assert (
        collect_sorted_rows(reply_table(spark, output).read(), "model")
        == [("dry-run",)] * 3
    )


def test_scorecard_records_include_all_columns_and_populate_prompt(
    spark, messy, output
):
    columns, scorecards = run_sql(build_crosscheck_sql("team_scorecard"), messy)
    expected = {(row[0], row[3]): row[4:] for row in scorecards}
    scorecard_insight_run(spark, messy, output=output)
    for row in StoredTable(spark, f"{output}/scorecard_insights").read().collect():
        records = json.loads(row.records)
        assert row.prompt == f"{row.records} $1 100% None {{sprint_name}}"
        assert [record["manager_name"] for record in records] == row.managers
        for record in records:
            assert list(record) == columns
            *metrics, members = list(record.values())[4:]
            actual = (*metrics, [tuple(member.values()) for member in members])
            assert actual == expected.pop((row.sprint_name, record["manager_name"]))
    assert not expected


def test_scorecard_run_can_include_assignees_and_tolerates_model_failure(spark, team):
    unavailable_model = LanguageModel(lambda request: (503, "try later"))
    [row] = scorecard_insight_run(
        spark, team, sprint_names=["S"], with_assignees=True, model=unavailable_model
    ).collect()
    assignees = json.loads(row.prompt.split("\n")[1])
    assert [assignee["issue_keys"] for assignee in assignees] == [
        ["A-1"],
        ["A-3"],
        ["A-2"],
    ]
    assert row.answer is None


def test_long_scorecards_get_one_prompt_per_page(spark, team):
    result_df = scorecard_insight_run(
        spark, team, Settings(page_size=1), sprint_names=["S"]
    )
    pages = sorted(
        (json.loads(row.records) for row in result_df.collect()),
        key=lambda page: page[0]["member_page"],
    )
    names = [
        member["individual_name"]
        for [record] in pages
        for member in record["team_members_performance"]
    ]
    assert (len(pages), names) == (3, ["bo@example.com", XSS_NAME, "Al"])
