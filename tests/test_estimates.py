"""Test that sketch-based estimates match exact results within their error bounds."""

import math
from datetime import date

import pytest

from sprintgauge.crosscheck import build_crosscheck_sql
from sprintgauge.plans import estimates
from tests.builders import make_snapshot
from tests.compare import collect_sorted_rows, run_sql

EXACT_ACTIVITY_SQL = """
    count(*), count(DISTINCT issue_key), count(DISTINCT assignee) FROM issue_snapshots WHERE backlog = 'N'
"""


@pytest.fixture(params=["messy", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close_activity(approx_rows, exact_rows):
    assert [row[:-2] for row in approx_rows] == [row[:-2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[-2:] == pytest.approx(exact_row[-2:], rel=0.05, abs=0.5)


def test_weekly_and_overall_activity_are_within_tolerance(spark, source):
    week_expr = "date_trunc('week', execution_timestamp)::DATE AS week"
    _, exact_rows = run_sql(
        f"SELECT director, {week_expr}, {EXACT_ACTIVITY_SQL} GROUP BY director, ROLLUP (week)",
        source,
    )
    assert_close_activity(
        collect_sorted_rows(estimates.approx_org_activity(spark, source)), exact_rows
    )


def test_stored_weekly_sketches_merge_over_date_range(spark, sample, output):
    estimates.approx_org_activity(spark, sample, output=output)
    weekly_df = estimates.weekly_activity_table(spark, output).read()
    date_filter = "execution_timestamp::DATE BETWEEN '2025-02-03' AND '2025-03-09'"
    _, exact_rows = run_sql(
        f"SELECT director, {EXACT_ACTIVITY_SQL} AND {date_filter} GROUP BY ALL", sample
    )
    assert_close_activity(
        collect_sorted_rows(
            estimates.estimate_activity_between(
                weekly_df, date(2025, 2, 3), date(2025, 3, 3)
            )
        ),
        exact_rows,
    )


def test_lead_time_percentiles_are_within_one_percent_by_rank(spark, source):
    _, exact_rows = run_sql(
        """
        SELECT issue_type, priority, list(hours ORDER BY hours)
        FROM (
            SELECT DISTINCT ON (issue_key) *, epoch(execution_timestamp - created) / 3600 AS hours
            FROM issue_snapshots
            WHERE status IN ('Done', 'APPROVE DEFINITION OF DONE')
            ORDER BY execution_timestamp, snapshot_id
        )
        WHERE hours >= 0
        GROUP BY ALL
        """,
        source,
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_lead_time_percentiles(spark, source)
    )
    assert [row[:3] for row in approx_rows] == [
        (*group_key, len(hours)) for *group_key, hours in exact_rows
    ]
    for row, (*_, hours) in zip(approx_rows, exact_rows, strict=True):
        for quantile, value in zip((0.5, 0.85, 0.95), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.01) * len(hours)), 1)
            max_rank = math.ceil((quantile + 0.01) * len(hours))
            assert hours[min_rank - 1] - 1e-6 <= value <= hours[max_rank - 1] + 1e-6


def test_frequent_labels_include_all_heavy_hitters_and_exclude_rare_labels(
    spark, source
):
    _, exact_rows = run_sql(
        f"""
        SELECT date_trunc('month', created)::DATE AS month, label, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT created, unnest(list_distinct(labels)) AS label FROM ({build_crosscheck_sql("current_issues")}))
        WHERE label <> '' AND created IS NOT NULL
        GROUP BY month, label
        """,
        source,
    )
    approx_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_frequent_labels(spark, source))
    }
    for month, label, label_count, month_total in exact_rows:
        if (month, label) in approx_counts:
            assert label_count >= 0.01 * month_total
            assert approx_counts.pop((month, label)) == (
                pytest.approx(label_count, abs=0.01 * month_total),
                month_total,
            )
        else:
            assert label_count < 0.02 * month_total
    assert not approx_counts


def test_heavy_hitter_is_retained_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    snapshots = [
        make_snapshot(
            f"A-{n}", labels=["common", *(f"rare-{n}-{k}" for k in range(49))]
        )
        for n in range(400)
    ]
    result_df = estimates.approx_frequent_labels(
        spark, tables(issue_snapshots=snapshots)
    )
    assert collect_sorted_rows(result_df, "label", "uses", "month_uses") == [
        ("common", pytest.approx(400, abs=20), 20_000)
    ]
