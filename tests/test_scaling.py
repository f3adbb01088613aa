"""Tests that jobs stay parallel on large and skewed data."""

import random
import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from sprintgauge import Settings
from sprintgauge.catalog import JOBS
from sprintgauge.maintenance import issue_tables
from sprintgauge.maintenance.audits import check_snapshots
from sprintgauge.operators.joins import KeyList, join_on
from sprintgauge.operators.ordering import SLICE, OrderedWindow, detect_hot_keys
from sprintgauge.operators.snapshots import (
    active_sprints,
    named_sprints,
    filter_by_sprints,
)
from sprintgauge.plans.metrics import sprint_metrics
from sprintgauge.sources.readers import read_snapshots
from sprintgauge.sources.workspace import stage
from tests.builders import make_plan_row, make_snapshot
from tests.compare import assert_matches_sql, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TEAM_KEYS = ["manager_name", "sprint_name"]


@pytest.fixture
def plan_of(capsys):
    """Return a function that runs a query and returns its executed plan."""

    def explain(df, mode="simple"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skew_join_optimization_applies_between_aggregations(spark, configure, plan_of):
    size_conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {f"spark.sql.adaptive.{name}": "4k" for name in size_conf_keys}
        | NO_BROADCAST_CONF
    )
    configure({"spark.sql.shuffle.partitions": "64"})
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).cast("string")
    facts_df = spark.range(0, 90_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    joined_df = join_on(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(
        joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
    )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("4KB", True), ("3000", False), ("-1", False)]
)
def test_key_list_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure, plan_of, limit, broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": limit,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    names_df = spark.range(100_000).select(
        (col("id") % 100).cast("string").alias("name")
    )
    filtered_df = (
        KeyList(names_df.filter("name >= '5'"), "name").keep(names_df).distinct()
    )
    assert ("BroadcastHashJoin" in plan_of(filtered_df)) == broadcast
    assert filtered_df.count() == 55


def test_sprint_filter_without_broadcast_is_exact_and_prefilters_by_end_date(
    spark, configure, plan_of, tables
):
    configure(NO_BROADCAST_CONF)
    mistyped_date = datetime(2024, 5, 15)
    rows = [
        make_snapshot("A-1"),
        make_snapshot("A-2", sprint_end_date=mistyped_date),
        make_snapshot("A-3", sprint_end_date=None),
    ]
    old_row = make_snapshot(
        "B-1", sprint_name="old", sprint_end_date=datetime(2025, 2, 1)
    )
    undated_row = make_snapshot("B-2", sprint_name="undated", sprint_end_date=None)
    snapshots_df = read_snapshots(
        spark, tables(issue_snapshots=[*rows, old_row, undated_row])
    )
    filtered_df = filter_by_sprints(
        snapshots_df, active_sprints(snapshots_df, Settings().as_of)
    )
    assert collect_sorted_rows(filtered_df, "issue_key") == [
        ("A-1",),
        ("A-2",),
        ("A-3",),
    ]
    assert re.search(r"Filter .*sprint_end_date.*2025-05-15", plan_of(filtered_df))


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_strict_points_ignores_unselected_sprints(spark, configure, tables, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    source = tables(
        issue_snapshots=[
            make_snapshot(),
            make_snapshot("B-1", sprint_name="other", story_points="TBD"),
        ],
        capacity_plan=[make_plan_row(), make_plan_row(sprint="other")],
        review_sprints=[{"sprint_name": "S"}],
    )
    assert collect_sorted_rows(
        JOBS["team_scorecard"](spark, source, Settings(strict_points=True)),
        "assigned_points",
    ) == [(3,)]


def test_sprint_filter_prunes_unselected_partitions(spark, tables, tmp_path):
    rows = [
        make_snapshot(),
        make_snapshot("B-1", sprint_name="old", sprint_end_date=datetime(2025, 2, 1)),
    ]
    folder = tmp_path / "issue_snapshots.parquet"
    read_snapshots(spark, tables(issue_snapshots=rows)).write.partitionBy(
        "sprint_name"
    ).parquet(str(folder))
    snapshots_df = read_snapshots(spark, tmp_path)
    sprint_selections = [
        named_sprints(spark, ["S"]),
        active_sprints(snapshots_df, Settings().as_of),
    ]
    # Corrupt the other sprint's file so the read fails unless its partition is pruned.
    [pruned_file] = folder.glob("sprint_name=old/*.parquet")
    pruned_file.write_bytes(bytes(pruned_file.stat().st_size))
    for sprints in sprint_selections:
        assert collect_sorted_rows(
            filter_by_sprints(snapshots_df, sprints), "issue_key"
        ) == [("A-1",)]


def test_sprint_metrics_pushes_down_projections_filters_and_window_limit(
    spark, sample, plan_of
):
    plan = plan_of(sprint_metrics(spark, sample), "formatted")
    assert "EqualTo(backlog,N)" in plan
    assert "description" not in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


def test_counting_roster_avoids_collect_list(spark, messy, plan_of):
    assert "collect_list" not in plan_of(JOBS["most_recent_sprint"](spark, messy))


def test_multi_month_merge_uses_one_snapshot_shuffle_and_one_state_lookup(
    spark, configure, tables, plan_of
):
    configure({"spark.sql.adaptive.enabled": "false"})
    source = tables(
        issue_snapshots=[
            make_snapshot(loaded_at=datetime(2025, month, 2)) for month in (5, 6, 7)
        ]
    )
    with (
        patch.object(issue_tables, "stage", wraps=stage) as stage_spy,
        patch.object(issue_tables, "KeyList", wraps=KeyList) as key_list_spy,
    ):
        assert collect_sorted_rows(
            issue_tables.current_issues_merge(spark, source), "snapshots"
        ) == [(3,)]
    summaries_df = stage_spy.call_args_list[0].args[0]
    assert (plan_of(summaries_df).count("Exchange"), key_list_spy.call_count) == (1, 1)


def test_merge_partitions_skewed_issue_by_snapshot_id(spark, tables, plan_of):
    hot_key_rows = [
        make_snapshot(loaded_at=datetime(2025, month, 2))
        for month in (5, 6)
        for _ in range(15_000)
    ]
    source = tables(
        issue_snapshots=[
            *hot_key_rows,
            *hot_key_rows[:50],
            make_snapshot("A-2"),
            make_snapshot(sprint_name=None),
        ]
    )
    with patch.object(issue_tables, "stage", wraps=stage) as stage_spy:
        assert_matches_sql(
            issue_tables.current_issues_merge(spark, source),
            "current_issues_merge",
            source,
        )
    assert re.search(
        r"Exchange hashpartitioning\(.*snapshot_id",
        plan_of(stage_spy.call_args_list[0].args[0]),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_unsliced_window(spark, configure, keys):
    configure(NO_COALESCE_CONF)
    rng = random.Random(4)
    data = [
        (
            rng.choice(["hot"] * 6 + [None, str(step)]),
            step,
            rng.choice([1, 5, -2, None]),
        )
        for step in range(60)
    ]
    input_df = spark.createDataFrame(data, "key string, step int, value int")
    window = OrderedWindow(keys, [desc("step")])
    value = col("value")

    def add_window_columns(df):
        df = window.shift(
            df, before=(value, -1), far_before=(value, -3), after=(value, 1)
        )
        df = window.running_sum(window.number(df, "place"), total=zeroifnull(value))
        return window.running_max(df, peak=value * col("step")).drop(SLICE)

    sliced_df = window.split(input_df)
    assert sliced_df.filter("key = 'hot'").select(SLICE).distinct().count() > 3
    assert collect_sorted_rows(add_window_columns(sliced_df)) == collect_sorted_rows(
        add_window_columns(input_df)
    )


def test_detects_hot_key_among_many_small_groups(spark):
    df = spark.range(900_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    hot_key_df = df.filter(detect_hot_keys(df, ["key"], 1_000))
    assert hot_key_df.filter("key IS NULL").count() == 300_000
    assert hot_key_df.count() < 300_100
    assert detect_hot_keys(df.dropna(), ["key"], 60) is None


def test_audit_partition_size_stays_bounded_for_large_input(spark, configure, tables):
    configure({"spark.sql.shuffle.partitions": "2"})
    snapshot_id = col("id") % 700_000
    columns = {
        "snapshot_id": snapshot_id,
        "issue_key": (snapshot_id % 650_000).cast("string"),
    }
    template_df = read_snapshots(spark, tables(issue_snapshots=[make_snapshot()]))
    audit_df = check_snapshots(
        spark.range(800_000).crossJoin(F.broadcast(template_df)).withColumns(columns)
    )
    partition_stats_df = audit_df.groupBy(spark_partition_id()).agg(
        F.sum("copies"), count_if("repeated"), count_if("tied")
    )
    _, partition_sizes, duplicate_counts, tie_counts = zip(
        *partition_stats_df.collect(), strict=True
    )
    assert (sum(partition_sizes), sum(duplicate_counts), sum(tie_counts)) == (
        800_000,
        100_000,
        100_000,
    )
    assert max(partition_sizes) < 300_000


def test_slice_size_stays_bounded_for_large_group(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    input_df = spark.range(801_000).withColumn(
        "key", when(col("id") >= 800_000, col("id"))
    )

    def add_slice_id(df):
        return df.withColumn("part", col(SLICE) if SLICE in df.columns else lit(-1))

    slice_sizes = dict(
        OrderedWindow(["key"], ["id"])
        .apply(input_df, add_slice_id, 1_000)
        .groupBy("part")
        .count()
        .collect()
    )
    assert sum(slice_sizes.values()) == 801_000
    assert max(slice_sizes.values()) < 300_000


@pytest.mark.parametrize(
    ("name", "keys", "entries", "count"),
    [
        ("assignee_rollup", ["assignee"], "issue_keys", "total_issues"),
        ("blocked_issues", ["sprint_name"], "issue_keys", "blocked_count"),
        ("sprint_labels", ["sprint_name"], "labels", "labelled_issues"),
        (
            "team_scorecard",
            TEAM_KEYS,
            "team_members_performance",
            "overallocated_individuals_count",
        ),
        (
            "manager_sprint_analysis",
            TEAM_KEYS,
            "overallocated_individuals.individuals",
            "overallocated_individuals.count",
        ),
    ],
)
def test_pagination_respects_page_size_and_matches_unpaginated_result(
    spark, messy, name, keys, entries, count
):
    paginated_df = JOBS[name](spark, messy, Settings(page_size=2))
    merged_pages = {}
    for *group_key, _, page_items, reported_count in collect_sorted_rows(
        paginated_df, *keys, "page", entries, count
    ):
        assert len(page_items) <= 2
        items, counts = merged_pages.get(tuple(group_key), ([], []))
        merged_pages[tuple(group_key)] = (items + page_items, [*counts, reported_count])
    assert max(len(items) for items, _ in merged_pages.values()) > 2
    unpaginated_rows = collect_sorted_rows(
        JOBS[name](spark, messy), *keys, entries, count
    )
    assert [(*group_key, items) for group_key, (items, _) in merged_pages.items()] == [
        row[:-1] for row in unpaginated_rows
    ]
    for (_, counts), (*_, total_count) in zip(
        merged_pages.values(), unpaginated_rows, strict=True
    ):
        # Team-level totals are repeated on every page; other counts are per page.
        assert (
            set(counts) == {total_count}
            if keys == TEAM_KEYS
            else sum(counts) == total_count
        )


@pytest.mark.parametrize(
    "name",
    [
        "chronic_overallocation",
        "completion_leaderboard",
        "issue_state_history",
        "snapshot_freshness",
        "snapshot_quality_audit",
        "sprint_burndown",
        "team_scorecard",
        "time_in_status",
        "unplanned_work",
        "velocity_trend",
        "workload_rebalancing",
    ],
)
def test_results_match_sql_with_split_groups_and_no_broadcast(
    spark, configure, messy, name
):
    configure(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    assert assert_matches_sql(
        JOBS[name](spark, messy, Settings(max_group_rows=1)), name, messy
    )
