"""Reports on the latest issue state: a full export and views by manager, assignee and release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    sort_array,
)

from sprintgauge.functions.cleaning import distinct_entries
from sprintgauge.functions.lists import coalesce_array
from sprintgauge.functions.measures import sum_points_where, total
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import group_by_page
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    SNAPSHOT_ORDER,
    current_issues,
    exclude_backlog,
    latest_snapshot,
    filter_by_values,
    with_progress,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.schemas import ARRAY_FIELDS, TRACKER_FIELDS
from sprintgauge.sources.workspace import materialize


def latest_issue_detail(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    manager: str | None = None,
) -> DataFrame:
    """Return all tracker fields of the latest non-backlog snapshot per issue and sprint, with arrays joined into strings.

    The `manager` filter is applied before selecting the latest snapshot.
    """
    snapshots = filter_by_values(
        exclude_backlog(read_snapshots(spark, source), settings), manager=manager
    )
    flattened = {name: array_join(name, ", ") for name in ARRAY_FIELDS}
    return (
        latest_snapshot(snapshots).select(*TRACKER_FIELDS.names).withColumns(flattened)
    )


def manager_issue_detail(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    manager: str | None = None,
) -> DataFrame:
    """Return the latest snapshot per manager, issue and sprint, flagging whether that manager still owns the issue."""
    snapshots = exclude_backlog(read_snapshots(spark, source), settings)
    columns = ["manager", *ISSUE_SPRINT_KEY, *SNAPSHOT_ORDER, "assignee", "status"]
    latest_by_manager = materialize(
        latest_snapshot(snapshots, ["manager", *ISSUE_SPRINT_KEY]).select(*columns)
    )
    owners = latest_snapshot(latest_by_manager).select(
        *ISSUE_SPRINT_KEY, col("manager").alias("current_manager")
    )
    manager_issues = filter_by_values(
        latest_by_manager.filter(col("manager").isNotNull()), manager=manager
    ).drop("execution_timestamp")
    still_owned = col("manager").eqNullSafe(col("current_manager"))
    return join_on(
        manager_issues, owners, ISSUE_SPRINT_KEY, nulls_match=True
    ).withColumn("still_owned", still_owned)


def assignee_rollup(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    manager: str | None = None,
) -> DataFrame:
    """Aggregate issue keys, points, capacity and spillover per assignee across all sprints.

    The `manager` filter is applied before selecting the latest snapshot.
    """
    return roll_up_assignees(
        filter_by_values(read_snapshots(spark, source), manager=manager),
        ["assignee"],
        settings,
    )


def roll_up_assignees(
    snapshots: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute `assignee_rollup` for the given snapshots, grouped by `keys`, which must include the assignee."""
    issues = (
        with_progress(latest_snapshot(exclude_backlog(snapshots, settings)), settings)
        .filter(col("assignee").isNotNull())
        .select(
            *ISSUE_SPRINT_KEY,
            "assignee",
            "points",
            "total_capacity_story_points",
            "spill_over_count"
        )
    )
    return group_by_page(issues, keys, ISSUE_SPRINT_KEY, settings.page_size).agg(
        sort_array(collect_list("issue_key")).alias("issue_keys"),
        total("points").alias("total_story_points"),
        F.max("total_capacity_story_points").alias("total_capacity_story_points"),
        total("spill_over_count").alias("spill_over_count"),
        count("*").alias("total_issues"),
    )


def release_readiness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize progress on the issues planned for each project version and count the open bugs affecting it."""
    vocabulary = settings.vocabulary
    is_done = col("done")
    version = col("version")
    versions = distinct_entries(
        concat(coalesce_array("fix_version_s"), coalesce_array("affects_version_s"))
    )
    is_planned = array_contains("fix_version_s", version)
    is_affected = array_contains("affects_version_s", version)
    return (
        current_issues(read_snapshots(spark, source), settings)
        .withColumn("version", explode(versions))
        .groupBy("project", "version")
        .agg(
            count_if(is_planned).alias("planned_issues"),
            count_if(is_planned & is_done).alias("done_issues"),
            count_if(is_planned & (col("status") == vocabulary.hold)).alias(
                "held_issues"
            ),
            sum_points_where(is_planned & ~is_done).alias("open_points"),
            count_if(
                is_affected & ~is_done & (col("issue_type") == vocabulary.bug)
            ).alias("open_bugs"),
        )
    )
