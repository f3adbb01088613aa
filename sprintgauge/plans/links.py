"""Graph analyses: issue dependencies, epic hierarchies and member identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    max_by,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from sprintgauge.functions.cleaning import normalize_address
from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.operators.dependants import sum_dependants
from sprintgauge.operators.graphs import (
    connected_components,
    roll_up_forest,
    smallest_reachable_values,
)
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.snapshots import (
    SNAPSHOT_ORDER,
    current_issues,
    latest_snapshot,
    filter_non_empty,
    with_person,
)
from sprintgauge.plans.sprint_profile import sprint_calendar
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import stage

# Matches a dependency phrase in a comment and captures the blocker's issue key.
DEPENDENCY_PATTERN = r"(?i:blocked by|depends on|waiting on) ([A-Z]+-[0-9]+)"


def issue_dependencies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract issue dependencies from the latest comments, flagging cross-project dependencies."""
    return _build_dependencies(
        _materialize_latest_issues(read_snapshots(spark, source), settings)
    ).drop("points")


def blocker_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the open work blocked by each open issue, directly or transitively.

    Each blocked issue counts once, even if reachable by multiple paths. Traversal depth is unlimited.
    """
    adjacency_list = stage(
        _get_open_dependencies(
            _materialize_latest_issues(read_snapshots(spark, source), settings)
        )
        .groupBy(col("issue_key").alias("node"), "points")
        .agg(sort_array(collect_list("blocker_key")).alias("targets"))
    )
    return sum_dependants(adjacency_list).withColumnRenamed("node", "blocker_key")


def dependency_schedule_risk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assess whether each blocked issue can finish in its sprint, given its latest-due transitive blocker (`gate_key`).

    An issue is due when its active sprint ends. Backlog issues and issues without an active sprint are
    unscheduled and treated as due after any date. Traversal depth is unlimited.
    """
    issues = _materialize_latest_issues(read_snapshots(spark, source), settings)
    issue_due_at = col("due_at")
    sprint_end_dates = (
        sprint_calendar(spark, source, settings)
        .filter("active")
        .select("sprint_name", "sprint_end_date")
    )
    due_at_expr = when(
        col("backlog") == settings.vocabulary.in_sprint, col("sprint_end_date")
    )
    issues_with_due_at = stage(
        join_on(issues, sprint_end_dates, ["sprint_name"], "left").withColumn(
            "due_at", due_at_expr
        )
    )

    sort_key = timestamp_diff(
        "MICROSECOND", issue_due_at, timestamp_ntz_literal(settings.as_of)
    ).alias("lead_time")
    blocker_struct = struct(sort_key, "issue_key", issue_due_at, "project").alias(
        "value"
    )
    edges = _get_open_dependencies(issues).select(
        col("issue_key").alias("node"), col("blocker_key").alias("target")
    )
    edges = join_on(
        edges,
        issues_with_due_at.select(col("issue_key").alias("target"), blocker_struct),
        ["target"],
    )
    # An issue in a cycle is reachable from itself, so keep the top two candidates and exclude the issue itself.
    latest_blocker = F.filter(
        "smallest", lambda blocker: blocker["issue_key"] != col("node")
    )[0].alias("gate")
    latest_blockers_df = smallest_reachable_values(edges, 2).select(
        col("node").alias("issue_key"), latest_blocker
    )

    blocker_due_at = col("gate.due_at")
    schedule_status = when(issue_due_at.isNull(), "unscheduled").when(
        blocker_due_at.isNull(), "blocker_unscheduled"
    )
    return issues_with_due_at.join(latest_blockers_df, "issue_key").select(
        "issue_key",
        "sprint_name",
        issue_due_at,
        col("gate.issue_key").alias("gate_key"),
        blocker_due_at.alias("gate_due_at"),
        (~col("project").eqNullSafe(col("gate.project"))).alias("external"),
        schedule_status.when(blocker_due_at > issue_due_at, "late")
        .otherwise("fits")
        .alias("verdict"),
    )


def epic_hierarchy_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up points and progress from subtasks through stories and nested epics to the root initiative.

    An issue's parent is its linked epic if that issue exists, or else the issue with the smallest key that
    lists it as a subtask. Issues in a cycle and their descendants have null root, depth and totals.
    """
    issues = stage(
        current_issues(read_snapshots(spark, source), settings).select(
            "issue_key",
            "epic_link",
            "subtasks",
            zeroifnull("points").alias("points"),
            "done",
        )
    )
    epics = issues.select(
        col("issue_key").alias("epic_link"), col("issue_key").alias("epic")
    )
    subtask_parents = (
        issues.select(
            col("issue_key").alias("lister"), explode("subtasks").alias("issue_key")
        )
        .groupBy("issue_key")
        .agg(F.min("lister").alias("lister"))
    )
    rollup_cols = {
        "subtree_issues": lit(1).cast("long"),
        "subtree_points": col("points"),
        "subtree_done_points": when(col("done"), col("points")).otherwise(0.0),
    }
    nodes = stage(
        join_on(issues, epics, ["epic_link"], "left")
        .join(subtask_parents, "issue_key", "left")
        .withColumns(rollup_cols)
        .select(
            col("issue_key").alias("node"),
            coalesce("epic", "lister").alias("parent"),
            *rollup_cols
        )
    )
    return (
        nodes.select("node", "parent")
        .join(roll_up_forest(nodes, list(rollup_cols)).drop("height"), "node", "left")
        .withColumnsRenamed(
            {"node": "issue_key", "parent": "parent_key", "root": "root_key"}
        )
    )


def person_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group member IDs that belong to the same person, based on shared email addresses.

    When a member ID changes, that person's issues no longer join to the capacity plan.
    """
    id_email_pairs = latest_snapshot(
        read_snapshots(spark, source), ["member_id", "email"]
    )
    normalized_email = nullif(normalize_address(col("email")), lit(""))
    member_emails = stage(
        filter_non_empty(with_person(id_email_pairs), "person")
        .groupBy("person", normalized_email.alias("address"))
        .agg(F.max(struct(*SNAPSHOT_ORDER)).alias("last_seen"))
    )
    # Link each member ID to the smallest ID with the same email to avoid generating all pairwise edges.
    min_id_by_email = member_emails.groupBy("address").agg(
        F.min("person").alias("other")
    )
    edges = join_on(member_emails, min_id_by_email, ["address"]).select(
        col("person").alias("node"), "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "person")
    member_groups = join_on(member_emails, components, ["person"], "left").withColumn(
        "group_id", coalesce("group", "person")
    )
    group_stats = member_groups.groupBy("group_id").agg(
        count_distinct("person").alias("group_persons"),
        count_distinct("address").alias("group_addresses"),
        max_by("person", "last_seen").alias("current_person"),
    )
    return join_on(
        member_groups.select("person", "group_id").distinct(), group_stats, ["group_id"]
    )


def _materialize_latest_issues(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Materialize each issue's latest state with the `blockers` parsed from its most recent comment."""
    mentioned_keys = regexp_extract_all("most_recent_comment", lit(DEPENDENCY_PATTERN))
    blockers = array_except(mentioned_keys, array("issue_key")).alias("blockers")
    state_cols = ("issue_key", "project", "sprint_name", "backlog", "points", "done")
    return stage(current_issues(snapshots, settings).select(*state_cols, blockers))


def _build_dependencies(issues: DataFrame) -> DataFrame:
    """Build the `issue_dependencies` rows, including the blocked issue's `points`."""
    blocked_issues = issues.withColumn("blocker_key", explode("blockers"))
    blockers = issues.select(
        col("issue_key").alias("blocker_key"),
        struct("project", "done").alias("blocker"),
    )
    blocker_exists = col("blocker").isNotNull()
    return join_on(blocked_issues, blockers, ["blocker_key"], "left").select(
        "issue_key",
        "blocker_key",
        col("done").alias("issue_done"),
        when(~blocker_exists, "unknown")
        .when(col("blocker.done"), "done")
        .otherwise("open")
        .alias("blocker_state"),
        when(blocker_exists, ~col("project").eqNullSafe(col("blocker.project"))).alias(
            "external"
        ),
        "points",
    )


def _get_open_dependencies(issues: DataFrame) -> DataFrame:
    return _build_dependencies(issues).filter(
        ~col("issue_done") & (col("blocker_state") == "open")
    )
