"""Sprint composition analyses. These cover all sprints, active or not, and do not use the capacity plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from sprintgauge.functions.cleaning import distinct_entries
from sprintgauge.functions.dates import (
    elapsed_days,
    timestamp_ntz_literal,
    format_report_date,
)
from sprintgauge.functions.measures import (
    is_added_late,
    sum_points_where,
    priority_bucket,
    ratio,
    sprint_bounds,
    total,
)
from sprintgauge.functions.text import extract_words
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import first_per_key, group_by_page, top_n_per_key
from sprintgauge.operators.snapshots import sprint_issues
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import materialize

MIN_TERM_LETTERS = 4
MIN_TERM_ISSUES = 2


def sprint_calendar(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each sprint's start and end dates, formatted date labels, length, current week and active flag."""
    start = col("sprint_start_date")
    end = col("sprint_end_date")
    now = timestamp_ntz_literal(settings.as_of)
    days_since_start = datediff(now.cast("date"), start.cast("date"))
    return (
        read_snapshots(spark, source)
        .filter(col("sprint_name").isNotNull())
        .groupBy("sprint_name")
        .agg(*sprint_bounds())
        .withColumns(
            {
                "active": coalesce(end > now, lit(False)),
                "start_label": format_report_date(start),
                "end_label": format_report_date(end),
                "sprint_week": when(days_since_start < 0, 0).otherwise(
                    floor(days_since_start / 7) + 1
                ),
                "length_days": elapsed_days(start, end),
            }
        )
    )


def status_distribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and share of each sprint's issues by raw tracker status."""
    counts = (
        _read_sprint_issues(spark, source, settings)
        .groupBy("sprint_name", "status")
        .agg(count("*").alias("issues"))
    )
    counts_with_total = _with_total(materialize(counts), "sprint_name", "issues")
    return counts_with_total.select(
        *counts.columns, (col("issues") / col("total")).alias("share")
    )


def priority_distribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each sprint's issues by raw priority, showing which values fall outside the three report buckets."""
    counts = (
        _read_sprint_issues(spark, source, settings)
        .groupBy("sprint_name", "priority")
        .agg(count("*").alias("issues"))
    )
    return counts.select(
        "sprint_name",
        "priority",
        priority_bucket(settings.vocabulary).alias("bucket"),
        "issues",
    )


def spillover_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the issues and points carried over into each sprint from earlier sprints."""
    is_spillover = col("spill_over_count") > 0
    by_sprint = _read_sprint_issues(spark, source, settings).groupBy("sprint_name")
    return by_sprint.agg(
        count("*").alias("total_issues"),
        count_if(is_spillover).alias("spilled_issues"),
        (count_if(is_spillover) / count("*")).alias("spilled_share"),
        sum_points_where(is_spillover).alias("spilled_points"),
    )


def primary_component(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the component with the most issues in each sprint, or null if the sprint has no components."""
    counts = (
        _read_sprint_issues(spark, source, settings)
        .select(
            "sprint_name",
            explode_outer(distinct_entries(col("component_s"))).alias("component"),
        )
        .groupBy("sprint_name", "component")
        .agg(count("component").alias("issues"))
    )
    return first_per_key(counts, ["sprint_name"], [desc("issues"), "component"])


def sprint_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each sprint's distinct labels and the number of issues with at least one label."""
    labels = (
        _read_sprint_issues(spark, source, settings)
        .select(
            "sprint_name",
            posexplode_outer(distinct_entries(col("labels"))).alias("place", "label"),
        )
        .groupBy("sprint_name", "label")
        .agg(count_if(col("place") == 0).alias("first_labels"))
    )
    return group_by_page(labels, ["sprint_name"], ["label"], settings.page_size).agg(
        sort_array(collect_list("label")).alias("labels"),
        F.sum("first_labels").alias("labelled_issues"),
    )


def workload_distribution(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 3,
) -> DataFrame:
    """Return each sprint's top assignees by points and their share of its total, which includes unassigned work."""
    workloads = materialize(
        _read_sprint_issues(spark, source, settings)
        .groupBy("sprint_name", "assignee")
        .agg(count("*").alias("issues"), total("points").alias("points"))
    )
    assignees = _with_total(workloads, "sprint_name", "points").filter(
        col("assignee") != ""
    )
    return top_n_per_key(
        assignees, ["sprint_name"], [desc("points"), "assignee"], top
    ).select(
        "sprint_name",
        "position",
        "assignee",
        "issues",
        "points",
        ratio(col("points"), col("total")).alias("share"),
    )


def blocked_issues(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count, points and keys of the issues currently on hold in each sprint."""
    blocked = _read_sprint_issues(spark, source, settings).filter(
        col("status") == settings.vocabulary.hold
    )
    blocked = blocked.select("sprint_name", "issue_key", "points")
    return group_by_page(
        blocked, ["sprint_name"], ["issue_key"], settings.page_size
    ).agg(
        count("*").alias("blocked_count"),
        total("points").alias("blocked_points"),
        sort_array(collect_list("issue_key")).alias("issue_keys"),
    )


def scope_change_points(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the issues and points added to each sprint after its grace period, and their share of total points."""
    added_late = is_added_late(settings.thresholds)
    by_sprint = _read_sprint_issues(spark, source, settings).groupBy("sprint_name")
    return by_sprint.agg(
        count_if(added_late).alias("added_issues"),
        sum_points_where(added_late).alias("added_points"),
        total("points").alias("total_points"),
        ratio(sum_points_where(added_late), total("points")).alias("added_share"),
    )


def bug_story_ratio(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each sprint's bug-to-story ratio to compare defects with new work."""
    vocabulary = settings.vocabulary
    bug_count, story_count = (
        count_if(col("issue_type") == name)
        for name in (vocabulary.bug, vocabulary.story)
    )
    by_sprint = _read_sprint_issues(spark, source, settings).groupBy("sprint_name")
    return by_sprint.agg(
        bug_count.alias("bugs_count"),
        story_count.alias("stories_count"),
        ratio(bug_count, story_count).alias("bugs_per_story"),
    )


def high_priority_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the done and open counts, open points and completed share of each sprint's high-priority issues."""
    is_high_priority = col("priority").isin(*settings.vocabulary.high_priority)
    is_done = col("done")
    by_sprint = _read_sprint_issues(spark, source, settings).groupBy("sprint_name")
    return by_sprint.agg(
        count_if(is_high_priority & is_done).alias("high_done"),
        count_if(is_high_priority & ~is_done).alias("high_open"),
        sum_points_where(is_high_priority & ~is_done).alias("open_points"),
        ratio(count_if(is_high_priority & is_done), count_if(is_high_priority)).alias(
            "done_share"
        ),
    )


def sprint_focus_terms(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 5,
) -> DataFrame:
    """Return the most distinctive terms in each sprint's issue summaries.

    A term's score is the number of the sprint's issues containing it, multiplied by the sprint's share of all its uses.
    """
    terms = array_distinct(extract_words(col("summary"), MIN_TERM_LETTERS))
    counts = materialize(
        _read_sprint_issues(spark, source, settings)
        .select("sprint_name", explode(terms).alias("term"))
        .groupBy("sprint_name", "term")
        .agg(count("*").alias("issues"))
    )
    issue_count = col("issues")
    scored = (
        _with_total(counts, "term", "issues")
        .filter(issue_count >= MIN_TERM_ISSUES)
        .withColumn("score", issue_count.cast("double") * issue_count / col("total"))
    )
    top_terms = top_n_per_key(scored, ["sprint_name"], [desc("score"), "term"], top)
    return top_terms.select("sprint_name", "position", "term", "issues", "score")


def _read_sprint_issues(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return sprint_issues(read_snapshots(spark, source), settings)


def _with_total(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add a per-key `total` column. Unlike a window, the join can split a skewed key across tasks."""
    return join_on(df, df.groupBy(key).agg(F.sum(value_column).alias("total")), [key])
