"""Trend and flow metrics derived from the snapshot history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from sprintgauge.functions.cleaning import parse_points
from sprintgauge.functions.dates import elapsed_days, timestamp_ntz_literal
from sprintgauge.functions.lists import collect_ordered_list
from sprintgauge.functions.measures import (
    is_done,
    sum_points_where,
    ratio,
    sprint_bounds,
    total,
)
from sprintgauge.operators.changes import status_intervals
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import OrderedWindow
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    SNAPSHOT_ORDER,
    apply_over_timeline,
    exclude_backlog,
    scheduled_snapshots,
    sprint_issues,
    with_progress,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import materialize


def sprint_burndown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the scope and remaining work for each sprint day before the run date.

    An issue's state is valid until its next snapshot. States with the same date range are aggregated before
    being exploded into days, so the exploded row count depends on the calendar, not on the number of issues.
    """
    snapshots = read_snapshots(spark, source).filter(col("sprint_name").isNotNull())
    window = OrderedWindow(ISSUE_SPRINT_KEY, ["since"])
    valid_from = col("execution_timestamp").cast("date").alias("since")
    dated_snapshots = snapshots.select(
        *ISSUE_SPRINT_KEY,
        *SNAPSHOT_ORDER,
        valid_from,
        "backlog",
        "status",
        "story_points",
    )
    states = apply_over_timeline(
        dated_snapshots,
        window,
        lambda df: window.shift(df, until=(date_sub("since", 1), 1)),
        settings,
    )
    metrics = {
        "issues": count("*"),
        "scope_points": total("points"),
        "open_issues": count_if(~col("done")),
        "remaining_points": sum_points_where(~col("done")),
    }
    interval_totals = (
        with_progress(exclude_backlog(states, settings), settings)
        .groupBy("sprint_name", "since", "until")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    calendar = (
        snapshots.groupBy("sprint_name")
        .agg(*sprint_bounds())
        .dropna()
        .select(
            "sprint_name",
            to_date("sprint_start_date").alias("first_day"),
            least(
                to_date("sprint_end_date"), lit(settings.run_date - timedelta(days=1))
            ).alias("last_day"),
        )
    )
    # Each calendar row is also unioned in as an interval with no work, so days without issues are preserved.
    range_start = greatest("since", "first_day")
    range_end = least("until", "last_day")
    return (
        join_on(interval_totals, calendar, ["sprint_name"])
        .unionByName(calendar, allowMissingColumns=True)
        .withColumn(
            "day",
            explode(when(range_start <= range_end, sequence(range_start, range_end))),
        )
        .groupBy("sprint_name", "day")
        .agg(*(total(name).alias(name) for name in metrics))
    )


def sprint_predictability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each finished sprint's committed points and how many of them were delivered.

    An issue counts as committed, at its initial estimate, if it was first seen by the end of the grace period.
    """
    snapshots = scheduled_snapshots(read_snapshots(spark, source), settings)
    issues = materialize(
        snapshots.groupBy(*ISSUE_SPRINT_KEY).agg(
            *_first_and_last_snapshot_aggs("status"), *sprint_bounds()
        )
    )
    finished_sprints = (
        issues.groupBy("sprint_name")
        .agg(*sprint_bounds())
        .filter(
            col("sprint_start_date").isNotNull()
            & (col("sprint_end_date") <= timestamp_ntz_literal(settings.as_of))
        )
    )
    first_seen = col("first.execution_timestamp")
    is_committed = (
        elapsed_days(col("sprint_start_date"), first_seen)
        <= settings.thresholds.grace_days
    )
    is_completed = is_done(col("last.status"), settings.vocabulary)
    return (
        join_on(
            issues.select("sprint_name", "first", "last"),
            finished_sprints,
            ["sprint_name"],
        )
        .withColumn(
            "points", parse_points(col("first.story_points"), settings.strict_points)
        )
        .groupBy("sprint_name")
        .agg(
            count_if(is_committed).alias("committed_issues"),
            sum_points_where(is_committed).alias("committed_points"),
            sum_points_where(is_committed & is_completed).alias("delivered_points"),
            count_if(~is_committed & is_completed).alias("extra_done_issues"),
        )
        .withColumn(
            "predictability",
            ratio(col("delivered_points"), col("committed_points")) * 100,
        )
    )


def velocity_trend(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    trailing: int = 3,
) -> DataFrame:
    """Compute velocity per project and finished sprint, with the trailing average and change from the previous sprint."""
    velocity = col("velocity")
    sprints = materialize(
        sprint_issues(read_snapshots(spark, source), settings)
        .groupBy("project", "sprint_name")
        .agg(
            F.max("sprint_end_date").alias("sprint_end"),
            count_if("done").alias("completed_issues"),
            sum_points_where(col("done")).alias("velocity"),
        )
        .filter(col("sprint_end") <= timestamp_ntz_literal(settings.as_of))
    )
    project_window = OrderedWindow(["project"], ["sprint_end", "sprint_name"])
    lag_columns = {
        f"before_{offset}": (velocity, -offset) for offset in range(1, trailing + 1)
    }
    preceding_count = least(col("sprint_number") - 1, lit(trailing))

    def with_lagged_velocity(df: DataFrame) -> DataFrame:
        return project_window.shift(
            project_window.number(df, "sprint_number"), **lag_columns
        )

    return project_window.apply(
        sprints, with_lagged_velocity, settings.max_group_rows
    ).select(
        "project",
        "sprint_name",
        "sprint_end",
        "sprint_number",
        "completed_issues",
        velocity,
        ratio(sum(map(zeroifnull, lag_columns)), preceding_count).alias(
            "trailing_velocity"
        ),
        (velocity - col("before_1")).alias("velocity_change"),
    )


def time_in_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize how long each project's issues stay in each status, to identify bottlenecks.

    The exact median is computed from a cumulative count of status intervals ordered by duration, because the
    built-in median holds all of a group's values in a single task's memory.
    """
    group_keys = ["project", "status"]
    hours = col("hours")
    frequency = col("count")
    histogram = materialize(
        status_intervals(read_snapshots(spark, source), settings)
        .groupBy(*group_keys, hours)
        .count()
    )
    closed_count = total(when(hours.isNotNull(), frequency))
    summary = histogram.groupBy(*group_keys).agg(
        closed_count.alias("closed_spells"),
        total(when(hours.isNull(), frequency)).alias("open_spells"),
        ratio(F.sum(hours * frequency), closed_count).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )

    window = OrderedWindow(group_keys, [asc_nulls_last("hours")])
    cumulative_counts = window.apply(
        histogram,
        lambda df: window.running_sum(df, up_to=frequency),
        settings.max_group_rows,
    )
    midpoint = col("closed_spells") / 2
    contains_midpoint = (col("up_to") >= midpoint) & (
        col("up_to") - frequency <= midpoint
    )
    return (
        join_on(cumulative_counts, summary, group_keys, nulls_match=True)
        .filter(contains_midpoint)
        .groupBy(*summary.columns)
        .agg(avg(hours).alias("median_hours"))
        .select(
            *group_keys,
            "closed_spells",
            "open_spells",
            "mean_hours",
            "median_hours",
            "max_hours",
        )
    )


def spillover_journeys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sprint history of each multi-sprint issue, with its observed and tracker-reported spillover counts."""
    snapshots = scheduled_snapshots(read_snapshots(spark, source), settings)
    return (
        snapshots.groupBy(*ISSUE_SPRINT_KEY)
        .agg(
            *_first_and_last_snapshot_aggs("story_points", "spill_over_count", "status")
        )
        .groupBy("issue_key")
        .agg(
            collect_ordered_list(
                col("sprint_name"), ["first.execution_timestamp"]
            ).alias("sprints"),
            (count("*") - 1).alias("observed_spills"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("observed_spills") > 0)
        .select(
            "issue_key",
            "sprints",
            "observed_spills",
            col("last.spill_over_count").alias("stated_spills"),
            parse_points(col("first.story_points"), settings.strict_points).alias(
                "first_points"
            ),
            parse_points(col("last.story_points"), settings.strict_points).alias(
                "last_points"
            ),
            is_done(col("last.status"), settings.vocabulary).alias("done"),
        )
    )


def _first_and_last_snapshot_aggs(*last_columns: str) -> list[Column]:
    """Build aggregate expressions for the `first` snapshot's estimate and the `last` snapshot's given columns."""
    return [
        F.min(struct(*SNAPSHOT_ORDER, "story_points")).alias("first"),
        F.max(struct(*SNAPSHOT_ORDER, *last_columns)).alias("last"),
    ]
