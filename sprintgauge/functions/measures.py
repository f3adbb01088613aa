"""Rates, classifications and aggregates shared across the analyses.

Functions without column arguments read the standard issue columns, including the `points` and
`done` columns added by `operators.snapshots.with_progress`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from sprintgauge.functions.dates import elapsed_days, elapsed_hours
from sprintgauge.settings import Thresholds, Vocabulary

OVERALLOCATED = "OVERALLOCATED"
UNDERALLOCATED = "UNDERALLOCATED"
BALANCED = "BALANCED"

WORK_MIX_COLUMNS = (
    "high_priority_count",
    "medium_priority_count",
    "low_priority_count",
    "stories_count",
    "tasks_count",
    "bugs_count",
    "others_count",
)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator; null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to two decimals; 0 unless the denominator is positive."""
    return F.round(
        when(denominator > 0, numerator / denominator * 100).otherwise(0.0), 2
    )


def allocation_status(load: Column, capacity: Column, min_ratio: float) -> Column:
    """Classify a load as overallocated, underallocated or balanced. A null load or capacity counts as balanced."""
    return (
        when(load > capacity, OVERALLOCATED)
        .when(load < capacity * min_ratio, UNDERALLOCATED)
        .otherwise(BALANCED)
    )


def unused_capacity(load: Column, capacity: Column, min_ratio: float) -> Column:
    """Return the unused points if the load is below `capacity * min_ratio`, otherwise 0."""
    return when(load < capacity * min_ratio, capacity - load).otherwise(0.0)


def completion_band(rate: Column, thresholds: Thresholds) -> Column:
    """Map a completion rate to a colour band: 'danger', 'warning' or 'success'."""
    return (
        when(rate < thresholds.danger_rate, "danger")
        .when(rate < thresholds.warning_rate, "warning")
        .otherwise("success")
    )


def bar_width(percent: Column) -> Column:
    """Cap a percentage at 100, preserving nulls. Using least() would render null as a full bar."""
    return when(percent > 100, 100.0).otherwise(percent)


def is_done(status: Column, vocabulary: Vocabulary) -> Column:
    """Check whether a status counts as done. Never returns null."""
    return coalesce(status.isin(*vocabulary.done), lit(False))


def is_added_late(thresholds: Thresholds) -> Column:
    """Check whether an issue was created after its sprint's grace period."""
    return (
        elapsed_days(col("sprint_start_date"), col("created")) > thresholds.grace_days
    )


def is_loaded_late(thresholds: Thresholds) -> Column:
    """Check whether a snapshot's extraction-to-load latency exceeds the threshold."""
    return (
        elapsed_hours(col("execution_timestamp"), col("loaded_at"))
        > thresholds.late_load_hours
    )


def priority_bucket(vocabulary: Vocabulary) -> Column:
    """Map a priority to 'high', 'medium' or 'low'; null if it is not in the vocabulary."""
    priority = col("priority")
    return (
        when(priority.isin(*vocabulary.high_priority), "high")
        .when(priority.isin(*vocabulary.medium_priority), "medium")
        .when(priority.isin(*vocabulary.low_priority), "low")
    )


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))


def sum_points_where(condition: Column) -> Column:
    """Sum the points of rows matching a condition, returning 0 if there are no non-null values."""
    return total(when(condition, col("points")))


def sum_completed_points() -> Column:
    """Sum the points of done rows. A group's sum is null only if every row is done and has no estimate."""
    return F.sum(when(col("done"), col("points")).otherwise(0.0))


def sprint_bounds() -> list[Column]:
    """Return aggregates for the earliest start and latest end, since sprint dates can change between extractions."""
    return [
        F.min("sprint_start_date").alias("sprint_start_date"),
        F.max("sprint_end_date").alias("sprint_end_date"),
    ]


def work_mix_counts(vocabulary: Vocabulary) -> list[Column]:
    """Return count aggregates for `WORK_MIX_COLUMNS`. Null issue types and unknown priorities match no bucket."""
    priority = col("priority")
    issue_type = col("issue_type")
    conditions = (
        priority.isin(*vocabulary.high_priority),
        priority.isin(*vocabulary.medium_priority),
        priority.isin(*vocabulary.low_priority),
        issue_type == vocabulary.story,
        issue_type == vocabulary.task,
        issue_type == vocabulary.bug,
        ~issue_type.isin(vocabulary.story, vocabulary.task, vocabulary.bug),
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(WORK_MIX_COLUMNS, conditions, strict=True)
    ]
