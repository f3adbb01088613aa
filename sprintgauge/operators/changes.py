"""Detect changes in issue state and assignee workload over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from sprintgauge.functions.alerts import is_overloaded
from sprintgauge.functions.dates import elapsed_hours
from sprintgauge.functions.measures import is_done
from sprintgauge.operators.capacity import PERSON_SPRINT_KEY
from sprintgauge.operators.ordering import OrderedWindow
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    SNAPSHOT_ORDER,
    apply_over_timeline,
    with_person,
    with_progress,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.workspace import materialize

_TIME_COLUMN = "execution_timestamp"
_ISSUE_TIMELINE = OrderedWindow(["issue_key"], [_TIME_COLUMN])
_SPRINT_TIMELINE = OrderedWindow(ISSUE_SPRINT_KEY, [_TIME_COLUMN])
_PERSON_SPRINT_TIMELINE = OrderedWindow(PERSON_SPRINT_KEY, [_TIME_COLUMN])


def status_changes(
    snapshots_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each issue's status transitions, classified as `completed`, `reopened`, `held` or `moved`."""
    vocabulary = settings.vocabulary
    old_status = col("previous.status")
    new_status = col("status")
    was_done = is_done(old_status, vocabulary)
    now_done = is_done(new_status, vocabulary)
    kind = (
        when(now_done & ~was_done, "completed")
        .when(was_done & ~now_done, "reopened")
        .when(new_status == vocabulary.hold, "held")
        .otherwise("moved")
    )
    change_columns = [
        col(_TIME_COLUMN).alias("changed_at"),
        old_status.alias("from_status"),
        new_status.alias("to_status"),
        kind.alias("kind"),
    ]

    def detect_transitions(df: DataFrame) -> DataFrame:
        flagged_df = _mark_changes(df, _ISSUE_TIMELINE, ["status"])
        return flagged_df.filter(col("changed") & col("previous").isNotNull()).select(
            "issue_key", *change_columns
        )

    return apply_over_timeline(
        snapshots_df.select("issue_key", *SNAPSHOT_ORDER, "status"),
        _ISSUE_TIMELINE,
        detect_transitions,
        settings,
    )


def status_intervals(
    snapshots_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each contiguous interval an issue spent in one status, with its duration in `hours` (null if ongoing)."""

    def build_intervals(df: DataFrame) -> DataFrame:
        interval_starts_df = _mark_changes(df, _ISSUE_TIMELINE, ["status"]).filter(
            "changed"
        )
        hours = elapsed_hours(col(_TIME_COLUMN), col("until"))
        return _ISSUE_TIMELINE.shift(
            interval_starts_df, until=(col(_TIME_COLUMN), 1)
        ).select(
            "issue_key",
            "project",
            "status",
            col(_TIME_COLUMN).alias("since"),
            hours.alias("hours"),
        )

    history_df = snapshots_df.select("issue_key", *SNAPSHOT_ORDER, "project", "status")
    return apply_over_timeline(history_df, _ISSUE_TIMELINE, build_intervals, settings)


def state_periods(
    snapshots_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history per issue and sprint, tracking status, backlog flag, person and points."""
    tracked_columns = ("status", "backlog", "person", "points")

    def build_periods(df: DataFrame) -> DataFrame:
        flagged_df = _mark_changes(
            with_person(with_progress(df, settings)), _SPRINT_TIMELINE, tracked_columns
        )
        return (
            _SPRINT_TIMELINE.running_sum(
                flagged_df, version=col("changed").cast("long")
            )
            .groupBy(*ISSUE_SPRINT_KEY, "version", *tracked_columns)
            .agg(
                F.min(_TIME_COLUMN).alias("valid_from"),
                max_by("next_time", _TIME_COLUMN).alias("valid_to"),
                count("*").alias("snapshots"),
            )
        )

    history_df = snapshots_df.select(
        *ISSUE_SPRINT_KEY,
        *SNAPSHOT_ORDER,
        "status",
        "backlog",
        "member_id",
        "story_points",
    )
    return apply_over_timeline(history_df, _SPRINT_TIMELINE, build_periods, settings)


def overload_changes(
    eligible_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a row for each snapshot time at which a person's overload alert in a sprint is `raised` or `withdrawn`.

    Each eligible snapshot emits workload deltas that subtract the issue's previous state from its previous assignee
    and add the new state to its current one. Points are summed as decimals to avoid floating-point rounding errors.
    """
    measures = ("issues", "estimates", "points")

    def build_delta(state: Column, sign: int) -> Column:
        values = (
            lit(1),
            state["points"].isNotNull().cast("int"),
            zeroifnull(state["points"]),
        )
        signed_values = (
            (value * sign).alias(name)
            for name, value in zip(measures, values, strict=True)
        )
        return struct(
            state["person"].alias("person"),
            state["capacity"].alias("capacity"),
            *signed_values,
        )

    def explode_deltas(df: DataFrame) -> DataFrame:
        state = struct(
            "person",
            "capacity",
            col("points").try_cast("decimal(28, 9)").alias("points"),
        )
        lagged_df = _SPRINT_TIMELINE.shift(
            with_progress(df, settings), previous=(state, -1)
        )
        deltas = inline(array(build_delta(col("previous"), -1), build_delta(state, 1)))
        return lagged_df.select("sprint_name", _TIME_COLUMN, deltas).dropna(
            subset="person"
        )

    def detect_transitions(df: DataFrame) -> DataFrame:
        workload_df = _PERSON_SPRINT_TIMELINE.running_sum(
            df, **{f"held_{name}": col(name) for name in measures}
        )
        points = col("held_points").cast("double").alias("assigned_points")
        estimated_points = when(col("held_estimates") > 0, points)
        overloaded = is_overloaded(
            estimated_points, col("capacity"), settings.thresholds
        ).eqNullSafe(True)
        transitions_df = _PERSON_SPRINT_TIMELINE.shift(
            workload_df, was_over=(overloaded, -1)
        ).filter(overloaded != col("was_over").eqNullSafe(True))
        change_columns = col(_TIME_COLUMN).alias("changed_at"), when(
            overloaded, "raised"
        ).otherwise("withdrawn").alias("change")
        return transitions_df.select(
            *PERSON_SPRINT_KEY,
            *change_columns,
            col("held_issues").alias("issues"),
            points,
            "capacity",
        )

    grouped_deltas = apply_over_timeline(
        eligible_df, _SPRINT_TIMELINE, explode_deltas, settings
    ).groupBy(*PERSON_SPRINT_KEY, "capacity", _TIME_COLUMN)
    grouped_deltas = materialize(
        grouped_deltas.agg(*(F.sum(name).alias(name) for name in measures))
    )
    return _PERSON_SPRINT_TIMELINE.apply(
        grouped_deltas, detect_transitions, settings.max_group_rows
    )


def _mark_changes(
    df: DataFrame, window: OrderedWindow, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add the `previous` state (null on a key's first row), a `changed` flag and the next timestamp as `next_time`."""
    current_state = struct(*tracked_columns)
    shifted_df = window.shift(
        df, previous=(current_state, -1), next_time=(col(_TIME_COLUMN), 1)
    )
    return shifted_df.withColumn("changed", ~current_state.eqNullSafe(col("previous")))
