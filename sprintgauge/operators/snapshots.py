"""Select sprints, and filter and deduplicate issue snapshots."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, to_date

from sprintgauge.functions.cleaning import normalize_member_id, parse_points
from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.functions.measures import is_done
from sprintgauge.operators.joins import LiteralKeyList, KeyList
from sprintgauge.operators.ordering import OrderedWindow, Step, first_per_key
from sprintgauge.settings import DEFAULT_SETTINGS, Settings

ISSUE_SPRINT_KEY = ("issue_key", "sprint_name")
SNAPSHOT_ORDER = ("execution_timestamp", "snapshot_id")


def distinct_sprints(df: DataFrame) -> KeyList:
    """Return the distinct sprint names in `df`."""
    return KeyList(df, "sprint_name")


def active_sprints(snapshots: DataFrame, as_of: datetime) -> KeyList:
    """Return sprints whose end date is after `as_of` in any snapshot, including future sprints."""
    return distinct_sprints(
        snapshots.filter(col("sprint_end_date") > timestamp_ntz_literal(as_of))
    )


def named_sprints(spark: SparkSession, names: Iterable[str]) -> KeyList:
    """Build a key list from the given sprint names."""
    return LiteralKeyList(spark, "sprint_name", names)


def last_ending_sprint(snapshots: DataFrame) -> KeyList:
    """Return the sprint with the latest end date, breaking ties by ascending name."""
    dated_snapshots = snapshots.filter(
        col("sprint_name").isNotNull() & col("sprint_end_date").isNotNull()
    )
    return distinct_sprints(
        dated_snapshots.orderBy(desc("sprint_end_date"), "sprint_name").limit(1)
    )


def filter_by_sprints(snapshots: DataFrame, sprints: KeyList) -> DataFrame:
    """Filter snapshots to the given sprints.

    A list too large to broadcast requires a shuffle join. To keep most of the history out of that shuffle,
    snapshots are prefiltered by every end date recorded for those sprints. Calendar dates have low
    cardinality, so that set stays small.
    """
    if not sprints.is_small:
        end_date = to_date("sprint_end_date")
        end_dates = sprints.keep(
            snapshots.select("sprint_name", end_date.alias("day")).distinct()
        )
        snapshots = snapshots.filter(
            end_date.isNull()
            | end_date.isin(end_dates.agg(collect_set("day")).first()[0])
        )
    return sprints.keep(snapshots)


def exclude_backlog(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep snapshots flagged as in-sprint. Any other flag value, including null, counts as backlog."""
    return snapshots.filter(col("backlog") == settings.vocabulary.in_sprint)


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where the given columns are neither null nor empty."""
    for column in columns:
        df = df.filter(col(column) != "")
    return df


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping values that are `None`."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def with_person(df: DataFrame) -> DataFrame:
    """Add `person`, the normalized member ID."""
    return df.withColumn("person", normalize_member_id(col("member_id")))


def with_progress(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `points`, the numeric story point estimate, and the `done` flag."""
    points = parse_points(col("story_points"), settings.strict_points)
    return df.withColumns(
        {"points": points, "done": is_done(col("status"), settings.vocabulary)}
    )


def latest_first_order() -> list[Column]:
    """Return sort expressions that order snapshots from latest to earliest."""
    return [desc(column) for column in SNAPSHOT_ORDER]


def latest_snapshot(
    snapshots: DataFrame, keys: Sequence[str] = ISSUE_SPRINT_KEY
) -> DataFrame:
    """Return the latest snapshot for each key."""
    return first_per_key(snapshots, keys, latest_first_order())


def scheduled_snapshots(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all non-backlog snapshots that have a sprint, including superseded ones."""
    return exclude_backlog(snapshots, settings).filter(col("sprint_name").isNotNull())


def sprint_issues(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest non-backlog snapshot per issue and sprint, with `points` and `done`."""
    return with_progress(
        latest_snapshot(scheduled_snapshots(snapshots, settings)), settings
    )


def current_issues(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest snapshot per issue, regardless of sprint or backlog flag, with `points` and `done`."""
    return with_progress(latest_snapshot(snapshots, ["issue_key"]), settings)


def apply_over_timeline(
    snapshots: DataFrame, timeline: OrderedWindow, transform: Step, settings: Settings
) -> DataFrame:
    """Deduplicate to the latest snapshot per key and point in time in `timeline`, then apply `transform`."""
    dedup_keys = [*timeline.keys, *timeline.order]
    return timeline.apply(
        snapshots,
        transform,
        settings.max_group_rows,
        lambda df: latest_snapshot(df, dedup_keys),
    )
