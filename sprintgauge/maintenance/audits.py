"""Data quality checks for input problems that silently change or drop report metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    sort_array,
    to_date,
    when,
)

from sprintgauge.functions.cleaning import normalize_member_id, parse_points
from sprintgauge.functions.dates import elapsed_hours, timestamp_ntz_literal
from sprintgauge.functions.measures import is_loaded_late, sum_points_where, total
from sprintgauge.operators.capacity import PERSON_SPRINT_KEY, plan_entries
from sprintgauge.operators.ordering import OrderedWindow
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    active_sprints,
    filter_by_sprints,
    sprint_issues,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_capacity_plan, read_snapshots
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import resolve_output_folder, stage


def snapshot_quality_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count data quality failures per project and write the failing snapshots to `snapshot_faults`.

    Column names and types are validated against the declared schema when the table is read.
    """
    check_names = ["tied", *_row_level_checks(settings)]
    check_results = stage(check_snapshots(read_snapshots(spark, source), settings))
    failed_checks = array_compact(
        array(*(when(col(name), name) for name in ["repeated", *check_names]))
    )
    failed_snapshots = check_results.filter(greatest("repeated", *check_names)).select(
        "snapshot_id", "project", failed_checks.alias("faults")
    )
    StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/snapshot_faults"
    ).replace(failed_snapshots)
    return check_results.groupBy("project").agg(
        F.sum("copies").alias("total_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(count_if(name).alias(name) for name in check_names),
    )


def check_snapshots(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per snapshot id with its project, row count (`copies`) and a failure flag for each check."""
    extraction_window = OrderedWindow(
        [*ISSUE_SPRINT_KEY, "execution_timestamp"], ["snapshot_id"]
    )
    flags = (check.alias(name) for name, check in _row_level_checks(settings).items())
    flagged = snapshots.select(
        "snapshot_id", "project", *extraction_window.keys, *flags
    )

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(
            count("*").alias("copies"), (count("*") > 1).alias("repeated")
        )

    def flag_timestamp_ties(df: DataFrame) -> DataFrame:
        with_adjacent_ids = extraction_window.shift(
            df, lower=(col("snapshot_id"), -1), higher=(col("snapshot_id"), 1)
        )
        return with_adjacent_ids.withColumn(
            "tied", coalesce("lower", "higher").isNotNull()
        ).drop("lower", "higher")

    return extraction_window.apply(
        flagged, flag_timestamp_ties, settings.max_group_rows, count_duplicates
    ).drop(*extraction_window.keys)


def snapshot_freshness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each active sprint's data age, and the issues and points not seen on its latest extraction date.

    Reports use an issue's latest non-backlog snapshot regardless of age, so they do not reflect a missed
    extraction or an issue that has left the sprint. This check surfaces both.
    """
    snapshots = read_snapshots(spark, source)
    extracted_at = col("execution_timestamp")
    sprints = active_sprints(snapshots, settings.as_of)
    snapshots = filter_by_sprints(snapshots, sprints)
    latest_extractions = snapshots.groupBy("sprint_name").agg(
        F.max(extracted_at).alias("last_extracted")
    )
    issue_totals = (
        sprint_issues(snapshots, settings)
        .groupBy("sprint_name", to_date(extracted_at).alias("last_seen"))
        .agg(count("*").alias("issues"), F.sum("points").alias("points"))
    )
    is_stale = col("last_seen") < to_date("last_extracted")
    age_hours = elapsed_hours(
        col("last_extracted"), timestamp_ntz_literal(settings.as_of)
    )
    return (
        latest_extractions.join(issue_totals, "sprint_name", "left")
        .groupBy("sprint_name", "last_extracted", age_hours.alias("hours_old"))
        .agg(
            total("issues").alias("issues"),
            total(when(is_stale, col("issues"))).alias("stale_issues"),
            sum_points_where(is_stale).alias("stale_points"),
        )
    )


def plan_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find people with multiple plan rows in a sprint and report how much they inflate team capacity."""
    return (
        plan_entries(read_capacity_plan(spark, source))
        .dropna(subset=PERSON_SPRINT_KEY)
        .groupBy("person", col("sprint_name").alias("current_sprint"))
        .agg(
            count("*").alias("plan_rows"),
            sort_array(collect_set("manager")).alias("managers"),
            F.max("capacity").alias("member_capacity"),
            F.sum("capacity").alias("summed_capacity"),
            (F.sum("capacity") - F.max("capacity")).alias("overcount"),
        )
        .filter(col("plan_rows") > 1)
    )


def _row_level_checks(settings: Settings) -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    vocabulary = settings.vocabulary
    points = col("story_points")
    member_id = col("member_id")

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "bad_points": points.isNotNull() & parse_points(points).isNull(),
        "odd_backlog": is_false_or_null(
            col("backlog").isin(vocabulary.in_sprint, vocabulary.shelved)
        ),
        "bad_dates": col("sprint_name").isNotNull()
        & is_false_or_null(col("sprint_end_date") > col("sprint_start_date")),
        "untidy_ids": member_id != normalize_member_id(member_id),
        "unknown_status": is_false_or_null(
            col("status").isin(*vocabulary.done, *vocabulary.not_done)
        ),
        "late": is_loaded_late(settings.thresholds),
    }
