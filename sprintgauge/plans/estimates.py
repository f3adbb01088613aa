"""Approximate organisation-wide metrics computed with bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from sprintgauge.functions.cleaning import distinct_entries
from sprintgauge.functions.dates import elapsed_hours
from sprintgauge.operators.ordering import first_per_key
from sprintgauge.operators.snapshots import (
    SNAPSHOT_ORDER,
    current_issues,
    exclude_backlog,
)
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import resolve_output_folder

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
LEAD_TIME_PERCENTILES = {"p50_hours": 0.5, "p85_hours": 0.85, "p95_hours": 0.95}

# This many counters keep a label's count error below 0.1% of all label occurrences. A 1.5% threshold
# therefore keeps every label with a share of at least 2% and none below 1%.
LABEL_SKETCH_CAPACITY = 4096
DOMINANT_LABEL_SHARE = 0.015


def approx_org_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct issue and member counts per director, by week and overall (null `week_start`).

    Weekly sketches are written to `weekly_activity` so `estimate_activity_between` can query any range of weeks.
    """
    week_start = trunc(to_date("execution_timestamp"), "week")
    sketches = (
        exclude_backlog(read_snapshots(spark, source), settings)
        .groupBy("director", week_start.alias("week_start"))
        .agg(
            count("*").alias("snapshot_rows"),
            _distinct_sketch(col("issue_key")).alias("issues"),
            _distinct_sketch(col("assignee")).alias("members"),
        )
    )
    table = weekly_activity_table(spark, resolve_output_folder(spark, output))
    table.replace(sketches)
    grouping_sets = [["director", "week_start"], ["director"]]
    return (
        table.read()
        .groupingSets(grouping_sets, "director", "week_start")
        .agg(*_merged_activity_aggs())
    )


def estimate_activity_between(
    weekly_activity: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate activity per director for weeks starting between `first_week` and `last_week`, inclusive."""
    weeks = weekly_activity.filter(col("week_start").between(first_week, last_week))
    return weeks.groupBy("director").agg(*_merged_activity_aggs())


def weekly_activity_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of weekly sketches that `approx_org_activity` writes under `output`."""
    return StoredTable(spark, f"{output}/weekly_activity")


def approx_lead_time_percentiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate lead time percentiles (hours from creation to first done snapshot) by issue type and priority."""
    done_snapshots = read_snapshots(spark, source).filter(
        col("status").isin(*settings.vocabulary.done)
    )
    lead_time_hours = elapsed_hours(col("created"), col("execution_timestamp"))
    percentiles = percentile_approx(
        lead_time_hours, list(LEAD_TIME_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = [
        percentiles[i].alias(name) for i, name in enumerate(LEAD_TIME_PERCENTILES)
    ]
    return (
        first_per_key(done_snapshots, ["issue_key"], SNAPSHOT_ORDER)
        .filter(lead_time_hours >= 0)
        .groupBy("issue_type", "priority")
        .agg(count("*").alias("issues"), *percentile_cols)
    )


def approx_frequent_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent labels by issue creation month, using a top-k sketch to avoid counting the long tail."""
    max_labels = int(1 / DOMINANT_LABEL_SHARE) + 1
    top_labels = call_function(
        "approx_top_k", col("label"), lit(max_labels), lit(LABEL_SKETCH_CAPACITY)
    )
    return (
        current_issues(read_snapshots(spark, source))
        .filter(col("created").isNotNull())
        .withColumn("label", explode(distinct_entries(col("labels"))))
        .groupBy(trunc(to_date("created"), "month").alias("month"))
        .agg(top_labels.alias("frequent"), count("*").alias("month_uses"))
        .select("month", inline("frequent").alias("label", "uses"), "month_uses")
        .filter(col("uses") >= col("month_uses") * DOMINANT_LABEL_SHARE)
    )


def _distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(column.isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def _merged_activity_aggs() -> list[Column]:
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("issues", "members")
    )
    return [F.sum("snapshot_rows").alias("snapshot_rows"), *estimates]
