"""Reconciliation of the capacity plan with assigned work, and workload rebalancing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    grouping_id,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from sprintgauge.functions.measures import ratio, total
from sprintgauge.operators import workload
from sprintgauge.operators.capacity import (
    REPORTING_LINE,
    PERSON_SPRINT_KEY,
    candidate_snapshots,
    plan_entries,
    planned_rows,
    person_sprint_capacity,
)
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import OrderedWindow, first_per_key, detect_hot_keys
from sprintgauge.operators.snapshots import (
    filter_non_empty,
    filter_by_sprints,
    sprint_issues,
    with_person,
)
from sprintgauge.plans.metrics import read_active_sprint_inputs
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_capacity_plan, read_snapshots
from sprintgauge.sources.workspace import materialize

POINT_TOLERANCE = 1e-6

# Round running totals to this many decimals so that floating-point error does not create spurious transfers.
_HANDOVER_DECIMALS = 9


def unplanned_work(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize work in active sprints whose current assignee is not in the capacity plan, by reason.

    The workload metrics exclude this work, so the result shows how much they understate each sprint.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    entries = plan_entries(plan, sprints)
    workloads = (
        with_person(sprint_issues(filter_by_sprints(snapshots, sprints), settings))
        .groupBy(*PERSON_SPRINT_KEY)
        .agg(count("*").alias("issues"), total("points").alias("points"))
    )
    unmatched = join_on(
        workloads,
        entries.select(*PERSON_SPRINT_KEY).distinct(),
        PERSON_SPRINT_KEY,
        "left_anti",
    )
    planned_sprints = entries.select(
        "sprint_name", lit(True).alias("planned")
    ).distinct()
    reason = (
        when(col("person").isNull(), "unassigned")
        .when(col("planned"), "person_not_planned")
        .otherwise("sprint_not_planned")
    )
    return (
        join_on(unmatched, planned_sprints, ["sprint_name"], "left")
        .groupBy("sprint_name", reason.alias("reason"))
        .agg(
            F.sum("issues").alias("issues"),
            F.sum("points").alias("points"),
            count("person").alias("people"),
        )
    )


def idle_capacity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return people with capacity but no issues in an active sprint, with their issue count in other active sprints."""
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    capacities = (
        filter_non_empty(plan_entries(plan, sprints), "person")
        .groupBy(*PERSON_SPRINT_KEY)
        .agg(F.max("capacity").alias("capacity"), F.min("manager").alias("manager"))
        .filter(col("capacity") > 0)
    )
    issue_counts = materialize(
        planned_rows(snapshots, plan, sprints, settings)
        .groupBy(*PERSON_SPRINT_KEY)
        .count()
    )
    idle_members = join_on(capacities, issue_counts, PERSON_SPRINT_KEY, "left_anti")
    person_totals = issue_counts.groupBy("person").agg(
        F.sum("count").alias("issues_elsewhere")
    )
    return join_on(idle_members, person_totals, ["person"], "left").fillna(
        {"issues_elsewhere": 0}
    )


def manager_card_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the points in each manager's report header with the sum of its member cards.

    The totals differ when the tracker and the plan list different managers: the header requires both to
    match, while the cards use the tracker's manager.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    snapshots = candidate_snapshots(snapshots, sprints)
    same_manager_rows = planned_rows(
        snapshots, plan, sprints, settings, same_manager=True
    )
    header_totals = same_manager_rows.groupBy("manager").agg(
        total("points").alias("header")
    )
    card_totals = (
        workload.compute_member_metrics(
            planned_rows(snapshots, plan, sprints, settings), settings
        )
        .filter(col("manager").isNotNull())
        .groupBy("manager")
        .agg(count("*").alias("cards"), total("assigned_points").alias("on_cards"))
    )
    difference = zeroifnull("on_cards") - zeroifnull("header")
    match_status = (
        when(col("header").isNull(), "no_header")
        .when(col("cards").isNull(), "no_cards")
        .when(F.abs(difference) <= POINT_TOLERANCE, "equal")
        .otherwise("differs")
    )
    return header_totals.join(card_totals, "manager", "full").select(
        "manager",
        zeroifnull("header").alias("header_points"),
        zeroifnull("cards").alias("cards"),
        zeroifnull("on_cards").alias("card_points"),
        difference.alias("difference"),
        match_status.alias("verdict"),
    )


def reporting_line_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up active-sprint capacity, assigned points and completed points to every level of the reporting line.

    Level 0 is the grand total and level 4 is the manager. Plan rows are deduplicated per person and sprint,
    keeping the row with the largest capacity, so all levels have the same totals.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    dedup_order = [desc_nulls_last("capacity"), *map(asc_nulls_last, REPORTING_LINE)]
    deduped_plan = first_per_key(
        plan_entries(plan, sprints).filter(col("person").isNotNull()),
        PERSON_SPRINT_KEY,
        dedup_order,
    )
    workloads = workload.aggregate_workload_by_member_id(
        planned_rows(snapshots, plan, sprints, settings)
    ).drop("capacity")
    totals = [
        total(name).alias(name)
        for name in ("capacity", "assigned_points", "completed_points")
    ]
    person_totals = (
        join_on(deduped_plan, workloads, PERSON_SPRINT_KEY, "left")
        .groupBy(*REPORTING_LINE, "person")
        .agg(*totals)
    )
    level = (len(REPORTING_LINE) - bit_count(grouping_id())).alias("level")
    level_totals = person_totals.rollup(*REPORTING_LINE).agg(
        level, count_distinct("person").alias("people"), *totals
    )
    utilization = ratio(col("assigned_points"), col("capacity")) * 100
    return level_totals.select(
        "level", *level_totals.drop("level").columns, utilization.alias("utilization")
    )


def chronic_overallocation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_sprints: int = 3,
) -> DataFrame:
    """Find streaks of consecutive sprints, including past ones, in which a person's workload exceeded their capacity."""
    planned_issues = planned_rows(
        read_snapshots(spark, source), read_capacity_plan(spark, source), None, settings
    )
    excess = zeroifnull("assigned_points") - col("capacity")
    allocations = materialize(
        workload.aggregate_workload_by_member_id(planned_issues)
        .filter(col("sprint_start_date").isNotNull())
        .select(*PERSON_SPRINT_KEY, "sprint_start_date", excess.alias("excess"))
    )
    person_window = OrderedWindow(["person"], ["sprint_start_date", "sprint_name"])
    is_overallocated = col("excess") > 0
    sprint = struct(*person_window.order)

    def with_streak_id(df: DataFrame) -> DataFrame:
        return person_window.running_sum(
            df, breaks=when(is_overallocated, 0).otherwise(1)
        )

    return (
        person_window.apply(allocations, with_streak_id, settings.max_group_rows)
        .filter(is_overallocated)
        .groupBy("person", "breaks")
        .agg(
            F.min(sprint)["sprint_name"].alias("first_sprint"),
            F.max(sprint)["sprint_name"].alias("last_sprint"),
            count("*").alias("sprints"),
            F.sum("excess").alias("excess_points"),
        )
        .filter(col("sprints") >= min_sprints)
        .drop("breaks")
    )


def workload_rebalancing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest point transfers from overallocated people to those with spare capacity in the same active sprint.

    The largest excesses are matched to the largest spare capacities first, until either side is exhausted.
    To avoid iterative pairing, running sums convert each side's amounts into contiguous intervals. At each
    interval start, the overlap of the current donor and recipient intervals gives the points to transfer.
    """
    snapshots, plan, sprints = read_active_sprint_inputs(spark, source, settings)
    capacities = filter_non_empty(
        person_sprint_capacity(plan_entries(plan, sprints)), "person"
    )
    workloads = workload.aggregate_workload_by_member_id(
        planned_rows(snapshots, plan, sprints, settings)
    ).select(*PERSON_SPRINT_KEY, "assigned_points")
    excess = zeroifnull("assigned_points") - col("capacity")
    imbalances = (
        join_on(capacities, workloads, PERSON_SPRINT_KEY, "left")
        .select(
            *PERSON_SPRINT_KEY,
            (excess > 0).alias("gives"),
            F.abs(excess).alias("amount")
        )
        .filter(col("amount") > 0)
    )
    is_skewed = (
        detect_hot_keys(plan, ["current_sprint"], settings.max_group_rows) is not None
    )

    amount_window = OrderedWindow(["sprint_name", "gives"], [desc("amount"), "person"])
    intervals = amount_window.running_sum(
        amount_window.split(imbalances) if is_skewed else imbalances, end=col("amount")
    ).select(
        "sprint_name",
        "gives",
        _round_points(col("end") - col("amount")).alias("start"),
        struct(_round_points(col("end")).alias("end"), "person").alias("stretch"),
    )

    interval_window = OrderedWindow(["sprint_name"], ["start", "gives", "stretch"])
    candidate_pairs = interval_window.running_max(
        interval_window.split(intervals) if is_skewed else intervals,
        giver=when(col("gives"), col("stretch")),
        taker=when(~col("gives"), col("stretch")),
    )
    return candidate_pairs.filter(
        (col("giver.end") > col("start")) & (col("taker.end") > col("start"))
    ).select(
        "sprint_name",
        col("giver.person").alias("from_person"),
        col("taker.person").alias("to_person"),
        _round_points(least("giver.end", "taker.end") - col("start")).alias("points"),
    )


def _round_points(points: Column) -> Column:
    return F.round(points, _HANDOVER_DECIMALS)
