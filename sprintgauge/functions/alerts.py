"""Workload alert rules for teams and members. A null load or capacity never triggers an alert."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, lit, struct, try_divide, when

from sprintgauge.settings import Thresholds

MEMBER_OVERLOADED = "member_overloaded"
ADVICE = {
    "overallocated": "Take work out of the sprint, or give the team more time.",
    "unused_capacity": "Give the team more work, or review its planned capacity.",
    MEMBER_OVERLOADED: "Hand some of this person's work to others.",
}


def team_alerts(load: Column, capacity: Column, thresholds: Thresholds) -> Column:
    """Return a team's alerts as an array of structs with `alert`, `gap_points` and `advice` fields."""

    def build_alert(name: str, condition: Column, gap: Column) -> Column:
        alert = struct(
            lit(name).alias("alert"),
            gap.alias("gap_points"),
            lit(ADVICE[name]).alias("advice"),
        )
        return when(condition, alert)

    overallocated = build_alert("overallocated", load > capacity, load - capacity)
    underallocated = build_alert(
        "unused_capacity",
        load < capacity * thresholds.team_underallocated,
        capacity - load,
    )
    return array_compact(array(overallocated, underallocated))


def is_overloaded(load: Column, capacity: Column, thresholds: Thresholds) -> Column:
    """Check whether a member's load exceeds their capacity times the overload threshold."""
    return load > capacity * thresholds.overload


def load_percent(load: Column, capacity: Column) -> Column:
    """Return load as a percentage of capacity, rounded to one decimal; null if capacity is zero or null."""
    return F.round(try_divide(load, capacity) * 100, 1)
