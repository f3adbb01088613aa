"""Resolve report recipients, using ordered regex rules for sprints and the contacts table for managers."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    size,
    when,
)

from sprintgauge.functions.lists import coalesce_array
from sprintgauge.operators.capacity import planned_rows
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.snapshots import filter_non_empty
from sprintgauge.plans.metrics import read_active_sprint_inputs
from sprintgauge.plans.sprint_profile import sprint_calendar
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_table
from sprintgauge.sources.workspace import materialize

# Patterns are inlined as literals, so each is compiled once and no cross join is needed.
# Longer rule lists are applied in batches to bound the size of each query plan.
RULES_PER_PASS = 500


class RoutingRuleError(ValueError):
    """Raised when a routing rule's pattern is not a valid regular expression."""


def routing_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each routing rule's sprint matches and first matches, and flag unused, shadowed and silent rules."""
    rules = read_table(spark, source, "routing_rules")
    match_counts = (
        _match_sprints_to_rules(spark, source, rules)
        .select(
            explode("matching_rules").alias("rule_order"),
            array_min("matching_rules").alias("winner"),
        )
        .groupBy("rule_order")
        .agg(
            count("*").alias("matched_sprints"),
            count_if(col("rule_order") == col("winner")).alias("won_sprints"),
        )
    )
    rule_status = (
        when(col("matched_sprints") == 0, "unused")
        .when(col("won_sprints") == 0, "shadowed")
        .when(size("recipients") > 0, "live")
        .otherwise("silent")
    )
    rules_with_counts = rules.join(match_counts, "rule_order", "left").fillna(0)
    return rules_with_counts.select(*match_counts.columns, rule_status.alias("verdict"))


def unrouted_sprints(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sprints that match no routing rule. Reports for the active ones have no recipients."""
    sprint_matches = _match_sprints_to_rules(
        spark, source, read_table(spark, source, "routing_rules"), settings
    )
    return sprint_matches.filter(size("matching_rules") == 0).drop("matching_rules")


def contact_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return managers who should receive reports but have no address, or several, in the contacts table."""
    planned_df = planned_rows(
        *read_active_sprint_inputs(spark, source, settings), settings, same_manager=True
    )
    managers = planned_df.groupBy("manager").agg(
        count_distinct("sprint_name").alias("active_sprints")
    )
    address_counts = (
        read_table(spark, source, "contacts")
        .groupBy("manager")
        .agg(count_distinct(nullif("manager_email", lit(""))).alias("addresses"))
    )
    num_addresses = col("addresses")
    problem = (
        when(num_addresses.isNull(), "not_listed")
        .when(num_addresses == 0, "no_address")
        .when(num_addresses > 1, "several_addresses")
    )
    checked_managers = managers.join(address_counts, "manager", "left").withColumn(
        "problem", problem
    )
    return checked_managers.filter(col("problem").isNotNull()).fillna({"addresses": 0})


def with_routed_recipients(reports: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `recipients` from the first rule that matches the sprint name, or an empty array if none matches."""
    reports_with_rule = with_matching_rules(reports, rules).withColumn(
        "rule_order", array_min("matching_rules")
    )
    routed_reports = join_on(reports_with_rule, rules, ["rule_order"], "left")
    return routed_reports.select(
        *reports.columns, coalesce_array("recipients").alias("recipients")
    )


def with_manager_recipient(
    reports: DataFrame, contacts: DataFrame, fallback: str | None = None
) -> DataFrame:
    """Add `recipients`: the manager's first address in sort order, else `fallback`, else an empty array."""
    addresses = (
        filter_non_empty(contacts, "manager_email")
        .groupBy("manager")
        .agg(F.min("manager_email").alias("address"))
    )
    recipients = array_compact(array(coalesce("address", lit(fallback))))
    return join_on(reports, addresses, ["manager"], "left").select(
        *reports.columns, recipients.alias("recipients")
    )


def flatten_addresses(addresses: str | Iterable) -> list[str]:
    """Flatten arbitrarily nested lists of addresses, preserving order."""
    if isinstance(addresses, str):
        return [addresses]
    return [address for entry in addresses for address in flatten_addresses(entry)]


def with_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `matching_rules`: the `rule_order` of every rule that matches at the start of `sprint_name`."""
    df = df.withColumn("matching_rules", array().cast("array<long>"))
    rule_batches = batched(
        rules.select("rule_order", "pattern").toLocalIterator(), RULES_PER_PASS
    )
    for batch_index, rule_batch in enumerate(rule_batches):
        matches = concat(
            "matching_rules", _matching_rule_orders(rules.sparkSession, rule_batch)
        )
        df = (materialize(df) if batch_index else df).withColumn(
            "matching_rules", matches
        )
    return df


def _match_sprints_to_rules(
    spark: SparkSession,
    source: Source,
    rules: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    # Materialize the sprints first, or predicate pushdown evaluates filters on the matches for every snapshot.
    sprints = materialize(
        sprint_calendar(spark, source, settings).select(
            "sprint_name", "sprint_end_date", "active"
        )
    )
    return with_matching_rules(sprints, rules)


def _matching_rule_orders(spark: SparkSession, rules: Sequence[Row]) -> Column:
    for order, pattern in rules:
        try:
            spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise RoutingRuleError(
                f"Routing rule {order} has an invalid pattern: {pattern!r}"
            ) from error
    sprint_name = col("sprint_name")
    return array_compact(
        array(
            *(
                when(sprint_name.rlike(rf"\A(?:{pattern})"), order)
                for order, pattern in rules
            )
        )
    )
