"""Render reports as HTML using column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from sprintgauge.functions.alerts import (
    ADVICE,
    MEMBER_OVERLOADED,
    is_overloaded,
    load_percent,
    team_alerts,
)
from sprintgauge.functions.dates import format_report_period
from sprintgauge.functions.measures import WORK_MIX_COLUMNS, bar_width
from sprintgauge.functions.text import (
    display_name,
    escape_html,
    fill_template,
    first_name,
    format_fixed_point,
)
from sprintgauge.operators import workload
from sprintgauge.operators.joins import union_all
from sprintgauge.reports.contexts import MANAGER, REPORT_KINDS, build_reports
from sprintgauge.reports.replies import REPORT_KEYS, with_recorded_insights
from sprintgauge.reports.templates import read_template_file
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source

# Tag allowlist for commentary: basic formatting, with an optional inline style that cannot load resources.
_ALLOWED_TAG_PATTERN = (
    r"(?i)</?(?:b|br|div|em|h[1-6]|i|li|ol|p|section|span|strong|ul)"
    r"""(?: style="[\w\s#%,.:;'-]*+")? ?/?>"""
)


def report_pages(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    trust_model_html: bool = False,
) -> DataFrame:
    """Render an HTML page for every report on the active sprints, using recorded model commentary."""
    reports = union_all(build_reports(spark, source, REPORT_KINDS, settings))
    reports_with_insights = with_recorded_insights(reports, source)
    return with_html_page(reports_with_insights, settings, trust_model_html).select(
        *REPORT_KEYS, "html"
    )


def with_observations(
    reports: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `observations`: team alerts followed by one alert per overloaded member, in card order."""

    def build_observation(alert: Column, name: Column, percent: Column) -> Column:
        name = name.cast("string").alias("display_name")
        percent = percent.cast("double").alias("load_percent")
        return struct(alert.alias("alert"), name, percent)

    def build_member_observation(card: Column) -> Column:
        load_columns = card["assigned_points"], card["individual_capacity"]
        observation = build_observation(
            lit(MEMBER_OVERLOADED),
            display_name(card["assignee_name"]),
            load_percent(*load_columns),
        )
        return when(is_overloaded(*load_columns, settings.thresholds), observation)

    alerts = team_alerts(
        col("assigned_points"), col("team_capacity"), settings.thresholds
    )
    team_observations = transform(
        alerts,
        lambda team_alert: build_observation(team_alert["alert"], lit(None), lit(None)),
    )
    member_observations = array_compact(
        transform("team_members", build_member_observation)
    )
    return reports.withColumn(
        "observations", concat(team_observations, member_observations)
    )


def with_html_page(
    reports: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    trust_model_html: bool = False,
) -> DataFrame:
    """Add `period` and `html` to reports. Each page includes the report's `observations` and `insights`, if any.

    All data is HTML-escaped. Commentary keeps its markup if it contains only allowlisted formatting tags;
    otherwise it is escaped in full, unless `trust_model_html` is set.
    """
    insights = col("insights")
    manager = col("manager")
    spans_sprints = col("report_kind") == MANAGER
    allow_markup = lit(trust_model_html) | ~regexp_replace(
        insights, _ALLOWED_TAG_PATTERN, ""
    ).contains("<")
    template_values = {
        **{
            name: col(name).cast("string")
            for name in (*workload.COUNT_COLUMNS, *WORK_MIX_COLUMNS)
        },
        **{
            name: _format_number(col(name))
            for name in (*workload.LOAD_COLUMNS, "team_completion_rate")
        },
        "title": escape_html(concat_ws(" - ", "sprint_name", manager)),
        "period": col("period"),
        "greeting": concat(lit("Hello "), escape_html(first_name(manager)), lit("!")),
        "utilization": _format_number(col("team_capacity_utilization"), unit="%"),
        "bar_width": _format_bar_width(col("team_capacity_utilization")),
        "capacity_sentence": col("capacity_insight.sentence"),
        "scope_creep": concat(
            lit("<br>Added late: "), col("scope_creep").cast("string")
        ),
        "cards": _render_member_cards(col("team_members"), spans_sprints),
        "observations": (
            _render_observations(col("observations"))
            if "observations" in reports.columns
            else lit("")
        ),
        "insights": _render_section(
            "Insights",
            "div",
            when(allow_markup, insights).otherwise(escape_html(insights)),
        ),
    }
    period = when(
        ~spans_sprints,
        format_report_period(col("sprint_start_date"), col("sprint_end_date")),
    )
    return (
        workload.with_capacity_insight(reports, settings)
        .withColumn("period", period)
        .withColumn(
            "html", fill_template(read_template_file("page.html"), template_values)
        )
        .drop("capacity_insight")
    )


def _render_member_cards(members: Column, show_sprint_name: Column) -> Column:
    """Render member cards as HTML table rows, two cards per row."""

    def render_cell(card: Column, index: Column) -> Column:
        template_values = {
            **{name: escape_html(card[name]) for name in ("assignee_name", "email")},
            **{
                name: _format_number(card[name])
                for name in (
                    "individual_capacity",
                    "assigned_points",
                    "completion_rate",
                )
            },
            "band": card["band"],
            "sprint": when(
                show_sprint_name, concat(lit("<br>"), escape_html(card["sprint_name"]))
            ),
            "bar_width": _format_bar_width(card["completion_rate"]),
        }
        is_row_start = index % 2 == 0
        is_last = index == size(members) - 1
        html = fill_template(read_template_file("card.html"), template_values)
        return concat_ws(
            "",
            when(is_row_start, "<tr>"),
            html,
            when(~is_row_start | is_last, "</tr>\n"),
        )

    return array_join(transform(members, render_cell), "")


def _render_observations(observations: Column) -> Column:
    def render_item(observation: Column) -> Column:
        alert = observation["alert"]
        percent = concat(
            format_fixed_point(observation["load_percent"], 1), lit("% of capacity")
        )
        label = concat_ws(
            ", ",
            translate(alert, "_", " "),
            escape_html(observation["display_name"]),
            percent,
        )
        advice = coalesce(*(when(alert == name, text) for name, text in ADVICE.items()))
        return format_string("<li><b>%s:</b> %s</li>", label, advice)

    items = when(
        size(observations) > 0, array_join(transform(observations, render_item), "\n")
    )
    return _render_section("Observations", "ul", items)


def _render_section(heading: str, tag: str, content: Column) -> Column:
    """Render a page section with a heading, or return null if `content` is null."""
    return concat(lit(f"<h2>{heading}</h2>\n<{tag}>"), content, lit(f"</{tag}>"))


def _format_number(number: Column, unit: str = "") -> Column:
    return coalesce(concat(format_fixed_point(number, 2), lit(unit)), lit("n/a"))


def _format_bar_width(percent: Column) -> Column:
    return format_fixed_point(greatest(bar_width(percent), lit(0.0)), 2)
