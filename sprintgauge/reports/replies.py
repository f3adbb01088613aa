"""Parse raw language model responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    lit,
    try_variant_get,
    when,
)

from sprintgauge.functions.cleaning import strip
from sprintgauge.functions.json_values import json_type, parse_object
from sprintgauge.functions.text import coalesce_string, extract_tag_content
from sprintgauge.operators.ordering import first_per_key
from sprintgauge.sources.readers import Source, read_table

REPORT_KEYS = ("report_kind", "report_key")

# HTTP success codes, the tag that wraps the commentary, and the fallback text when no reply is usable.
SUCCESS_STATUSES = (200, 201)
COMMENTARY_TAG = "html_output"
FALLBACK_INSIGHTS = "AI insights unavailable at this time."


def model_reply_insights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report's commentary from its latest recorded reply, or fallback text if that reply is unusable."""
    return get_latest_insights(read_table(spark, source, "model_replies"))


def with_recorded_insights(reports: DataFrame, source: Source) -> DataFrame:
    """Add `usable`, `answer` and `insights` from the recorded replies. All pages of a report share its commentary."""
    recorded_insights = model_reply_insights(
        reports.sparkSession, source
    ).withColumnRenamed("report_key", "first_page_key")
    reports_with_insights = reports.join(
        recorded_insights, ["report_kind", "first_page_key"], "left"
    )
    return reports_with_insights.fillna(
        {"usable": False, "insights": FALLBACK_INSIGHTS}
    )


def get_latest_insights(replies: DataFrame) -> DataFrame:
    """Return one row per report with the `answer` from its latest reply and the `insights` to display.

    The model is prompted to wrap its commentary in `COMMENTARY_TAG`; if the tags are missing, the full answer is used.
    """
    keyed_replies = replies.filter(col("report_key").isNotNull())
    latest_replies = with_answer(
        first_per_key(
            keyed_replies, REPORT_KEYS, [desc("received_at"), desc("reply_id")]
        )
    )
    answer = col("answer")
    insights = coalesce(
        strip(extract_tag_content(answer, COMMENTARY_TAG)),
        answer,
        lit(FALLBACK_INSIGHTS),
    )
    return latest_replies.select(
        *REPORT_KEYS, "reply_id", "usable", answer, insights.alias("insights")
    )


def with_answer(replies: DataFrame) -> DataFrame:
    """Add a `usable` flag and, for usable replies, the parsed `answer` (empty if the body has no text answer)."""
    response = col("_body.response")
    is_well_formed = col("_body").isNotNull() & (
        response.isNull() | (json_type(response) == "OBJECT")
    )
    is_string = json_type(try_variant_get(response, "$.answer", "variant")) == "STRING"
    answer_text = coalesce_string(
        when(
            is_string,
            from_json("body", "response struct<answer: string>")["response"]["answer"],
        )
    )
    return (
        replies.withColumn("_body", parse_object(col("body"), "response variant"))
        .withColumn("usable", call_succeeded() & is_well_formed)
        .withColumn("answer", when(col("usable"), answer_text))
        .drop("_body")
    )


def call_succeeded() -> Column:
    """Return whether a reply's HTTP status indicates success. The result is never null."""
    return coalesce(col("status").isin(*SUCCESS_STATUSES), lit(False))
