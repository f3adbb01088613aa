"""Produce daily forecasts of the points completed by the end of each sprint."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    percentile,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.models.store import PREDICTION_DECIMALS, report_model_metrics
from sprintgauge.operators.joins import join_on
from sprintgauge.plans.sprint_profile import sprint_calendar
from sprintgauge.plans.trends import sprint_burndown
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source
from sprintgauge.sources.tables import StoredTable
from sprintgauge.sources.workspace import materialize, resolve_output_folder

QUANTILES = {"predicted_points": 0.5, "low_points": 0.1, "high_points": 0.9}
# Number of buckets used to group sprint days by elapsed time and by completed work.
TIME_STEPS, PROGRESS_STEPS = 8, 5
MIN_DAYS_PER_SITUATION = 40


def sprint_outcome_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    test_days: int = 28,
) -> DataFrame:
    """Forecast a sprint's final completed points on each day before its last, with an 80% prediction interval.

    The model is a small lookup table: for each bucket of elapsed time and progress, it holds quantiles of the
    fraction of remaining work completed by sprint end. It is trained on sprints that ended more than `test_days`
    before the run and evaluated on those that ended since. The model is saved as `sprint_outcome_model`, and its
    error, along with that of a linear extrapolation baseline, as `sprint_outcome_quality`.
    """
    output = resolve_output_folder(spark, output)
    sprint_days_df = materialize(
        _build_forecast_dataset(spark, source, settings, test_days)
    )
    model_table = StoredTable(spark, f"{output}/sprint_outcome_model")
    model_table.replace(
        train_outcome_model(sprint_days_df.filter(col("split") == "train"))
    )
    forecasts_df = with_forecast(sprint_days_df, model_table.read())

    final_points = col("final_points")
    metrics_df = forecasts_df.filter(col("split") == "test").agg(
        lit("mean absolute error").alias("metric"),
        count("*").alias("test_rows"),
        avg(F.abs(final_points - col("predicted_points"))).alias("model"),
        avg(F.abs(final_points - col("done_points") / col("elapsed"))).alias(
            "baseline"
        ),
    )
    report_model_metrics(metrics_df, f"{output}/sprint_outcome_quality")
    return forecasts_df.select(
        "sprint_name", "day", "split", "done_points", final_points, *QUANTILES
    )


def train_outcome_model(train_df: DataFrame) -> DataFrame:
    """Compute completion ratio quantiles for each `situation` bucket with enough samples.

    Ratios are rounded to limit their cardinality, which keeps exact percentiles cheap on large inputs.
    """
    completion_ratio = F.round(
        (col("final_points") - col("done_points")) / _smoothed_remaining_points(), 3
    ).alias("share")
    return (
        train_df.select(explode(_situation_keys()).alias("situation"), completion_ratio)
        .groupBy("situation")
        .agg(
            percentile("share", list(QUANTILES.values())).alias("shares"),
            count("*").alias("days"),
        )
        .filter((col("days") >= MIN_DAYS_PER_SITUATION) | (col("situation") == "any"))
    )


def with_forecast(sprint_days_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the `QUANTILES` from each day's most specific matching bucket. An empty model predicts no further progress."""
    # Safe to collect: the model has at most one row per combination of time and progress buckets.
    model_json = model_df.agg(
        to_json(map_from_entries(collect_list(struct("situation", "shares"))))
    ).first()[0]
    quantile_lookup = from_json(lit(model_json), "map<string, array<double>>")
    ratios = get(
        array_compact(
            transform(
                _situation_keys(), lambda key: try_element_at(quantile_lookup, key)
            )
        ),
        0,
    )
    forecast_columns = {
        name: F.round(
            col("done_points")
            + zeroifnull(ratios[index]) * _smoothed_remaining_points(),
            PREDICTION_DECIMALS,
        )
        for index, name in enumerate(QUANTILES)
    }
    return sprint_days_df.withColumns(forecast_columns)


def _build_forecast_dataset(
    spark: SparkSession, source: Source, settings: Settings, test_days: int
) -> DataFrame:
    """Build one row per forecast day, with `split`, the sprint's `final_points` and its `elapsed` fraction of time."""
    burndown_df = sprint_burndown(spark, source, settings)
    burndown_df = materialize(
        burndown_df.withColumn(
            "done_points", col("scope_points") - col("remaining_points")
        )
    )
    outcomes_df = burndown_df.groupBy("sprint_name").agg(
        max_by("done_points", "day").alias("final_points")
    )
    start = col("sprint_start_date")
    end = col("sprint_end_date")
    has_ended = end <= timestamp_ntz_literal(settings.as_of)
    split = when(
        end < timestamp_ntz_literal(settings.as_of - timedelta(days=test_days)), "train"
    ).when(has_ended, "test")
    columns = {
        "split": split.otherwise("score"),
        "final_points": when(has_ended, col("final_points")),
        "elapsed": (datediff("day", start) + 1) / (datediff(end, start) + 1),
    }
    sprints_df = sprint_calendar(spark, source, settings).join(
        outcomes_df, "sprint_name"
    )
    return (
        join_on(burndown_df, sprints_df, ["sprint_name"])
        .filter(col("day") < end.cast("date"))
        .withColumns(columns)
    )


def _smoothed_remaining_points() -> Column:
    """Return the remaining points plus a smoothing term, since scope can grow even when no work remains."""
    return F.abs("remaining_points") + 0.1 * F.abs("scope_points") + 1


def _situation_keys() -> Column:
    """Return a sprint day's lookup keys, ordered from most to least specific."""
    time_key = concat_ws(" ", lit("time"), floor(col("elapsed") * TIME_STEPS))
    done_ratio = least(
        greatest(col("done_points") / col("scope_points"), lit(0)), lit(1)
    )
    progress_bucket = when(
        col("scope_points") > 0, ceil(done_ratio * PROGRESS_STEPS).cast("string")
    ).otherwise("none")
    return array(
        concat_ws(" ", time_key, lit("progress"), progress_bucket), time_key, lit("any")
    )
