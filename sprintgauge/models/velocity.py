"""Forecast each project's velocity for its next sprint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, max_by, when

from sprintgauge.models.store import PREDICTION_DECIMALS, report_model_metrics
from sprintgauge.operators.joins import join_on
from sprintgauge.plans.trends import velocity_trend
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source
from sprintgauge.sources.workspace import materialize, resolve_output_folder

MIN_SPRINTS = 4


def velocity_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Forecast the points each project will complete next sprint, as a check on its planned capacity.

    The forecast is a linearly weighted mean of all the project's sprints: sprint n has weight n, favouring recent ones.
    The backtest forecasts the last sprint from the preceding ones. Its error is saved as
    `velocity_forecast_quality`, along with that of a naive baseline that repeats the previous sprint's velocity.
    """
    sprint_number = col("sprint_number")
    history_df = materialize(velocity_trend(spark, source, settings))
    sprint_counts_df = (
        history_df.groupBy("project")
        .agg(F.max(sprint_number).alias("sprints"))
        .filter(col("sprints") >= MIN_SPRINTS)
    )
    forecasts_df = materialize(
        join_on(history_df, sprint_counts_df, ["project"])
        .groupBy("project", "sprints")
        .agg(
            max_by("sprint_name", sprint_number).alias("last_sprint"),
            max_by("velocity", sprint_number).alias("last_velocity"),
            _expected_velocity(
                when(sprint_number < col("sprints"), sprint_number)
            ).alias("backtest_velocity"),
            _expected_velocity(sprint_number).alias("next_velocity"),
            max_by("velocity_change", sprint_number).alias("last_change"),
        )
    )
    metrics_df = forecasts_df.agg(
        lit("mean absolute error").alias("metric"),
        count("*").alias("test_rows"),
        avg(F.abs(col("last_velocity") - col("backtest_velocity"))).alias("model"),
        avg(F.abs("last_change")).alias("baseline"),
    )
    report_model_metrics(
        metrics_df, f"{resolve_output_folder(spark, output)}/velocity_forecast_quality"
    )
    return forecasts_df.drop("last_change")


def _expected_velocity(weight: Column) -> Column:
    """Return an aggregate expression for weighted mean velocity, floored at 0. Rows with a null weight are ignored."""
    return greatest(
        F.round(F.sum(weight * col("velocity")) / F.sum(weight), PREDICTION_DECIMALS),
        lit(0.0),
    )
