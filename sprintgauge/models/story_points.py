"""Predict story points for unestimated issues."""

from datetime import datetime, time, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    lit,
    ln,
    percentile_approx,
    transform,
    when,
)

from sprintgauge.functions.dates import timestamp_ntz_literal
from sprintgauge.functions.lists import coalesce_array
from sprintgauge.functions.text import extract_words
from sprintgauge.models.store import (
    PREDICTION_DECIMALS,
    VersionedModelStore,
    constant_model,
    report_model_metrics,
)
from sprintgauge.operators.snapshots import current_issues
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import materialize, resolve_output_folder


def story_point_estimator(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    test_from: datetime | None = None,
) -> DataFrame:
    """Predict story points for every issue, so that unestimated work need not be counted as zero.

    A ridge regression on issue tokens is trained on estimated issues created before `test_from`
    (by default the start of last month) and evaluated on later ones. The model is saved as
    `story_point_model` and its evaluation metrics as `story_point_quality`.
    """
    output = resolve_output_folder(spark, output)
    points = col("points")
    last_month_start = (settings.run_date.replace(day=1) - timedelta(days=1)).replace(
        day=1
    )
    in_test_period = col("created") >= timestamp_ntz_literal(
        test_from or datetime.combine(last_month_start, time())
    )
    issues_df = materialize(
        with_feature_tokens(current_issues(read_snapshots(spark, source), settings))
        .withColumn("points", when(points > 0, points))
        .withColumn(
            "split",
            when(points.isNull(), "score")
            .when(in_test_period, "test")
            .otherwise("train"),
        )
        .select("issue_key", "split", "points", "clues")
    )
    store = VersionedModelStore(spark, f"{output}/story_point_model")
    store.save(train_estimator(issues_df.filter(col("split") == "train")))
    scored_df = materialize(
        with_predicted_points(issues_df, store.load()).drop("clues")
    )
    report_model_metrics(_evaluate_model(scored_df), f"{output}/story_point_quality")
    return scored_df


def with_feature_tokens(issues_df: DataFrame) -> DataFrame:
    """Add `clues`, an array of word and category tokens, each prefixed with its source field name."""
    fields = {
        **{
            name: extract_words(col(name), 2)
            for name in ("summary", "description", "acceptance_criteria")
        },
        **{name: array(name) for name in ("issue_type", "priority")},
        **{name: coalesce_array(name) for name in ("labels", "component_s")},
    }
    return issues_df.withColumn(
        "clues",
        concat(*(_prefix_with_field(tokens, name) for name, tokens in fields.items())),
    )


def train_estimator(train_df: DataFrame) -> PipelineModel:
    """Fit a model to issues with feature tokens (`clues`) and positive `points`.

    The target is log-transformed because estimates scale multiplicatively. This also keeps a few large
    outliers from inflating predictions. Predictions are clipped to the range seen in training.
    """
    labelled_df = train_df.withColumn("label", ln("points"))
    min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return constant_model("log_points", min_label or 0.0)
    stages = [
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=2**16, binary=True
        ),
        LinearRegression(regParam=0.02, solver="l-bfgs", maxIter=20),
        SQLTransformer(
            statement=f"SELECT *, least(greatest(prediction, {min_label}), {max_label}) AS log_points FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def with_predicted_points(issues_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add strictly positive `predicted_points` to issues with feature tokens (`clues`)."""
    rounded_points = F.round(exp("log_points"), PREDICTION_DECIMALS)
    predicted_points = greatest(rounded_points, lit(10.0**-PREDICTION_DECIMALS))
    return model.transform(issues_df).select(
        *issues_df.columns, predicted_points.alias("predicted_points")
    )


def _prefix_with_field(tokens: Column, field_name: str) -> Column:
    return transform(
        array_distinct(tokens), lambda token: concat_ws(":", lit(field_name), token)
    )


def _evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Compute the test MAE of the model and of a baseline that always predicts the training median."""
    points = col("points")
    median = (
        scored_df.filter(col("split") == "train")
        .agg(percentile_approx(points, 0.5))
        .first()[0]
    )
    return scored_df.filter(col("split") == "test").agg(
        lit("mean absolute error").alias("metric"),
        count("*").alias("test_rows"),
        avg(F.abs(points - col("predicted_points"))).alias("model"),
        avg(F.abs(points - lit(median))).alias("baseline"),
    )
