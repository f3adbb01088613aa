"""Predict which issues will be unfinished at the end of a sprint."""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log2, struct, when

from sprintgauge.functions.cleaning import parse_points
from sprintgauge.functions.dates import elapsed_days, timestamp_ntz_literal
from sprintgauge.functions.measures import is_done
from sprintgauge.functions.text import coalesce_string
from sprintgauge.models.store import (
    PREDICTION_DECIMALS,
    VersionedModelStore,
    constant_model,
    report_model_metrics,
)
from sprintgauge.operators.snapshots import (
    ISSUE_SPRINT_KEY,
    SNAPSHOT_ORDER,
    scheduled_snapshots,
)
from sprintgauge.plans.links import DEPENDENCY_PATTERN
from sprintgauge.settings import DEFAULT_SETTINGS, Settings
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import materialize, resolve_output_folder

BASELINE_AUC = 0.5

_FIRST_SNAPSHOT_COLUMNS = (
    "project",
    "status",
    "priority",
    "issue_type",
    "story_points",
    "spill_over_count",
    "member_id",
    "created",
    "sprint_end_date",
)


def spillover_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    test_days: int = 28,
) -> DataFrame:
    """Predict each issue's risk of being unfinished at sprint end from its first snapshot in that sprint.

    A logistic regression is trained on sprints that ended more than `test_days` ago, evaluated on
    those that have ended since, and used to score active and future sprints. The model is saved as
    `spillover_risk_model` and its evaluation metrics as `spillover_risk_quality`.
    """
    output = resolve_output_folder(spark, output)
    features_df = materialize(
        build_risk_dataset(read_snapshots(spark, source), settings, test_days)
    )
    store = VersionedModelStore(spark, f"{output}/spillover_risk_model")
    store.save(train_risk_model(features_df.filter(col("split") == "train")))
    scored_df = materialize(
        with_risk(features_df, store.load()).select(
            *ISSUE_SPRINT_KEY, "split", "unfinished", "risk"
        )
    )
    report_model_metrics(
        _evaluate_model(scored_df.filter(col("split") == "test")),
        f"{output}/spillover_risk_quality",
    )
    return scored_df


def build_risk_dataset(
    snapshots_df: DataFrame, settings: Settings = DEFAULT_SETTINGS, test_days: int = 28
) -> DataFrame:
    """Build one row per issue and sprint, with features from its first snapshot and `split` and label from its last."""
    has_dependency = (
        coalesce_string(col("most_recent_comment"))
        .rlike(DEPENDENCY_PATTERN)
        .alias("waits")
    )
    sprint_end = col("last.sprint_end_date")
    as_of = timestamp_ntz_literal(settings.as_of)
    test_from = timestamp_ntz_literal(settings.as_of - timedelta(days=test_days))
    return (
        scheduled_snapshots(snapshots_df, settings)
        .groupBy(*ISSUE_SPRINT_KEY)
        .agg(
            F.min(
                struct(*SNAPSHOT_ORDER, *_FIRST_SNAPSHOT_COLUMNS, has_dependency)
            ).alias("first"),
            F.max(struct(*SNAPSHOT_ORDER, "sprint_end_date", "status")).alias("last"),
        )
        .filter(sprint_end.isNotNull())
        .select(
            *ISSUE_SPRINT_KEY,
            when(sprint_end < test_from, "train")
            .when(sprint_end <= as_of, "test")
            .otherwise("score")
            .alias("split"),
            when(
                sprint_end <= as_of, ~is_done(col("last.status"), settings.vocabulary)
            ).alias("unfinished"),
            *(
                coalesce_string(feature.cast("string")).alias(name)
                for name, feature in _categorical_features().items()
            ),
        )
    )


def train_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a model to labelled rows from `build_risk_dataset`. Feature hashing handles unseen categories."""
    if train_df.isEmpty():
        return constant_model("risk", BASELINE_AUC)
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()), outputCol="features", numFeatures=2**16
    )
    regression = LogisticRegression(regParam=0.0005, standardization=False, maxIter=25)
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumn("label", col("unfinished").cast("double"))
    )


def with_risk(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted `risk` to the output of `build_risk_dataset`."""
    scored_df = model.transform(features_df)
    risk = (
        col("risk")
        if "risk" in scored_df.columns
        else vector_to_array("probability")[1]
    )
    return scored_df.select(
        *features_df.columns, F.round(risk, PREDICTION_DECIMALS).alias("risk")
    )


def _categorical_features() -> dict[str, Column]:
    """Return the feature expressions by name. All are categorical to limit the influence of outliers."""
    first_snapshot = col("first")
    snapshot_time = first_snapshot["execution_timestamp"]
    return {
        **{
            name: first_snapshot[name]
            for name in ("project", "status", "priority", "issue_type", "waits")
        },
        "unassigned": first_snapshot["member_id"].isNull(),
        "size": _log_bucket(
            parse_points(first_snapshot["story_points"]), steps_per_doubling=2
        ),
        "spills": _log_bucket(first_snapshot["spill_over_count"], steps_per_doubling=2),
        "age": _log_bucket(elapsed_days(first_snapshot["created"], snapshot_time)),
        "days_left": _log_bucket(
            elapsed_days(snapshot_time, first_snapshot["sprint_end_date"])
        ),
    }


def _log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Bucket a value on a log scale, returning null for non-positive values."""
    return F.round(log2(value) * steps_per_doubling)


def _evaluate_model(test_df: DataFrame) -> DataFrame:
    labelled_df = test_df.withColumn("label", col("unfinished").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
    has_both_classes = F.min("label") < F.max("label")
    return labelled_df.agg(
        lit("area under ROC curve").alias("metric"),
        count("*").alias("test_rows"),
        when(has_both_classes, auc).alias("model"),
        lit(BASELINE_AUC).alias("baseline"),
    )
