"""Cluster issue text to identify recurring themes."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    log1p,
)

from sprintgauge.functions.text import extract_words
from sprintgauge.models.store import VersionedModelStore, constant_model
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import top_n_per_key
from sprintgauge.operators.snapshots import current_issues, filter_non_empty
from sprintgauge.sources.readers import Source, read_snapshots
from sprintgauge.sources.workspace import materialize, resolve_output_folder

MIN_WORD_LETTERS = 2
# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 2**16
TERMS_PER_THEME = 5
TRAINING_ROWS_PER_TASK = 200_000
MIN_TRAINING_TASKS = 8
SEED = 7

_WORD_FEATURE_EXPR = f"string(pmod(xxhash64(word), {NUM_FEATURES}))"


def issue_theme_clusters(
    spark: SparkSession, source: Source, output: str | None = None, themes: int = 12
) -> DataFrame:
    """Cluster the issues of all teams into themes by their summary and description.

    The model is saved as `issue_theme_model`, so that `with_theme` can assign themes to new issues. The
    component is included only to validate the clusters and is not used as a feature.
    """
    issues_df = materialize(
        with_words(
            filter_non_empty(current_issues(read_snapshots(spark, source)), "summary")
        ).select(
            "issue_key",
            "words",
            "echoed_words",
            get("component_s", 0).alias("component"),
        )
    )
    store = VersionedModelStore(
        spark, f"{resolve_output_folder(spark, output)}/issue_theme_model"
    )
    store.save(train_theme_model(issues_df, themes))
    return with_theme(issues_df, store.load()).select(
        "issue_key", "theme", "theme_terms", "component"
    )


def with_words(issues_df: DataFrame) -> DataFrame:
    """Tokenize summary and description, adding their union as `words` and their intersection as `echoed_words`."""
    token_arrays = [
        extract_words(col(name), MIN_WORD_LETTERS)
        for name in ("summary", "description")
    ]
    return issues_df.withColumns(
        {
            "words": array_union(*token_arrays),
            "echoed_words": array_intersect(*token_arrays),
        }
    )


def train_theme_model(issues_df: DataFrame, themes: int) -> PipelineModel:
    """Fit k-means to weighted bag-of-words vectors built from the output of `with_words`."""
    issue_count = issues_df.count()
    word_weights_df = materialize(_compute_word_weights(issues_df, issue_count))
    features_df = word_weights_df.groupBy(expr(_WORD_FEATURE_EXPR)).agg(
        F.sum(col("weight") * col("users")) / F.sum("users")
    )
    weights = {
        feature: round(weight, 9) for feature, weight in sorted(features_df.collect())
    }
    if not weights:
        return _append_terms_stage(constant_model("prediction", 0), [[]])
    stages = [
        SQLTransformer(
            statement=f"SELECT *, transform(words, word -> {_WORD_FEATURE_EXPR}) AS hashed FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(
            list(weights), inputCol="hashed", outputCol="present"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(list(weights.values())),
            inputCol="present",
            outputCol="weighted",
        ),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=themes, seed=SEED, maxIter=15),
    ]
    # K-means initialization depends on partitioning and row order, so repartition and sort by key for determinism.
    num_partitions = max(
        MIN_TRAINING_TASKS, math.ceil(issue_count / TRAINING_ROWS_PER_TASK)
    )
    model = Pipeline(stages=stages).fit(
        issues_df.repartition(num_partitions, "issue_key").sortWithinPartitions(
            "issue_key"
        )
    )
    return _append_terms_stage(
        model, _get_top_terms(model.transform(issues_df), word_weights_df, themes)
    )


def with_theme(issues_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest `theme` and its `theme_terms` to issues with `words`."""
    return model.transform(issues_df).select(*issues_df.columns, "theme", "theme_terms")


def _compute_word_weights(issues_df: DataFrame, issue_count: int) -> DataFrame:
    """Return each `word` with its `weight` and document frequency (`users`).

    Topic words tend to appear in both the summary and the description, while boilerplate does not. A word's
    inverse document frequency is therefore multiplied by the smoothed fraction of its issues that have it in both.
    """
    word_counts_df = (
        issues_df.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            count("*").alias("users"),
            count_if(array_contains("echoed_words", col("word"))).alias("echoes"),
        )
    )
    doc_freq = col("users")
    weight = log1p(issue_count / doc_freq) * (col("echoes") + 1) / (doc_freq + 10)
    return word_counts_df.select("word", doc_freq, weight.alias("weight"))


def _get_top_terms(
    clustered_df: DataFrame, word_weights_df: DataFrame, themes: int
) -> list[list[str]]:
    """Return the words with the highest total weight in each theme."""
    word_counts_df = (
        clustered_df.select("prediction", explode("words").alias("word"))
        .groupBy("prediction", "word")
        .count()
    )
    order_by = [desc(col("count") * col("weight")), "word"]
    top_terms_df = top_n_per_key(
        join_on(word_counts_df, word_weights_df, ["word"]),
        ["prediction"],
        order_by,
        TERMS_PER_THEME,
    )
    ranked_rows = sorted(
        top_terms_df.select("position", "prediction", "word").collect()
    )
    return [
        [row.word for row in ranked_rows if row.prediction == theme]
        for theme in range(themes)
    ]


def _append_terms_stage(
    model: PipelineModel, terms_by_theme: list[list[str]]
) -> PipelineModel:
    """Append a stage that labels each theme with its terms. Terms contain only letters, so they need no escaping."""
    arrays_sql = ", ".join(
        f"array({', '.join(map(repr, terms))})" for terms in terms_by_theme
    )
    terms_expr = (
        f"cast(array({arrays_sql})[int(prediction)] AS array<string>) AS theme_terms"
    )
    terms_stage = SQLTransformer(
        statement=f"SELECT *, int(prediction) AS theme, {terms_expr} FROM __THIS__"
    )
    return PipelineModel([*model.stages, terms_stage])
