"""Tests that models beat their baselines on held-out data, avoid target leakage, and are deterministic."""

import random
import string
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from sprintgauge.models.spillover_risk import spillover_risk_model
from sprintgauge.models.sprint_outcome import sprint_outcome_forecast
from sprintgauge.models.store import VersionedModelStore
from sprintgauge.models.story_points import story_point_estimator
from sprintgauge.models.themes import issue_theme_clusters, with_theme, with_words
from sprintgauge.models.velocity import velocity_forecast
from sprintgauge.sources.readers import read_snapshots
from sprintgauge.sources.tables import StoredTable
from tests.builders import make_snapshot
from tests.compare import collect_sorted_rows

LONG_AGO = datetime(2025, 3, 1)
LAST_WEEK = datetime(2025, 5, 1)


def reported_scores(spark, location):
    metrics = StoredTable(spark, location).read().first()
    return metrics.model, metrics.baseline


def test_risk_model_meets_auc_threshold_on_test_split(spark, sample, output):
    scored_pdf = spillover_risk_model(spark, sample, output=output).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert (scored_pdf.unfinished.isna() == (scored_pdf.split == "score")).all()

    test_pdf = scored_pdf[scored_pdf.split == "test"]
    unfinished = test_pdf.unfinished.astype(bool)
    auc = (test_pdf.risk.rank()[unfinished].mean() - (unfinished.sum() + 1) / 2) / (
        ~unfinished
    ).sum()
    assert len(test_pdf) >= 500
    assert auc >= 0.68
    assert reported_scores(spark, f"{output}/spillover_risk_quality") == pytest.approx(
        (auc, 0.5), abs=0.005
    )


def test_risk_model_has_no_leakage_from_later_snapshots_or_test_labels(spark, tables):
    def make_issue_history(key, end_date, priority, final_status):
        initial_snapshot = make_snapshot(
            key, 0, sprint_end_date=end_date, priority=priority
        )
        return [
            initial_snapshot,
            make_snapshot(
                key,
                1,
                sprint_end_date=end_date,
                status=final_status,
                priority="High",
                story_points=key[2:],
            ),
        ]

    snapshots = [
        row
        for n in range(10)
        for row in make_issue_history(f"A-{n}", LONG_AGO, "High", "Done")
    ]
    snapshots += [
        row
        for n in range(10)
        for row in make_issue_history(f"B-{n}", LONG_AGO, "Low", "Open")
    ]
    snapshots += make_issue_history(
        "T-1", LAST_WEEK, "unseen", "Done"
    ) + make_issue_history("T-90", LAST_WEEK, "also unseen", None)
    risks = dict(
        collect_sorted_rows(
            spillover_risk_model(spark, tables(issue_snapshots=snapshots)),
            "issue_key",
            "risk",
        )
    )
    assert risks["A-1"] < risks["T-1"] == risks["T-90"] < risks["B-1"]


@pytest.mark.parametrize(
    ("past", "risk"),
    [([], 0.5), ([make_snapshot("A-2", sprint_end_date=LONG_AGO, status="Done")], 0)],
)
def test_risk_model_handles_empty_or_single_class_training_data(
    spark, tables, past, risk
):
    result_df = spillover_risk_model(
        spark, tables(issue_snapshots=[make_snapshot(), *past])
    )
    assert collect_sorted_rows(result_df.where("split = 'score'"), "risk") == [(risk,)]


def test_story_point_estimator_beats_median_baseline_on_test_split(
    spark, sample, output
):
    issues_pdf = story_point_estimator(spark, sample, output=output).toPandas()
    assert (issues_pdf.predicted_points > 0).all()
    assert (issues_pdf.points.isna() == (issues_pdf.split == "score")).all()

    test_pdf = issues_pdf[issues_pdf.split == "test"]
    mae = (test_pdf.points - test_pdf.predicted_points).abs().mean()
    baseline_mae = (
        (test_pdf.points - issues_pdf[issues_pdf.split == "train"].points.median())
        .abs()
        .mean()
    )
    assert mae <= 0.9 * baseline_mae
    assert reported_scores(spark, f"{output}/story_point_quality") == pytest.approx(
        (mae, baseline_mae)
    )


def test_story_point_estimator_is_independent_of_test_labels_and_partitioning(
    spark, messy
):
    points_col = when(col("created") >= "2025-04-01", "77").otherwise(
        col("story_points")
    )
    modified_source = {
        "issue_snapshots": read_snapshots(spark, messy)
        .withColumn("story_points", points_col)
        .repartition(5)
    }
    original_df, modified_df = (
        story_point_estimator(spark, source) for source in (messy, modified_source)
    )
    assert collect_sorted_rows(
        original_df, "issue_key", "predicted_points"
    ) == collect_sorted_rows(modified_df, "issue_key", "predicted_points")


def test_story_point_estimator_handles_empty_training_data(spark, tables):
    result_df = story_point_estimator(
        spark, tables(issue_snapshots=[make_snapshot(story_points="0")])
    )
    assert collect_sorted_rows(result_df) == [("A-1", "score", None, 1.0)]


def test_velocity_forecast_beats_previous_sprint_baseline(spark, data_dir, output):
    forecasts_pdf = velocity_forecast(
        spark, data_dir / "sf0.1", output=output
    ).toPandas()
    mae, baseline_mae = reported_scores(spark, f"{output}/velocity_forecast_quality")
    assert len(forecasts_pdf) >= 100
    assert mae == pytest.approx(
        (forecasts_pdf.last_velocity - forecasts_pdf.backtest_velocity).abs().mean()
    )
    assert mae <= 0.95 * baseline_mae


def test_velocity_forecast_uses_all_sprints_and_backtest_holds_out_latest(
    spark, tables
):
    velocities = {
        "A": [2, 4, 6, 100],
        "B": [-1, -1, -1, -1],
        "short": [1, 2, 3],
        None: [1, 2, 3, 4],
    }
    velocities["long"] = [399, *[0] * 19]
    snapshots = [
        make_snapshot(
            f"{project}-{n}",
            project=project,
            sprint_name=f"S{n}",
            sprint_end_date=datetime(2025, 1, n),
            status="Done",
            story_points=str(points),
        )
        for project, history in velocities.items()
        for n, points in enumerate(history, 1)
    ]
    result_df = velocity_forecast(spark, tables(issue_snapshots=snapshots))
    assert collect_sorted_rows(result_df) == [
        ("A", 4, "S4", 100, 4.6667, 42.8),
        ("B", 4, "S4", -1, 0, 0),
        ("long", 20, "S20", 0, 2.1, 1.9),
    ]


def test_theme_clustering_matches_components_is_deterministic_and_assigns_new_issues(
    spark, sample, output, configure
):
    issues_pdf = (
        issue_theme_clusters(spark, sample, output)
        .toPandas()
        .set_index("issue_key")
        .sort_index()
    )
    assert issues_pdf.theme.between(0, 11).all()
    assert issues_pdf.theme_terms.map(len).between(1, 5).all()
    assert (
        pd.crosstab(issues_pdf.theme, issues_pdf.component).max(axis=1).sum()
        >= 0.4 * issues_pdf.component.count()
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_source = {
        "issue_snapshots": read_snapshots(spark, sample).repartition(5)
    }
    assert (
        dict(
            collect_sorted_rows(
                issue_theme_clusters(spark, repartitioned_source), "issue_key", "theme"
            )
        )
        == issues_pdf.theme.to_dict()
    )

    reference_issue = issues_pdf.iloc[0]
    new_issue_df = spark.createDataFrame(
        [(" ".join(reference_issue.theme_terms), None)],
        "summary string, description string",
    )
    model = VersionedModelStore(spark, f"{output}/issue_theme_model").load()
    assert (
        with_theme(with_words(new_issue_df), model).first().theme
        == reference_issue.theme
    )


@pytest.mark.parametrize(("summary", "terms"), [("1 + 1", []), ("Ledger", ["ledger"])])
def test_theme_clustering_handles_minimal_text(spark, tables, summary, terms):
    source = tables(
        issue_snapshots=[
            make_snapshot("A-1", summary=summary),
            make_snapshot("A-2", summary=""),
        ]
    )
    assert collect_sorted_rows(issue_theme_clusters(spark, source)) == [
        ("A-1", 0, terms, None)
    ]


def test_theme_clustering_separates_topics_with_skewed_vocabulary_sizes(spark, tables):
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(12_040)]
    topics = {
        "manual": (words[40:], 10),
        "first": (words[:20], 3),
        "second": (words[20:40], 3),
    }
    issues = [
        make_snapshot(f"{name}-{n}", summary=" ".join(vocabulary), component_s=[name])
        for name, (vocabulary, issue_count) in topics.items()
        for n in range(issue_count)
    ]
    clustered_df = issue_theme_clusters(spark, tables(issue_snapshots=issues), themes=3)
    themes = clustered_df.drop("issue_key").distinct().collect()
    assert len({row.theme for row in themes}) == len(themes) == 3
    assert all(
        len(set(row.theme_terms) & set(topics[row.component][0])) == 5 for row in themes
    )


def test_sprint_outcome_forecast_beats_run_rate_baseline_with_calibrated_intervals(
    spark, data_dir, output
):
    forecasts_pdf = sprint_outcome_forecast(
        spark, data_dir / "sf0.1", output=output
    ).toPandas()
    assert forecasts_pdf.predicted_points.between(
        forecasts_pdf.low_points, forecasts_pdf.high_points
    ).all()
    assert (forecasts_pdf.final_points.isna() == (forecasts_pdf.split == "score")).all()

    test_pdf = forecasts_pdf[forecasts_pdf.split == "test"]
    mae, baseline_mae = reported_scores(spark, f"{output}/sprint_outcome_quality")
    assert len(test_pdf) >= 2000
    assert mae == pytest.approx(
        (test_pdf.final_points - test_pdf.predicted_points).abs().mean()
    )
    assert mae <= 0.7 * baseline_mae
    assert (
        0.7
        <= test_pdf.final_points.between(
            test_pdf.low_points, test_pdf.high_points
        ).mean()
        <= 0.9
    )


def test_sprint_outcome_forecast_has_no_leakage_from_later_snapshots_or_test_labels(
    spark, tables
):
    def make_sprint_history(name, month, final_status):
        start = datetime(2025, month, 20)
        end = datetime(2025, month, 22)
        fields = {
            "sprint_name": name,
            "sprint_start_date": start,
            "sprint_end_date": end,
            "story_points": "10",
        }
        initial_snapshot = make_snapshot(execution_timestamp=start, **fields)
        return [
            initial_snapshot,
            make_snapshot(execution_timestamp=end, status=final_status, **fields),
        ]

    source = tables(
        issue_snapshots=[
            *make_sprint_history("past", 3, "Done"),
            *make_sprint_history("won", 4, "Done"),
            *make_sprint_history("lost", 4, "Open"),
        ]
    )
    test_df = sprint_outcome_forecast(spark, source).where("split = 'test'")
    expected_forecast = pytest.approx(10, abs=0.01)
    expected = [("lost", 0, expected_forecast)] * 2 + [
        ("won", 10, expected_forecast)
    ] * 2
    assert (
        collect_sorted_rows(test_df, "sprint_name", "final_points", "predicted_points")
        == expected
    )
