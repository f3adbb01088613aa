"""Persist trained models and their evaluation metrics."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from sprintgauge.sources.tables import StoredTable, VersionedFolder

log = logging.getLogger(__name__)

# Distributed floating-point sums vary slightly between runs, so predictions are rounded for reproducibility.
PREDICTION_DECIMALS = 4


class VersionedModelStore(VersionedFolder):
    """Versioned storage for a single model."""

    def save(self, model: PipelineModel) -> None:
        """Save a model as the current version."""
        self.add_version(model.save, replaces=True)

    def load(self) -> PipelineModel:
        """Load the latest model version."""
        if not (latest := self.latest()):
            raise FileNotFoundError(f"No model has been saved to {self.location}")
        return PipelineModel.load(latest.folder)


def constant_model(column: str, value: float) -> PipelineModel:
    """Build a fallback model that predicts a constant, for when training data is insufficient."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({value}) AS {column} FROM __THIS__"
            )
        ]
    )


def report_model_metrics(metrics_df: DataFrame, location: str) -> None:
    """Store and log one row with a `metric`, the number of `test_rows`, and the `model` and `baseline` scores."""
    table = StoredTable(metrics_df.sparkSession, location)
    table.replace(metrics_df.select("metric", "test_rows", "model", "baseline"))
    log.info("%s on %d test rows: model %s, baseline %s", *table.read().first())
