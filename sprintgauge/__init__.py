"""Sprint delivery and team capacity analytics on PySpark."""

from sprintgauge.session import build_session
from sprintgauge.settings import Generation, Settings, Thresholds, Vocabulary
from sprintgauge.sources.readers import SchemaError, TableSource

__all__ = [
    "Generation",
    "SchemaError",
    "Settings",
    "TableSource",
    "Thresholds",
    "Vocabulary",
    "build_session",
]
