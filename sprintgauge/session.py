"""A Spark session tuned for these jobs. Any other session with adaptive query execution (AQE) also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because the streaming jobs' per-issue or per-snapshot state would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A mail run generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Loading the ICU case tables costs each new JVM several seconds on its first upper() or lower().
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("sprintgauge").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
