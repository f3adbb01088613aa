"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Where that is unset, a single-machine session gets a temporary folder. A cluster must name one,
    because its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sprintgauge-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new unique path under the shared folder."""
    return (
        str(output) if output else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, to avoid recomputing a DataFrame that several downstream steps read."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new staging table in the shared folder and read it back.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, which
    multiplies with each join, whereas a table gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    location = resolve_output_folder(spark, None)
    rows.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
