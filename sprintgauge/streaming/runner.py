"""Read input tables as streams and run streaming jobs over them."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sprintgauge.sources import files
from sprintgauge.sources.keyed_table import KeyedTable
from sprintgauge.sources.readers import (
    Source,
    TableSource,
    conform_to_schema,
    load,
    resolve_table_source,
    map_columns,
    read_table,
)
from sprintgauge.sources.schemas import SCHEMAS
from sprintgauge.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger options for a streaming job.

    Attributes:
        bytes_per_batch: maximum input size of a micro-batch, unless a single file is larger.
        min_batches: approximate minimum number of micro-batches for an `availableNow` run over a small folder
            or file, so that an interruption loses only part of the work.
        poll_interval: processing-time trigger interval, such as '1 minute'. If unset, the job stops once caught up.
    """

    bytes_per_batch: int = 16 * 2**30
    min_batches: int = 3
    poll_interval: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamJob:
    """A streaming job that stores its checkpoint and state tables in `<output>/<name>_work`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        name: str,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.work = f"{self.output}/{name}_work"
        self.options = options

    def read(self, source: Source, table: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of an input table as a stream, validated against the declared schema.

        A streaming DataFrame is used directly, and a folder or catalog table is monitored for new files. Any other
        source, such as a single file or a view, is replayed: each run processes the rows added since the last one.
        """
        table_source = resolve_table_source(self.spark, source, table)
        if (
            isinstance(table_source, TableSource)
            and (stream := self._open(table_source, SCHEMAS[table])) is not None
        ):
            table_source = map_columns(stream, table_source.column_map)
        if isinstance(table_source, DataFrame) and table_source.isStreaming:
            return conform_to_schema(table_source, table).select(*columns)
        return self._replay(read_table(self.spark, source, table).select(*columns))

    def run(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `write_batch` with each micro-batch's new or updated rows and a label that is stable across retries."""
        interval = self.options.poll_interval
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.work}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def mirror(self, aggregated_df: DataFrame, table: KeyedTable) -> None:
        """Run a streaming aggregation and upsert its results into a table."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            if label == table.log.latest_label():
                # Spark commits aggregation state only when a batch is consumed, so a retry must consume it too.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, label)

        self.run(aggregated_df, write_batch)

    def _open(
        self, source: TableSource, declared_schema: StructType
    ) -> DataFrame | None:
        """Open a source as a stream, or return `None` if it does not support streaming reads."""
        if source.format == "table":
            if self.spark.catalog.getTable(source.location).tableType in (
                "VIEW",
                "TEMPORARY",
            ):
                return None
            reader = self.spark.readStream.options(
                **source.options, maxBytesPerTrigger=self.options.bytes_per_batch
            )
            return reader.table(source.location)
        if source.location and files.is_folder(self.spark, source.location):
            return self._watch(source, load(self.spark, source, declared_schema).schema)
        return None

    def _watch(self, source: TableSource, schema: StructType) -> DataFrame:
        max_bytes = self.options.bytes_per_batch
        if not self.options.poll_interval:
            max_bytes = min(
                max_bytes,
                files.get_size_bytes(self.spark, source.location)
                // self.options.min_batches
                + 1,
            )
        reader = self.spark.readStream.format(source.format).schema(schema)
        return reader.options(**source.options, maxBytesPerTrigger=max_bytes).load(
            source.location
        )

    def _replay(self, df: DataFrame) -> DataFrame:
        """Append new source rows to a staging folder, split across several files, and stream from that folder."""
        if self.options.poll_interval:
            raise ValueError(
                "Only a folder, a catalog table or a streaming DataFrame can be polled for new rows"
            )
        staging_path = f"{self.work}/replay"
        if files.is_folder(self.spark, staging_path):
            df = df.exceptAll(
                self.spark.read.schema(df.schema).parquet(
                    files.escape_glob(staging_path)
                )
            )
        files.make_folder(self.spark, staging_path)
        if records_per_file := math.ceil(df.count() / self.options.min_batches):
            df.write.option("maxRecordsPerFile", records_per_file).parquet(
                staging_path, mode="append"
            )
        return self._watch(TableSource(staging_path), df.schema)
