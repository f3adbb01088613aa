"""An output table with one row per key, updated incrementally by writing only changed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from sprintgauge.operators.joins import KeyList
from sprintgauge.operators.ordering import first_per_key
from sprintgauge.sources.tables import VERSION_COLUMN, PartitionedTable

# Session config key for the bucket count of new tables. Existing tables keep their original count.
BUCKETS_CONF_KEY = "spark.sprintgauge.buckets"
DEFAULT_BUCKETS = 8
# Reading a bucket merges all of its writes, so a bucket is compacted once it exceeds this many.
MAX_LIVE_WRITES = 16

TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A merge-on-read changelog table. The current row per key is the first by `order`, then the latest written.

    Rows are hash-bucketed on the first key column, and a `scope` is a list of values for that column. An
    update reads, writes and compacts only the buckets that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[Column] = (),
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = schema.names
        self.keys = keys
        self.order = [*order, desc(VERSION_COLUMN)]
        log_schema = (
            StructType(list(schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("buckets", "integer")
            .add("bucket", "integer")
        )
        self.log = PartitionedTable(spark, location, log_schema, ["buckets", "bucket"])

    def read(self, scope: KeyList | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to a scope."""
        return self._current(self.read_unmerged(scope)).select(*self.columns)

    def read_unmerged(self, scope: KeyList | None = None) -> DataFrame:
        """Return the raw changelog rows, for callers that do their own deduplication."""
        partitions = self.log.partitions()
        if scope is None or not partitions:
            return self._rows_in(partitions.values())
        scope_buckets = (
            self._with_bucket(scope.values)
            .select(*self.log.partition_by)
            .distinct()
            .collect()
        )
        return scope.keep(
            self._rows_in(
                partitions.get(tuple(map(str, bucket)), []) for bucket in scope_buckets
            )
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update rows by key."""
        self._record(
            df.select(*self.columns, lit(False).alias(TOMBSTONE_COLUMN)), label
        )

    def reconcile(self, source_df: DataFrame, scope: KeyList, label: str = "") -> None:
        """Replace the rows in a scope with `source_df`, writing only the differences. Keys must not be null."""
        value_columns = [name for name in self.columns if name not in self.keys]
        old_df = self.read(scope).select(
            *self.keys, struct(*value_columns).alias("old")
        )
        new_df = source_df.select(*self.keys, struct(*value_columns).alias("new"))
        diff_df = old_df.join(new_df, list(self.keys), "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        self._record(
            diff_df.select(*self.keys, "new.*", isnull("new").alias(TOMBSTONE_COLUMN)),
            label,
        )

    def _record(self, changes_df: DataFrame, label: str) -> None:
        self._write(changes_df, [], label)
        partitions = self.log.partitions()
        if to_compact := {
            bucket: folders
            for bucket, folders in partitions.items()
            if len(folders) > MAX_LIVE_WRITES
        }:
            self._write(self._current(self._rows_in(to_compact.values())), to_compact)

    def _write(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[Sequence[str]],
        label: str = "",
    ) -> None:
        self.log.replace_partitions(
            self._with_bucket(df).hint("rebalance", "bucket"),
            replaced_partitions,
            label,
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        configured_buckets = self.log.spark.conf.get(
            BUCKETS_CONF_KEY, str(DEFAULT_BUCKETS)
        )
        num_buckets = lit(
            int(next((count for count, _ in self.log.partitions()), configured_buckets))
        )
        return df.withColumns(
            {
                "buckets": num_buckets,
                "bucket": pmod(xxhash64(self.keys[0]), num_buckets),
            }
        )

    def _rows_in(self, buckets: Iterable[list[str]]) -> DataFrame:
        return self.log.read_folders(
            [folder for folders in buckets for folder in folders]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self.order).filter(~col(TOMBSTONE_COLUMN))
