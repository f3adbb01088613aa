"""Split an ordered table into contiguous shards of roughly equal byte size.

A global running total would send the whole table through a single task. Instead, rows are range-partitioned,
the partition totals determine each partition's starting offset, and running totals are computed per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from sprintgauge.llm.corpus import text_or_empty
from sprintgauge.sources.workspace import stage


def record_size() -> Column:
    """Return the UTF-8 byte length of the text (0 if null), plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add or replace `size`, `shard` (zero-based) and `slot` (consecutive from 0 within each shard).

    Each row is assigned to the shard containing its byte midpoint, so a shard deviates from the target size by
    at most the largest row, and can be empty only next to a row larger than the target. `size` defaults to
    `record_size` and is clamped to at least 1. Null keys sort first. Ties are broken by a hash of the row
    content, and duplicate rows each get their own slot. An empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest(record_size() if size is None else size, lit(1)).cast("long")
    sort_columns = [
        *map(col, order_by),
        xxhash64(struct("*").cast("string")),
        monotonically_increasing_id(),
    ]
    sort_key = struct(
        *(column.alias(f"key_{index}") for index, column in enumerate(sort_columns))
    )
    keyed = df.select(
        struct("*").alias("row"), sort_key.alias("key"), size.alias("size")
    )
    # Range boundaries are sampled, so stage the result: totals and rows must use the same partitioning.
    partitioned = stage(
        keyed.repartitionByRange("key").withColumn("part", spark_partition_id())
    )

    partition_totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "part",
        zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doubled_midpoint = 2 * (
        col("bytes_before") + F.sum("size").over(running_window)
    ) - col("size")
    shard = call_function(
        "div", doubled_midpoint.cast("decimal(20,0)") * num_shards, 2 * col("all_bytes")
    )
    global_row_number = col("rows_before") + row_number().over(running_window)
    # Both broadcast tables are small: one row per partition and one row per shard, respectively.
    sharded = partitioned.join(broadcast(offsets), "part").withColumns(
        {"shard": shard.cast("int"), "number": global_row_number}
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    row = col("row").withField("size", col("size")).withField("shard", col("shard"))
    row = row.withField("slot", col("number") - col("first"))
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as Parquet files under `folder/shard=<n>`. The folder must not already exist.

    Rows are range-partitioned by shard and slot, so a large shard can be written by multiple tasks. Reading
    a shard's files in part-number order yields its rows in slot order.
    """
    partitioned = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(folder)
