"""Top-N, pagination and window operations that avoid processing a hot key in a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    format_string,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sprintgauge.operators.joins import join_on
from sprintgauge.sources.workspace import materialize

PAGE = "page"
SLICE = "_slice"
_COUNT_BUCKETS = 16_384
# Grouping and sorting use several hundred bytes of memory per row, regardless of shuffle compression.
_ROWS_PER_TASK = 250_000

Step = Callable[[DataFrame], DataFrame]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `position`.

    Spark applies a limit on row_number() both before and after the shuffle, so a hot key shuffles
    only `n` rows from each input partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(col("position") <= n)
    return top_rows.withColumn("position", col("position").cast("long"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, treating null as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def detect_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> Column | None:
    """Return a predicate matching all keys with more than roughly `max_rows` rows, or `None` if there are none.

    Rows are counted in a fixed number of hash buckets to minimize the shuffle. Hot keys are detected by
    comparing each bucket with the smallest one. The predicate also matches other keys in the same bucket.
    """
    return _measure_key_skew(df, keys, max_rows)[0]


def _measure_key_skew(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[Column | None, int, int]:
    """Return the `detect_hot_keys` predicate and the counts of matching and non-matching rows."""
    bucket = pmod(xxhash64(*keys), lit(_COUNT_BUCKETS))
    bucket_sizes = df.groupBy(bucket.alias("bucket")).count()
    total_count, min_size, candidate_buckets = bucket_sizes.agg(
        zeroifnull(F.sum("count")),
        when(count("*") == _COUNT_BUCKETS, F.min("count")).otherwise(0),
        collect_list(when(col("count") > max_rows, struct("bucket", "count"))),
    ).first()
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in candidate_buckets
        if size - min_size > max_rows
    }
    hot_count = sum(hot_buckets.values())
    return (
        bucket.isin(list(hot_buckets)) if hot_buckets else None,
        hot_count,
        total_count - hot_count,
    )


def _num_partitions_args(df: DataFrame, row_count: int) -> list[int]:
    """Return `[numPartitions]` to bound the rows per task when repartitioning, or `[]` to let Spark choose.

    By default, Spark coalesces partitions by compressed size and never exceeds the configured partition count.
    """
    num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    return (
        [max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)]
        if num_partitions > 1
        else []
    )


def group_by_page(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    page_size: int | None,
) -> GroupedData:
    """Group by key and, if `page_size` is set, by a `PAGE` of at most that many consecutive rows.

    Pagination bounds the size of arrays collected from each group without dropping any elements.
    """
    if page_size is None:
        return df.groupBy(*keys)
    window = OrderedWindow(keys, order_by)
    numbered = window.number(window.split(df), "_place")
    return numbered.groupBy(*keys, ceil(col("_place") / page_size).alias(PAGE))


def sum_across_pages(pages: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Replace `column` in a `group_by_page` aggregate with its total across all pages of the same key."""
    if PAGE not in pages.columns:
        return pages
    totals = pages.groupBy(*keys).agg(F.sum(column).alias(column))
    return join_on(pages.drop(column), totals, keys, nulls_match=True)


def page_suffix(df: DataFrame) -> Column:
    """Return a suffix such as ' (page 2)' for pages after the first, or an empty string otherwise."""
    if PAGE not in df.columns:
        return lit("")
    return when(col(PAGE) > 1, format_string(" (page %d)", PAGE)).otherwise("")


@dataclass(frozen=True)
class OrderedWindow:
    """Window functions partitioned by `keys`. `order` must have no ties within a key.

    If the input has a `SLICE` column, which must be non-decreasing in sort order, the slices are processed
    in parallel. Only aggregates and boundary rows are exchanged between a key's slices, and the results
    match those of a single window. Use `split` to add this column to any DataFrame.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def apply(
        self,
        df: DataFrame,
        transform: Step,
        max_rows: int,
        prefilter: Step = lambda df: df,
    ) -> DataFrame:
        """Apply `transform`, slicing only the hot keys. It must process each key independently.

        For all other keys, every window reuses one shuffle. `prefilter` runs first and may deduplicate ties.
        Hot key detection needs an extra scan, so `df` should be materialized. The same row counts set the
        number of partitions, so larger inputs produce more tasks rather than larger ones.
        """
        is_hot, hot_count, regular_count = _measure_key_skew(df, self.keys, max_rows)
        repartition_args = [*_num_partitions_args(df, regular_count), *self.keys]
        if is_hot is None:
            return transform(prefilter(df.repartition(*repartition_args)))
        regular_df = prefilter(df.filter(~is_hot).repartition(*repartition_args))
        sliced_df = self.split(prefilter(df.filter(is_hot)), hot_count)
        return transform(regular_df).unionByName(transform(sliced_df).drop(SLICE))

    def split(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        """Range-partition into slices of similar size. Checkpointing keeps boundaries stable across task retries.

        If `row_count` is provided, enough slices are created to bound the size of each.
        """
        partitioned = df.repartitionByRange(
            *_num_partitions_args(df, row_count), *self.keys, *self.order
        )
        return materialize(partitioned.withColumn(SLICE, spark_partition_id()))

    def shift(self, df: DataFrame, **columns: tuple[Column, int]) -> DataFrame:
        """Add lag/lead columns, each given as `(value, offset)`: -1 is the previous row and 1 is the next.

        Only rows near a slice boundary need values from another slice. A second window groups just these
        boundary rows by key, while interior rows stay partitioned by slice.
        """
        is_sliced = SLICE in df.columns
        local_window = Window.partitionBy(
            *self.keys, *([SLICE] if is_sliced else [])
        ).orderBy(*self.order)
        shifted = {
            name: lead(value, offset).over(local_window)
            for name, (value, offset) in columns.items()
        }
        if not is_sliced:
            return df.withColumns(shifted)

        def crosses_boundary(offset: int) -> Column:
            return lead(SLICE, offset).over(local_window).isNull()

        max_offset = max(abs(offset) for _, offset in columns.values())
        boundary_flags = {
            f"_outside_{name}": crosses_boundary(offset)
            for name, (_, offset) in columns.items()
        }
        interior_slice = when(
            ~crosses_boundary(-max_offset) & ~crosses_boundary(max_offset), col(SLICE)
        )
        boundary_window = Window.partitionBy(*self.keys, "_interior").orderBy(
            *self.order
        )
        corrected = {
            name: when(
                col(f"_outside_{name}"), lead(value, offset).over(boundary_window)
            ).otherwise(col(name))
            for name, (value, offset) in columns.items()
        }
        flagged_df = df.withColumns(
            {**shifted, **boundary_flags, "_interior": interior_slice}
        )
        return flagged_df.withColumns(corrected).drop("_interior", *boundary_flags)

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        if self.keys or SLICE not in df.columns:
            return self.running_sum(df, **{name: lit(1)})
        # Without partition keys there is only one count per slice, few enough to collect and inline as literals.
        slice_sizes = dict(df.groupBy(SLICE).count().collect())
        prefix_sums = accumulate(
            (
                slice_sizes.get(slice_id, 0)
                for slice_id in range(max(slice_sizes, default=0))
            ),
            initial=0,
        )
        offsets = expr(f"array({', '.join(map(str, prefix_sums))})").cast("array<long>")
        local_row_number = row_number().over(
            Window.partitionBy(SLICE).orderBy(*self.order)
        )
        return df.withColumn(name, offsets[col(SLICE)] + local_row_number)

    def running_sum(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add running sums of non-null values within each key, up to and including the current row."""
        return self._running(
            df, columns, F.sum, lambda carry, local_sum: zeroifnull(carry) + local_sum
        )

    def running_max(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add running maximums within each key, up to and including the current row."""
        return self._running(df, columns, F.max, greatest)

    def _running(
        self,
        df: DataFrame,
        columns: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        is_sliced = SLICE in df.columns
        partition_keys = [*self.keys, *([SLICE] if is_sliced else [])]
        running_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        local_df = df.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in columns.items()
            }
        )
        if not is_sliced:
            return local_df

        carry_names = {name: f"_carried_{name}" for name in columns}
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            df.groupBy(*partition_keys)
            .agg(*(aggregate(value).alias(name) for name, value in columns.items()))
            .select(
                *partition_keys,
                *(
                    aggregate(col(name)).over(prior_slices).alias(carry_names[name])
                    for name in columns
                ),
            )
        )
        return (
            join_on(local_df, offsets, partition_keys, nulls_match=True)
            .withColumns(
                {name: combine(col(carry_names[name]), col(name)) for name in columns}
            )
            .drop(*carry_names.values())
        )
