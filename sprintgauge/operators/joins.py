"""Join helpers that preserve parallelism when join keys are skewed."""

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, octet_length

from sprintgauge.sources.workspace import materialize

# Per-entry overhead of a broadcast hash table, excluding the key string.
_BYTES_PER_ENTRY = 64


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that qualifies for AQE skew join optimization.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join to an aggregate, or before one on the same key, meets
    neither condition and leaves a hot sprint or manager key in one task. Null-safe equality partitions on
    expressions derived from the keys, which no adjacent operator shares, so both conditions always hold.
    """
    if not nulls_match:
        right = right.filter(
            reduce(operator.and_, (col(key).isNotNull() for key in keys))
        )
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


class KeyList:
    """The distinct values of a text column, stored and measured, to filter other tables by.

    The planner sizes an aggregate by its input, and would shuffle the whole snapshot history to filter
    it by a short list of sprints. So the list is marked for broadcast if its measured size is within the
    session's `spark.sql.autoBroadcastJoinThreshold`. A longer list is joined by shuffle.
    """

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        self.values = materialize(
            df.select(column).filter(col(column).isNotNull()).distinct()
        )
        size_bytes = self.values.agg(
            F.sum(octet_length(column) + _BYTES_PER_ENTRY)
        ).first()[0]
        self.is_small = (size_bytes or 0) <= _broadcast_limit(df.sparkSession)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the list. A small list enables partition pruning on the key column."""
        if not self.is_small:
            return join_on(df, self.values, [self.column], "left_semi")
        # Dynamic partition pruning needs plain equality and a filter on the list; this filter matches every string.
        keys_df = self.values.select(col(self.column).alias("_listed")).filter(
            col("_listed") >= ""
        )
        return df.join(
            broadcast(keys_df), col(self.column) == col("_listed"), "left_semi"
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the list."""
        return join_on(
            df,
            broadcast(self.values) if self.is_small else self.values,
            [self.column],
            "left_anti",
        )


class LiteralKeyList(KeyList):
    """A caller-supplied key list. It filters with a literal predicate that can be pushed down to any source."""

    def __init__(self, spark: SparkSession, column: str, keys: Iterable[str]):
        self.column = column
        self.given = sorted(set(keys) - {None})
        self.is_small = True
        self.values = spark.range(1).select(
            explode(lit(self.given).cast("array<string>")).alias(column)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.column).isin(self.given))


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
