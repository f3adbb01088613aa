"""Array expressions that are not built into Spark."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at each use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums of an array, or its inclusive scan under any other associative `combine`.

    Runs log2(n) passes, doubling the stride each time. Appending the totals one by one would instead
    copy the array n times.
    """

    def apply_scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, apply_scan_step)

    return let(values, scan)
