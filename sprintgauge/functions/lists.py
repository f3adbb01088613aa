"""Helpers for aggregating rows into ordered arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct


def collect_ordered_list(item: Column, order_by: Sequence[Column | str]) -> Column:
    """Collect a group's items, including nulls, into an array sorted by `order_by` ascending, nulls first.

    The whole array is held in a single row, so use this only when the array itself is the result, and
    reduce the input to one row per element first.
    """
    entries = sort_array(
        collect_list(struct(struct(*order_by).alias("place"), item.alias("item")))
    )
    return entries["item"]


def coalesce_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())
