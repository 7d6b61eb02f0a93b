"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    # Aggregate over an empty array. Unlike ``transform``, this does not deep-copy the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def count_less_than(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` in an ascending array of length up to ``max_size``.

    Uses binary search, so each row needs only O(log max_size) comparisons.
    """
    strides = [F.lit(1 << bit) for bit in reversed(range(max_size.bit_length()))]

    def search_step(count: Column, stride: Column) -> Column:
        element = F.get(sorted_array, count + stride - 1)
        return F.when(element < value, count + stride).otherwise(count)

    return F.aggregate(F.array(*strides), F.lit(0), search_step)
