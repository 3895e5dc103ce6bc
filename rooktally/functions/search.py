"""Binary search over sorted array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_sorted_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` in an ascending array by binary search. Null gives 0."""
    strides = F.lit([1 << bit for bit in range(max_size.bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        next_count = count + stride
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
