"""Grouped and global aggregates.

All of them use partial (map-side) aggregation before the shuffle, so a hot key costs no more
than a rare one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, NumericType, StructField

from rooktally.columns import ColumnRef, get_column, get_field
from rooktally.functions.ratios import truncating_divide

_AGGREGATE_FUNCTIONS = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "avg": F.avg,
    "count": F.count,
}


def aggregate(
    df: DataFrame,
    column: ColumnRef,
    *functions: str,
    by: Sequence[ColumnRef] = (),
    count_rows: bool = False,
) -> DataFrame:
    """Apply ``min``, ``max``, ``sum``, ``avg`` or ``count`` to the non-null values of a column.

    The result has the ``by`` columns, ``row_count`` if ``count_rows`` is set, and one column per
    function, named like ``sum_x``. Without ``by`` it has exactly one row. Integer sums are 64-bit.
    The mean of an integer column keeps the column's type and is truncated toward zero. Non-numeric
    columns only support ``count``.
    """
    field = get_field(df, column)
    values = get_column(df, column)
    agg_exprs = [
        _apply_aggregate(name, field, values).alias(f"{name}_{field.name}")
        for name in functions
    ]
    if count_rows:
        agg_exprs.insert(0, F.count("*").alias("row_count"))
    return df.groupBy(*[get_column(df, key) for key in by]).agg(*agg_exprs)


def _apply_aggregate(function: str, field: StructField, values: Column) -> Column:
    if function not in _AGGREGATE_FUNCTIONS:
        raise ValueError(
            f"unknown aggregate {function!r}; use one of {', '.join(_AGGREGATE_FUNCTIONS)}"
        )
    if function != "count" and not isinstance(field.dataType, NumericType):
        raise TypeError(
            f"{field.simpleString()} can only be counted, {function} needs numbers"
        )
    if function == "avg" and isinstance(field.dataType, LongType):
        decimal_sum = F.sum(values.cast("decimal(28, 0)"))
        return truncating_divide(decimal_sum, F.count(values))
    if function == "avg" and isinstance(field.dataType, IntegralType):
        return integer_mean(values).cast(field.dataType)
    return _AGGREGATE_FUNCTIONS[function](values)


def integer_mean(values: Column) -> Column:
    """Return the exact mean of 32-bit integers, truncated toward zero.

    Summing a few billion values can overflow 64 bits, and a decimal sum is much slower. Instead,
    the high and low 16-bit halves are summed separately and divided using long division.
    """
    count = F.nullif(F.count(values), F.lit(0))
    high_sum = F.sum(F.shiftright(values, 16))
    low_sum = F.sum(values.bitwiseAND(0xFFFF))
    low_dividend = F.shiftleft(high_sum % count, 16) + low_sum
    remainder = F.pmod(low_dividend, count)
    high_quotient = F.call_function("div", high_sum, count)
    floor_mean = F.shiftleft(high_quotient, 16) + F.call_function(
        "div", low_dividend - remainder, count
    )
    return F.when((floor_mean < 0) & (remainder > 0), floor_mean + 1).otherwise(
        floor_mean
    )


def count_by(
    df: DataFrame, keys: Sequence[ColumnRef], name: str = "row_count"
) -> DataFrame:
    """Count the rows per simple or composite key. Null keys form their own group."""
    return df.groupBy(*[get_column(df, key) for key in keys]).agg(
        F.count("*").alias(name)
    )


def count_categories(
    df: DataFrame, keys: Sequence[str], category_col: str, columns: Mapping[str, Any]
) -> DataFrame:
    """Count the rows per key, with one output column for each listed value of ``category_col``.

    ``columns`` maps each output column name to the category value it counts. Unlike a pivot, this
    needs only one shuffle and returns 0 for values that do not occur.
    """
    category = F.col(category_col)
    counts = [
        F.count_if(category.eqNullSafe(value)).alias(name)
        for name, value in columns.items()
    ]
    return df.groupBy(*keys).agg(*counts)
