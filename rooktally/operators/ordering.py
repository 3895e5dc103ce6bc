"""Sorting, row numbering and running totals that avoid moving all data to a single partition.

An unpartitioned window would do exactly that. Instead, rows are range-partitioned into *slices*:
contiguous, roughly equal-sized ranges of the sort order. Each slice is processed independently, and
per-slice aggregates supply the offsets from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import add
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooktally.columns import (
    ColumnRef,
    with_positional_names,
    get_column_index,
    deduplicate_names,
)
from rooktally.functions.search import search_sorted_right
from rooktally.operators import skew
from rooktally.operators.sizing import get_shuffle_partitions
from rooktally.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"

SortKeys = Sequence[Column | str]

# Number of low bits in monotonically_increasing_id holding the 0-based index within a partition.
_ROW_INDEX_BITS = 33


def sort_rows(
    df: DataFrame,
    column: ColumnRef,
    ascending: bool = True,
    ties: Sequence[ColumnRef] = (),
) -> DataFrame:
    """Sort by ``column`` with nulls last, then by ``ties`` ascending, and add ``position``."""
    positional_df = with_positional_names(df)
    key, *tiebreakers = (
        positional_df[get_column_index(df, ref)] for ref in (column, *ties)
    )
    primary_order = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    return with_position(positional_df, [primary_order, *tiebreakers]).toDF(
        *deduplicate_names(["position", *df.columns])
    )


def partition_by_slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``SLICE_COLUMN`` based on ascending ``order_by``, and repartition by it.

    Only a sample is range-partitioned, to find the slice boundaries. Each row then looks up its
    slice and is shuffled once, ready for windows and aggregations partitioned by slice.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumn(
        "_key", F.struct(*order_by, F.spark_partition_id().alias("_origin"))
    )
    sample_df = keyed_df.select("_key").sample(fraction=skew.SAMPLE_FRACTION, seed=0)
    # Without an explicit partition count, AQE would coalesce these small partitions.
    partitioned_df = sample_df.repartitionByRange(num_slices, "_key").withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    min_keys_df = partitioned_df.groupBy(SLICE_COLUMN).agg(F.min("_key").alias("_key"))
    bounds_df = checkpoint(
        min_keys_df.where(F.col(SLICE_COLUMN) > 0).agg(
            F.sort_array(F.collect_list("_key"))
        )
    )
    slice_id = search_sorted_right(F.col("_starts"), F.col("_key"), num_slices)
    sliced_df = keyed_df.withColumn("_starts", bounds_df.scalar()).withColumn(
        SLICE_COLUMN, slice_id
    )
    return sliced_df.drop("_key", "_starts").repartitionById(num_slices, SLICE_COLUMN)


def _range_partition(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and store the partition ID in ``SLICE_COLUMN``.

    Ties are broken by source partition ID, so even a very large group of equal rows is split
    across slices, and the split is deterministic across task retries.
    """
    tagged_df = df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    return tagged_df.repartitionByRange(*order_by, SLICE_COLUMN).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_position(
    df: DataFrame, order_by: SortKeys, output_col: str = "position"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based row number column.

    The rows are shuffled once and then checkpointed, so the slice sizes used to compute the row
    numbers remain valid every time the result is read.
    """
    row_index = F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    sliced_df = checkpoint(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_index", row_index)
    )
    slice_sizes = _aggregate_slices(sliced_df, {"size": F.count("*")})["size"]
    offsets = list(accumulate((size or 0 for size in slice_sizes), initial=1))
    position = _lookup_by_slice(offsets, "bigint") + F.col("_row_index")
    return sliced_df.select(position.alias(output_col), *df.columns)


class RunningAggregate(NamedTuple):
    """A cumulative ``sum``, ``min`` or ``max`` of a column, including the current row."""

    function: Literal["sum", "min", "max"]
    column: str


class RunningTotals(NamedTuple):
    """A DataFrame with running totals, and the final value of each total."""

    rows: DataFrame
    final: dict[str, Any]


class _RunningFunction(NamedTuple):
    """An aggregate function and how to merge its partial results, as values and as columns."""

    aggregate: Callable[[str], Column]
    merge_values: Callable[[Any, Any], Any]
    merge_columns: Callable[[Column, Column], Column]

    def totals(self, values: Sequence[Any]) -> list[Any]:
        """Return the running total before each value and after the last, ignoring ``None``."""
        totals = [None]
        for value in values:
            non_null = [x for x in (totals[-1], value) if x is not None]
            totals.append(reduce(self.merge_values, non_null) if non_null else None)
        return totals


_RUNNING_FUNCTIONS = {
    "sum": _RunningFunction(F.sum, add, lambda a, b: F.coalesce(a + b, a, b)),
    "min": _RunningFunction(F.min, min, F.least),
    "max": _RunningFunction(F.max, max, F.greatest),
}


def with_running_totals(
    df: DataFrame, order_by: SortKeys, totals: Mapping[str, RunningAggregate]
) -> RunningTotals:
    """Sort ``df`` by ``order_by`` and add a running aggregate column for each of ``totals``.

    As in SQL, nulls are ignored and a total is null until the first non-null value.
    """
    functions = {
        name: _RUNNING_FUNCTIONS[total.function] for name, total in totals.items()
    }
    aggregates = {
        name: functions[name].aggregate(total.column) for name, total in totals.items()
    }
    sliced_df = checkpoint(_range_partition(df, order_by))
    slice_totals = _aggregate_slices(sliced_df, aggregates)

    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Partitioning by slice ID keeps each slice in its own partition and preserves slice order.
    num_slices = max(map(len, slice_totals.values()))
    windowed_df = sliced_df.repartitionById(num_slices, SLICE_COLUMN).withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )

    merged_cols, final_totals = {}, {}
    for name, function in functions.items():
        *prefix_totals, final_totals[name] = function.totals(slice_totals[name])
        prefix_total = _lookup_by_slice(
            prefix_totals, windowed_df.schema[name].dataType.simpleString()
        )
        merged_cols[name] = function.merge_columns(prefix_total, F.col(name))
    return RunningTotals(
        windowed_df.withColumns(merged_cols).drop(SLICE_COLUMN), final_totals
    )


def rank_by_count(counts_df: DataFrame, count_col: str, tie: str) -> DataFrame:
    """Rank rows by descending ``count_col``, using the ``tie`` column as a tiebreaker.

    Adds a 1-based ``position``, the ``total`` of all counts, each row's ``percent`` of that total,
    and the ``cumulative_percent`` up to and including the row.
    """
    ranked_df, final_totals = with_running_totals(
        counts_df.withColumn("position", F.lit(1)),
        [F.desc(count_col), tie],
        {
            "position": RunningAggregate("sum", "position"),
            "so_far": RunningAggregate("sum", count_col),
        },
    )
    total = F.lit(final_totals["so_far"]).cast("bigint")
    return ranked_df.select(
        "position",
        *counts_df.columns,
        total.alias("total"),
        (F.col(count_col) * 100.0 / total).alias("percent"),
        (F.col("so_far") * 100.0 / total).alias("cumulative_percent"),
    )


def _aggregate_slices(
    sliced_df: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, list]:
    """Collect each aggregate as a list indexed by slice ID, with ``None`` for empty slices."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    by_slice = {
        row[SLICE_COLUMN]: row
        for row in sliced_df.groupBy(SLICE_COLUMN).agg(*agg_exprs).collect()
    }
    slice_ids = range(max(by_slice, default=0) + 1)
    return {
        name: [by_slice[i][name] if i in by_slice else None for i in slice_ids]
        for name in aggregates
    }


def _lookup_by_slice(values: Sequence[Any], data_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{data_type}>")[F.col(SLICE_COLUMN)]


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortKeys,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. Each group's rows are contiguous and sorted.

    Each group is sorted by a single task and may spill, so aggregate the rows first. With no
    grouping columns, this delegates to :func:`with_position`.
    """
    if not group_cols:
        return with_position(df, order_by, output_col).select(*df.columns, output_col)
    return df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortKeys,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Groups can be any size, because each task keeps only its local top rows before the shuffle.
    """
    return rank_within_group(df, group_cols, order_by, output_col).where(
        F.col(output_col) <= n
    )
