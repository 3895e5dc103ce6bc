"""Joins of two large tables on ``<``, ``<=``, ``>`` or ``>=``, without a cartesian product."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.functions.comparison import resolve_operator, compare
from rooktally.operators.ordering import RunningAggregate, with_running_totals
from rooktally.operators.sizing import get_shuffle_partitions
from rooktally.operators.skew import explode_salts

INEQUALITIES = (">", ">=", "<", "<=")

# Maximum number of row pairs compared in one grid cell.
CELL_PAIRS = 1 << 20

_CELL = ("_stripe", "_block")


def _validate_join_condition(
    left: DataFrame, right: DataFrame, left_key: str, op: str, right_key: str
) -> None:
    if op not in INEQUALITIES:
        raise ValueError(f"expected one of {', '.join(INEQUALITIES)}, not {op!r}")
    resolve_operator(
        left.schema[left_key].dataType, op, right.schema[right_key].dataType
    )


def block_join(
    left: DataFrame, right: DataFrame, left_key: str, op: str, right_key: str
) -> DataFrame:
    """Inner join on ``left_key op right_key``. The two sides must not share a column name.

    Both sides are replicated to grid cells and equi-joined on the cell. Every replicated row has at
    least one match, and the number of comparisons is at most about twice the output row count.

    The output size can be quadratic. To aggregate it, use :func:`summarize_matches`.
    """
    stripes, blocks = replicate_to_grid_cells(left, right, left_key, op, right_key)
    # Cells are small in bytes but expensive to join, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    stripes, blocks = (
        df.repartition(num_partitions, *_CELL) for df in (stripes, blocks)
    )
    candidates = stripes.join(blocks.hint("merge"), list(_CELL)).drop(*_CELL)
    return candidates.where(compare(F.col(left_key), op, F.col(right_key)))


def replicate_to_grid_cells(
    left: DataFrame, right: DataFrame, left_key: str, op: str, right_key: str
) -> tuple[DataFrame, DataFrame]:
    """Replicate the rows of both sides to each ``(_stripe, _block)`` cell where they have a match.

    When both sides are sorted together, a left row matches exactly the preceding right rows. Right
    rows are therefore numbered from the start and split into blocks, and left rows from the end and
    split into stripes. Each row is replicated to the leading blocks or stripes holding its matches.
    """
    _validate_join_condition(left, right, left_key, op, right_key)
    tagged_dfs = [
        df.where(F.col(key).isNotNull()).withColumns(
            {"_key": F.col(key), "_is_left": F.lit(flag)}
        )
        for df, key, flag in ((left, left_key, 1), (right, right_key, 0))
    ]
    union_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    sorted_df, totals = with_running_totals(
        union_df.withColumn("_is_right", 1 - F.col("_is_left")),
        _build_match_order(op),
        {
            "_lefts": RunningAggregate("sum", "_is_left"),
            "_rights": RunningAggregate("sum", "_is_right"),
        },
    )
    left_count = totals["_lefts"] or 1
    right_count = totals["_rights"] or 1
    # Cells are square unless one side has too few rows, in which case the other is not replicated.
    block_size = min(right_count, CELL_PAIRS // min(left_count, math.isqrt(CELL_PAIRS)))
    stripe_size = CELL_PAIRS // block_size

    def replicate_side(
        df: DataFrame,
        is_left: int,
        own_index: Column,
        match_count: Column,
        other_size: int,
    ) -> DataFrame:
        matched_df = sorted_df.where((F.col("_is_left") == is_left) & (match_count > 0))
        return matched_df.select(
            *df.columns,
            F.floor(own_index),
            explode_salts(F.ceil(match_count / other_size)),
        )

    left_remaining = left_count - F.col("_lefts")
    right_cumulative = F.col("_rights")
    stripes = replicate_side(
        left, 1, left_remaining / stripe_size, right_cumulative, block_size
    )
    blocks = replicate_side(
        right, 0, (right_cumulative - 1) / block_size, left_remaining, stripe_size
    )
    return stripes.toDF(*left.columns, *_CELL), blocks.toDF(
        *right.columns, *reversed(_CELL)
    )


def _build_match_order(op: str) -> list[Column]:
    """Return the sort order in which each left row matches exactly the preceding right rows."""
    key_order = F.asc("_key") if op in (">", ">=") else F.desc("_key")
    return [key_order, F.asc("_is_left") if op in (">=", "<=") else F.desc("_is_left")]


def summarize_matches(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    op: str,
    right_key: str,
    aggregates: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Return each matched left row with a ``matches`` count and ``aggregates`` over its matches.

    The join is never materialized. In key order, a left row matches exactly the preceding right
    rows, so both sides are sorted together and the aggregates are computed as running totals.
    """
    _validate_join_condition(left, right, left_key, op, right_key)
    aggregates = {"matches": RunningAggregate("sum", "_one"), **(aggregates or {})}
    right_agg_df = (
        right.where(F.col(right_key).isNotNull())
        .withColumn("_one", F.lit(1))
        .groupBy(F.col(right_key).alias("_key"))
        .agg(
            *[
                F.call_function(f, F.col(c)).alias(name)
                for name, (f, c) in aggregates.items()
            ]
        )
        .withColumn("_is_left", F.lit(False))
    )
    probe_df = left.where(F.col(left_key).isNotNull()).withColumns(
        {"_key": F.col(left_key), "_is_left": F.lit(True)}
    )
    merged_df = with_running_totals(
        probe_df.unionByName(right_agg_df, allowMissingColumns=True),
        _build_match_order(op),
        {
            name: RunningAggregate(function, name)
            for name, (function, _) in aggregates.items()
        },
    ).rows
    matched_df = merged_df.where(F.col("_is_left") & (F.col("matches") > 0))
    return matched_df.select(*left.columns, *aggregates)
