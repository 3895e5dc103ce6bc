"""Inner join on a single comparison, with a configurable join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.columns import (
    ColumnRef,
    with_positional_names,
    get_column_index,
    deduplicate_names,
)
from rooktally.functions.comparison import resolve_operator, compare
from rooktally.operators.inequality import INEQUALITIES, block_join
from rooktally.operators.sizing import is_broadcastable
from rooktally.operators.skew import skew_join
from rooktally.operators.substring import piecewise_join, substring_join

STRATEGIES = ("auto", "broadcast", "block", "merge", "hash")

_SHUFFLE_HINTS = {"merge": "merge", "hash": "shuffle_hash"}

# Row limits for the broadcast side of a hash join and of a nested loop join.
MAX_HASH_JOIN_ROWS = 1_000_000
MAX_NESTED_LOOP_ROWS = 2_000


def join(
    left: DataFrame,
    right: DataFrame,
    left_column: ColumnRef,
    op: str,
    right_column: ColumnRef,
    strategy: str = "auto",
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``left_column op right_column``.

    The result has all left columns followed by all right columns, including both join keys.
    Duplicate column names get a numeric suffix, as in ``c0_2``. Null keys never match, and
    incompatible key types, such as string and numeric, raise ``TypeError``. For strings, ``like``
    means that the left key contains the right key.

    All strategies return the same rows:

    * ``auto`` chooses based on the operator and the input sizes.
    * ``broadcast`` uses a broadcast hash join or a broadcast nested loop join.
      It falls back to ``block`` if neither side is small enough.
    * ``block`` partitions both sides and joins only the blocks that can match.
    * ``merge`` and ``hash`` hint a sort-merge or shuffled hash join, and require an equi-join.
    """
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; use one of {', '.join(STRATEGIES)}"
        )
    left_index = get_column_index(left, left_column)
    right_index = get_column_index(right, right_column)
    op = resolve_operator(
        left.schema[left_index].dataType, op, right.schema[right_index].dataType
    )
    if strategy in _SHUFFLE_HINTS and op != "=":
        raise ValueError(f"the {strategy} strategy joins only on equality, not on {op}")

    output_names = deduplicate_names(left.columns + right.columns)
    left, right = with_positional_names(left), with_positional_names(
        right, start=len(left.columns)
    )
    left_key = left.columns[left_index]
    right_key = right.columns[right_index]
    return _join_with_strategy(left, right, left_key, op, right_key, strategy).toDF(
        *output_names
    )


def _join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    op: str,
    right_key: str,
    strategy: str,
) -> DataFrame:
    if strategy == "broadcast" or (strategy == "auto" and op in INEQUALITIES):
        condition = compare(F.col(left_key), op, F.col(right_key))
        max_rows = MAX_HASH_JOIN_ROWS if op == "=" else MAX_NESTED_LOOP_ROWS
        if is_broadcastable(right, max_rows):
            return left.join(F.broadcast(right), condition)
        if is_broadcastable(left, max_rows):
            return F.broadcast(left).join(right, condition)
    if op == "=":
        return skew_join(
            left, right, left_key, right_key, hint=_SHUFFLE_HINTS.get(strategy)
        )
    if op == "like":
        join_func = substring_join if strategy == "auto" else piecewise_join
        return join_func(left, right, left_key, right_key)
    return block_join(left, right, left_key, op, right_key)
