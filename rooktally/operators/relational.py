"""Row-wise relational operators. Columns are referenced by name or 0-based index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rooktally.columns import (
    ColumnRef,
    get_column,
    get_field,
    with_positional_names,
    get_column_index,
    deduplicate_names,
)
from rooktally.functions.comparison import OPERATORS, resolve_operator, compare
from rooktally.functions.strings import STRING_WIDTH, clip, trim_blanks


class Predicate(NamedTuple):
    """A comparison of the form ``column op operand``, where ``operand`` is a literal."""

    column: ColumnRef
    op: str
    operand: Any


def build_filter_condition(df: DataFrame, *predicates: Predicate) -> Column:
    """Combine ``predicates`` with AND. Comparing a string with a number raises ``TypeError``."""
    conditions = []
    for column, op, operand in predicates:
        literal = F.lit(operand)
        literal_type = df.select(literal).schema[0].dataType
        op = resolve_operator(get_field(df, column).dataType, op, literal_type)
        conditions.append(compare(get_column(df, column), op, literal))
    return reduce(and_, conditions, F.lit(True))


def where(df: DataFrame, *predicates: Predicate) -> DataFrame:
    """Filter by all ``predicates``, which are pushed down to the scan. Nulls never match."""
    return df.where(build_filter_condition(df, *predicates))


def project(df: DataFrame, columns: Sequence[ColumnRef]) -> DataFrame:
    """Select, reorder or repeat columns, keeping every row. A repeated ``x`` is named ``x_2``."""
    indices = [get_column_index(df, column) for column in columns]
    output_names = deduplicate_names(df.columns[index] for index in indices)
    positional_df = with_positional_names(df)
    return positional_df.select(*[positional_df[index] for index in indices]).toDF(
        *output_names
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending ``label_col`` with the name of each row's source DataFrame."""
    labeled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)


def count_comparison_matches(
    df: DataFrame, column: ColumnRef, operands: Sequence[Any]
) -> DataFrame:
    """Return ``(op, operand, matches)``, the matching row count for each operator and operand.

    All counts are computed in a single scan. Combinations with no matches are included.
    """
    entries = [
        F.struct(
            F.lit(op).alias("op"),
            F.lit(operand).alias("operand"),
            F.count_if(
                build_filter_condition(df, Predicate(column, op, operand))
            ).alias("matches"),
        )
        for op in OPERATORS
        for operand in operands
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def truncate_strings(
    df: DataFrame, columns: Sequence[ColumnRef] | None = None, width: int = STRING_WIDTH
) -> DataFrame:
    """Trim string columns and truncate them to ``width``, flagging truncated rows in ``was_cut``.

    Applies to all string columns by default. Values are not trimmed again after truncation.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    names = [get_field(df, column).name for column in columns]
    trimmed = {name: trim_blanks(F.col(name)) for name in names}
    exceeds_width = reduce(
        or_, [F.length(text) > width for text in trimmed.values()], F.lit(False)
    )
    truncated = {name: clip(text, width) for name, text in trimmed.items()}
    return df.withColumns({**truncated, "was_cut": exceeds_width.eqNullSafe(True)})
