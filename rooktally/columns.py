"""Helpers for resolving columns by name or position and avoiding name collisions."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

ColumnRef = str | int


def get_column_index(df: DataFrame, column: ColumnRef) -> int:
    """Return the zero-based index of a column given by position or exact name."""
    if isinstance(column, int):
        if not 0 <= column < len(df.columns):
            raise IndexError(f"no column at position {column} of {df.columns}")
        return column
    if column not in df.columns:
        raise KeyError(f"no column {column!r} among {df.columns}")
    return df.columns.index(column)


def get_field(df: DataFrame, column: ColumnRef) -> StructField:
    """Return the schema field of a column given by position or exact name."""
    return df.schema[get_column_index(df, column)]


def get_column(df: DataFrame, column: ColumnRef) -> Column:
    """Return a column given by position or exact name, escaping any special characters."""
    return F.col("`" + get_field(df, column).name.replace("`", "``") + "`")


def with_positional_names(df: DataFrame, start: int = 0) -> DataFrame:
    """Rename columns by position so they are safe to reference whatever their original names."""
    return df.toDF(*[f"_{start + position}" for position in range(len(df.columns))])


def prefix_columns(df: DataFrame, alias: str) -> DataFrame:
    """Prefix every column with ``alias`` and an underscore, e.g. to disambiguate a self-join."""
    return df.toDF(*[f"{alias}_{name}" for name in df.columns])


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names: ``x``, ``x_2``, ``x_3``. Ignores case, like Spark."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from later filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a regex
    would be re-evaluated for every predicate. It cannot push the filter below a generator.
    """
    return df.select(F.struct(*columns).alias("_row")).select(F.inline(F.array("_row")))
