"""Inserts, deletes and merges on a :class:`~rooktally.sources.tables.StoredTable`.

Each operation is applied eagerly and atomically. Deletes and merges first locate the affected rows
by reading only the predicate or key columns, then rewrite only the files that contain them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.functions.comparison import resolve_operator
from rooktally.operators.relational import Predicate, build_filter_condition
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import materialize
from rooktally.sources.tables import MAX_DROPPED_FILES, ROW_ID, StoredTable

_log = logging.getLogger(__name__)


def insert(table: StoredTable, rows: DataFrame) -> int:
    """Append ``rows``, matching columns by position, and return the inserted row count.

    Raises ``TypeError`` before anything is written if the column types differ from the table's.
    """
    num_inserted = table.append(_conform_to_schema(rows, table.read()))
    _log.info("inserted %d rows into %s", num_inserted, table.folder)
    return num_inserted


def delete_where(table: StoredTable, *predicates: Predicate) -> int:
    """Delete the rows matching all ``predicates`` and return the count. Null counts as false."""
    rows = table.read(with_ids=True)
    condition = build_filter_condition(rows, *predicates)
    return _delete_rows(
        table, rows.where(condition), lambda df: df.where(~condition.eqNullSafe(True))
    )


def delete_by_query(table: StoredTable, query: Callable[[DataFrame], DataFrame]) -> int:
    """Delete the rows returned by ``query`` and return the deleted row count.

    The query receives the table's rows with an extra ``ROW_ID`` column, and may filter, join or
    limit them in any way that preserves that column. A row returned multiple times counts once.
    """
    result_df = query(table.read(with_ids=True))
    if result_df.columns.count(ROW_ID) != 1:
        raise ValueError(
            f"the query must yield the column {ROW_ID} of the rows to delete, once"
        )
    to_delete_df = materialize(result_df.select(ROW_ID).dropna().distinct())
    return _delete_rows(
        table, to_delete_df, lambda df: df.join(to_delete_df, ROW_ID, "anti")
    )


def delete_matching(table: StoredTable, columns: Sequence[str], keys: DataFrame) -> int:
    """Delete the rows found by :func:`find_matching_rows` and return the deleted row count."""
    return delete_by_query(table, lambda rows: find_matching_rows(rows, columns, keys))


def find_matching_rows(
    rows: DataFrame, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Return a row's ``ROW_ID`` once per entry in ``columns`` whose value is in ``keys``.

    ``keys`` must have a single column.
    """
    matches = []
    for column in columns:
        resolve_operator(rows.schema[column].dataType, "=", keys.schema[0].dataType)
        matches.append(
            look_up(rows.select(column, ROW_ID), column, keys.distinct(), "semi")
        )
    return reduce(DataFrame.union, [match_df.select(ROW_ID) for match_df in matches])


def merge(table: StoredTable, changes_df: DataFrame, key: str) -> DataFrame:
    """Replace all rows that share a ``key`` with ``changes_df``, and insert rows with new keys.

    Returns the replaced keys. These are usually few enough to broadcast, which avoids shuffling
    the table.

    ``changes_df`` must have the table's schema and is read twice, so materialize it if it is
    expensive to compute. The merge is idempotent.
    """
    changes_df = _conform_to_schema(changes_df, table.read())
    key_files_df = (
        table.read(with_ids=True)
        .select(key, f"{ROW_ID}.file")
        .toDF(key, "_file")
        .distinct()
    )
    matched_df = materialize(key_files_df.join(changes_df.select(key), key, "semi"))
    replaced_keys_df = matched_df.select(key).distinct()

    def apply_changes(df: DataFrame) -> DataFrame:
        return look_up(df.drop(ROW_ID), key, replaced_keys_df, "anti").union(changes_df)

    if files := matched_df.select("_file").distinct().take(MAX_DROPPED_FILES + 1):
        table.rewrite([file for (file,) in files], apply_changes)
    else:
        table.append(changes_df)
    return replaced_keys_df


def upsert(table: StoredTable, updates_df: DataFrame, key: str) -> None:
    """Upsert by ``key``, overwriting only the columns present in ``updates_df``.

    ``key`` must be unique on both sides. New rows get nulls in the columns missing from
    ``updates_df``. The updates are expanded to full rows and then applied with :func:`merge`.
    """
    rows = table.read()
    updates_df = materialize(
        _conform_to_schema(updates_df, rows.select(*updates_df.columns))
    )
    unchanged_cols = [name for name in rows.columns if name not in updates_df.columns]
    existing_df = rows.select(key, *unchanged_cols).join(
        updates_df.select(key), key, "semi"
    )
    merge(
        table,
        materialize(updates_df.join(existing_df, key, "left").select(*rows.columns)),
        key,
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``order_by`` columns.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def _delete_rows(
    table: StoredTable,
    to_delete_df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> int:
    file_counts_df = to_delete_df.groupBy(F.col(ROW_ID)["file"].alias("file")).count()
    file_counts = dict(file_counts_df.orderBy("file").take(MAX_DROPPED_FILES + 1))
    num_deleted = (
        sum(file_counts.values())
        if len(file_counts) <= MAX_DROPPED_FILES
        else to_delete_df.count()
    )
    if num_deleted:
        table.rewrite(list(file_counts), filter_fn)
    _log.info("deleted %d rows from %s", num_deleted, table.folder)
    return num_deleted


def _conform_to_schema(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rename the columns of ``rows`` to those of ``target`` by position. Their types must match."""
    actual, expected = ([dtype for _, dtype in df.dtypes] for df in (rows, target))
    if actual != expected:
        raise TypeError(
            f"the table has the column types {expected}, the new rows have {actual}"
        )
    return rows.toDF(*target.columns)
