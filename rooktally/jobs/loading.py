"""Jobs that load comma-separated text into stored tables and export tables as text."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rooktally.columns import ColumnRef
from rooktally.operators.joins import join
from rooktally.operators.relational import Predicate, where
from rooktally.sources.delimited import DelimitedLines, build_schema
from rooktally.sources.folders import require_disjoint_folders
from rooktally.sources.tables import LoadResult, StoredTable
from rooktally.sources.text import read_lines, format_row, write_lines

_log = logging.getLogger(__name__)


def load_table(
    input_folder: str,
    table: StoredTable,
    column_count: int,
    types: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> LoadResult:
    """Overwrite ``table`` with the comma-separated lines of the files in ``input_folder``.

    If ``types`` is omitted, all columns are integers. Rejected lines go to the table's quarantine
    with their source file and rejection reason. The input is read once, and empty input produces an
    empty table.
    """
    schema = build_schema(column_count, types, names)
    require_disjoint_folders(table.spark, input_folder, table.folder)
    return load_lines(read_lines(table.spark, input_folder), table, schema)


def load_lines(lines: DataFrame, table: StoredTable, schema: StructType) -> LoadResult:
    """Like :func:`load_table`, but read from the ``line`` column of a DataFrame."""
    load_result = table.load(DelimitedLines(lines, schema).judged())
    _log_rejected_rows(table, load_result.rejected)
    return load_result


def quarantine(table: StoredTable, rejected: DataFrame) -> None:
    """Overwrite the table's quarantine with the rows its latest write rejected, and log the count."""
    _log_rejected_rows(table, table.quarantine.replace(rejected))


def _log_rejected_rows(table: StoredTable, count: int) -> None:
    if count:
        _log.warning(
            "%d input rows were refused; see %s", count, table.quarantine.folder
        )


def export_rows(df: DataFrame, output_folder: str, separator: str = " ") -> DataFrame:
    """Write one line per row, without header or quoting, and return each ``line`` as written."""
    write_lines(df, format_row(df, separator), output_folder)
    return read_lines(df.sparkSession, output_folder).select("line")


def export_join(
    table: StoredTable,
    predicates: Sequence[Predicate],
    right_df: DataFrame,
    join_key: ColumnRef,
    output_folder: str,
) -> DataFrame:
    """Filter ``table`` by ``predicates``, join it to ``right_df`` on ``join_key`` and export it."""
    joined_df = join(
        where(table.read(), *predicates), right_df, join_key, "=", join_key
    )
    return export_rows(joined_df, output_folder)
