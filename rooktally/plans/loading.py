"""Queries that load comma-separated ``int_lines`` and ``roster_lines`` data and export text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.jobs import loading
from rooktally.jobs.roster import ROSTER_SCHEMA
from rooktally.operators.aggregates import count_by
from rooktally.operators.relational import Predicate
from rooktally.operators.sizing import spread
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table
from rooktally.sources.delimited import DelimitedLines, build_schema, split_lines
from rooktally.sources.scratch import make_scratch_path
from rooktally.sources.tables import StoredTable
from rooktally.sources.text import format_count_line, read_counts, write_lines

# Filter that selects which loaded rows are joined and exported.
EXPORTED_ROWS = Predicate("c1", "<", 25)


def _read_table_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return split_lines(spread(read_table(spark, data_dir, table))).drop("place")


def _parse_int_lines(spark: SparkSession, data_dir: str) -> DelimitedLines:
    return DelimitedLines(
        _read_table_lines(spark, data_dir, "int_lines"), build_schema(4)
    )


_PARSED_INT_LINES = f"""{sql.delimited_lines_cte("int_lines")},
parsed AS (SELECT *, [{sql.parse_integer_expr("field")} FOR field IN fields] AS ints FROM delimited)"""


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into four integer columns, keeping its ``line_id``."""
    return _parse_int_lines(spark, data_dir).accepted("line_id")


READ_DELIMITED_SQL = f"""
WITH {_PARSED_INT_LINES}
SELECT line_id, ints[1] AS c0, ints[2] AS c1, ints[3] AS c2, ints[4] AS c3
FROM parsed WHERE len(ints) = 4 AND list_count(ints) = 4
"""


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that fail to parse as four integers, with their source and rejection reason."""
    table = StoredTable.in_scratch(spark, "refused_lines")
    table.replace(_parse_int_lines(spark, data_dir).rejected())
    return table.read()


LOAD_REJECTS_SQL = f"""
WITH {_PARSED_INT_LINES}
SELECT line_id, file_name, line, if(len(ints) = 4, 'bad_int', 'field_count') AS reason,
    if(len(ints) = 4, list_position([n IS NULL FOR n IN ints], true) - 1, NULL)::INT AS bad_field
FROM parsed WHERE len(ints) <> 4 OR list_count(ints) <> 4
"""


def bulk_load_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``int_lines`` with the default four-column schema and return the loaded table."""
    table = StoredTable.in_scratch(spark, "loaded_ints")
    loading.load_lines(
        _read_table_lines(spark, data_dir, "int_lines"), table, build_schema(4)
    )
    return table.read()


BULK_LOAD_INTS_SQL = f"SELECT c0, c1, c2, c3 FROM ({READ_DELIMITED_SQL})"


def bulk_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``roster_lines`` with an explicit schema and return the loaded table."""
    table = StoredTable.in_scratch(spark, "loaded_roster")
    loading.load_lines(
        _read_table_lines(spark, data_dir, "roster_lines"), table, ROSTER_SCHEMA
    )
    return table.read()


ROSTER_ROWS = f"""{sql.delimited_lines_cte("roster_lines")},
roster AS (
    SELECT line_id, place, left(fields[1], 128) AS handle, left(fields[2], 128) AS country,
        {sql.parse_integer_expr("fields[3]")} AS rating, left(fields[4], 128) AS about
    FROM delimited WHERE len(fields) = 4 AND rating IS NOT NULL)"""

BULK_LOAD_TYPED_SQL = (
    f"WITH {ROSTER_ROWS} SELECT handle, country, rating, about FROM roster"
)


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``tuples_a`` as text and return the exported lines."""
    df = read_table(spark, data_dir, "tuples_a")
    return loading.export_rows(df, make_scratch_path(spark, "export"))


EXPORT_ROWS_SQL = "SELECT concat_ws(' ', c0, c1, c2, c3) AS line FROM tuples_a"


def load_join_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``int_lines``, filter on ``c1 < 25``, join ``tuples_b`` on ``c0`` and export as text."""
    table = StoredTable.in_scratch(spark, "new_tuples")
    loading.load_lines(
        _read_table_lines(spark, data_dir, "int_lines"), table, build_schema(4)
    )
    right = read_table(spark, data_dir, "tuples_b")
    output_dir = make_scratch_path(spark, "export")
    return loading.export_join(table, [EXPORTED_ROWS], right, "c0", output_dir)


LOAD_JOIN_EXPORT_SQL = f"""
SELECT concat_ws(' ', a.c0, a.c1, a.c2, a.c3, b.c0, b.c1, b.c2, b.c3) AS line
FROM ({BULK_LOAD_INTS_SQL}) a JOIN tuples_b b ON a.c0 = b.c0 WHERE a.c1 < 25
"""


def key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write game counts per White player as tab-separated key-value lines and read them back."""
    counts = count_by(
        read_table(spark, data_dir, "games").dropna(subset="white"), ["white"]
    )
    output_dir = make_scratch_path(spark, "counts")
    write_lines(
        counts, format_count_line(F.col("white"), F.col("row_count")), output_dir
    )
    return read_counts(spark, output_dir).toDF("player", "games")


KEY_VALUE_TEXT_SQL = """
SELECT white AS player, count(*) AS games FROM games WHERE white IS NOT NULL GROUP BY white
"""
