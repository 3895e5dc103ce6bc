"""Scans, projections, filters and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.operators.ordering import sort_rows
from rooktally.operators.relational import (
    Predicate,
    count_comparison_matches,
    truncate_strings,
    project,
    where,
)
from rooktally.plans import sql_parts as sql
from rooktally.sources.catalog import register_table, scan
from rooktally.sources.dataset import SCHEMAS, read_table, get_table_path


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the players table in the catalog and scan it with the alias ``p``."""
    register_table(
        spark,
        "registered_players",
        get_table_path(data_dir, "players"),
        SCHEMAS["players"],
    )
    return scan(spark, "registered_players", alias="p")


SCAN_TABLE_SQL = """
SELECT handle AS p_handle, country AS p_country, rating AS p_rating, status AS p_status,
    joined_at AS p_joined_at, about AS p_about
FROM players
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns at positions 1, 0 and 1 of ``tuples_a``."""
    return project(read_table(spark, data_dir, "tuples_a"), [1, 0, 1])


PROJECT_COLUMNS_SQL = "SELECT c1, c0, c1 AS c1_2 FROM tuples_a"


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games won in under 50 plies by White players rated at least 1700."""
    wins = where(
        read_table(spark, data_dir, "games"),
        Predicate("white_elo", ">=", 1700),
        Predicate("ply_count", "<", 50),
        Predicate("result", "=", "1-0"),
    )
    return wins.select("game_no", "white", "black", "white_elo", "ply_count")


FILTER_ROWS_SQL = """
SELECT game_no, white, black, white_elo, ply_count FROM games
WHERE white_elo >= 1700 AND ply_count < 50 AND result = '1-0'
"""


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text lines containing the literal substring ``0%``."""
    return where(
        read_table(spark, data_dir, "text_lines"), Predicate("line", "like", "0%")
    )


FILTER_CONTAINS_SQL = (
    "SELECT line_id, file_name, line FROM text_lines WHERE contains(line, '0%')"
)


def _build_comparison_counts_sql(
    table: str, column: str, operands: str, like: str
) -> str:
    return f"""
SELECT op, operand, (
    SELECT count(*) FROM {table}
    WHERE CASE op WHEN '=' THEN {column} = operand WHEN 'like' THEN {like}
        WHEN '>' THEN {column} > operand WHEN '>=' THEN {column} >= operand
        WHEN '<' THEN {column} < operand WHEN '<=' THEN {column} <= operand END) AS matches
FROM unnest(['=', '>', '>=', '<', '<=', 'like']) ops(op), unnest({operands}) operands(operand)
"""


def compare_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``tuples_a`` rows matching each comparison of ``c2`` with -1, 0 and 1."""
    return count_comparison_matches(
        read_table(spark, data_dir, "tuples_a"), "c2", [-1, 0, 1]
    )


COMPARE_INT_SQL = _build_comparison_counts_sql(
    "tuples_a", "c2", "[-1, 0, 1]", "c2 = operand"
)


def compare_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players matching each comparison of ``country`` with three string literals."""
    players = read_table(spark, data_dir, "players")
    return count_comparison_matches(players, "country", ["Ostrane", "mar", ""])


COMPARE_STRING_SQL = _build_comparison_counts_sql(
    "players", "country", "['Ostrane', 'mar', '']", "contains(country, operand)"
)


def clip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate player profile strings to the maximum stored length and flag truncated rows."""
    profiles = read_table(spark, data_dir, "players").select(
        "handle", "country", "about"
    )
    return truncate_strings(profiles, ["country", "about"])


CLIP_STRINGS_SQL = f"""
SELECT handle, left(c, 128) AS country, left(a, 128) AS about,
    coalesce(length(c) > 128 OR length(a) > 128, false) AS was_cut
FROM (SELECT handle, {sql.trim_expr("country")} AS c, {sql.trim_expr("about")} AS a FROM players)
"""


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all games in descending order of length."""
    game_lengths = read_table(spark, data_dir, "games").select("game_no", "ply_count")
    return sort_rows(game_lengths, "ply_count", ascending=False, ties=["game_no"])


ORDER_BY_SQL = """
SELECT row_number() OVER (ORDER BY ply_count DESC NULLS LAST, game_no) AS position,
    game_no, ply_count
FROM games
"""
