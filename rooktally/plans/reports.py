"""Report queries on the raw archives in ``pgn_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.chess.reports import checkpoint_report_lines
from rooktally.jobs.reports import (
    ALL_REPORTS,
    GAME_LENGTHS,
    OUTCOME_SUMMARY,
    PLAYER_RATES,
)
from rooktally.operators.relational import union_with_label
from rooktally.plans import sql_parts as sql
from rooktally.plans.archives import read_records


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and shares of Black wins, White wins and draws."""
    return OUTCOME_SUMMARY.rows(read_records(spark, data_dir))


OUTCOME_SUMMARY_SQL = f"""
WITH {sql.ARCHIVE_LINES_CTE},
counts AS (
    SELECT position, outcome, count(line) AS games, sum(count(line)) OVER () AS total
    FROM (VALUES (1, 'Black', '0'), (2, 'White', '1-'), (3, 'Draw', '1/'))
        outcomes(position, outcome, start)
    LEFT JOIN archive_lines ON starts_with(line, '[Result "' || start)
    GROUP BY position, outcome)
SELECT position, outcome, games, games / total AS share,
    {sql.format_ratio_expr("games", "total")} AS share_text
FROM counts WHERE total > 0
"""


def player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win, loss and draw rates by player and color."""
    return PLAYER_RATES.rows(read_records(spark, data_dir))


PLAYER_RATES_SQL = f"""
WITH {sql.ARCHIVED_RESULTS_CTE},
counts AS (
    SELECT player, color, count(*) AS games, count(*) FILTER (outcome = 'win') AS wins,
        count(*) FILTER (outcome = 'lose') AS losses, count(*) FILTER (outcome = 'draw') AS draws
    FROM archived_results GROUP BY ALL)
SELECT player, color, games, wins / games AS win_rate, losses / games AS lose_rate,
    draws / games AS draw_rate,
    concat_ws(' ', {sql.format_ratio_expr("wins", "games")}, {sql.format_ratio_expr("losses", "games")},
        {sql.format_ratio_expr("draws", "games")}) AS rates_text
FROM counts
"""


def game_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of games at each length, ranked by descending frequency."""
    return GAME_LENGTHS.rows(read_records(spark, data_dir))


GAME_LENGTH_DISTRIBUTION_SQL = rf"""
WITH {sql.ARCHIVE_LINES_CTE},
lengths AS (
    SELECT {sql.parse_integer_expr("value")} AS ply_count
    FROM (SELECT regexp_extract(line, '^\[PlyCount "(.*)"\]', 1) AS value FROM archive_lines)),
counts AS (
    SELECT ply_count, count(*) AS games, sum(count(*)) OVER () AS total
    FROM lengths WHERE ply_count IS NOT NULL GROUP BY ply_count)
SELECT row_number() OVER (ORDER BY games DESC, ply_count)::INT AS position, ply_count, games,
    100 * games / total AS percent, {sql.format_ratio_expr("games", "total", 100)} || '%' AS percent_text
FROM counts
"""


def archive_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the output lines of all three reports in a single pass over the archives."""
    records = checkpoint_report_lines(read_records(spark, data_dir))
    lines = {
        report.name: report.rows(records).select(report.line())
        for report in ALL_REPORTS
    }
    return union_with_label(lines, "report").toDF("report", "line")


ARCHIVE_REPORTS_RUN_SQL = f"""
SELECT 'outcome_summary' AS report, outcome || chr(9) || games || ' ' || share_text AS line
FROM ({OUTCOME_SUMMARY_SQL})
UNION ALL
SELECT 'player_rates', player || ' ' || color || ' ' || rates_text FROM ({PLAYER_RATES_SQL})
UNION ALL
SELECT 'game_length_distribution', ply_count || chr(9) || percent_text
FROM ({GAME_LENGTH_DISTRIBUTION_SQL})
"""
