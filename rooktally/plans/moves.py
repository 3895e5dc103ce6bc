"""Queries that analyze the move text in the ``games`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.chess import moves
from rooktally.operators.sizing import spread
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "games"))


def ply_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose ``ply_count`` is null or does not match their move text."""
    return moves.find_ply_count_mismatches(_read_games(spark, data_dir))


PLY_COUNT_AUDIT_SQL = f"""
SELECT game_no, ply_count, len({sql.PLIES})::INT AS counted_plies
FROM games WHERE moves IS NOT NULL AND ply_count IS DISTINCT FROM counted_plies
"""


def move_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, game count and average ply for each color and move."""
    return moves.compute_move_frequencies(_read_games(spark, data_dir))


MOVE_FREQUENCIES_SQL = f"""
SELECT if(ply % 2 = 1, 'White', 'Black') AS color, move, count(*) AS occurrences,
    count(DISTINCT row_id) AS games, avg(ply) AS avg_ply
FROM (SELECT row_id, unnest(plies) AS move, generate_subscripts(plies, 1) AS ply
      FROM (SELECT row_number() OVER () AS row_id, {sql.PLIES} AS plies FROM games))
GROUP BY ALL
"""


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening book of move prefixes shared by at least five games, with outcome counts."""
    return moves.build_opening_tree(_read_games(spark, data_dir), min_games=5)


OPENING_TREE_SQL = f"""
WITH {sql.FINISHED_GAMES_CTE}
SELECT array_to_string(plies[1:depth], ' ') AS line, depth::INT AS depth, count(*) AS games,
    {sql.OUTCOME_COUNTS}
FROM (SELECT *, generate_subscripts(plies, 1) AS depth
      FROM (SELECT outcome, {sql.PLIES} AS plies FROM finished))
GROUP BY ALL HAVING count(*) >= 5
"""


def classify_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game's opening by longest prefix match, keeping its recorded ECO code."""
    games = _read_games(spark, data_dir).select("game_no", "eco", "moves")
    classified = moves.classify_openings(games, read_table(spark, data_dir, "openings"))
    return classified.withColumnRenamed("eco", "recorded_eco").drop("moves")


CLASSIFY_OPENINGS_SQL = f"""
SELECT game_no, g.eco AS recorded_eco, o.eco AS matched_eco,
    coalesce(len(string_split(o.plies, ' ')), 0)::INT AS matched_plies
FROM (SELECT row_number() OVER () AS row_id, game_no, eco,
          nullif(array_to_string({sql.PLIES}, ' '), '') AS line
      FROM games) g
LEFT JOIN openings o ON starts_with(line || ' ', o.plies || ' ')
QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY length(o.plies) DESC, o.eco)
"""
