"""Queries on the outcomes and lengths of games in the ``games`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.chess import outcomes
from rooktally.functions.results import outcome
from rooktally.operators.sizing import spread
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table

_RATES = """count(*) AS games, avg((outcome = 'White')::INT) AS white_rate,
    avg((outcome = 'Black')::INT) AS black_rate, avg((outcome = 'Draw')::INT) AS draw_rate"""


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each game's result to an outcome, or null if it has none."""
    games = read_table(spark, data_dir, "games")
    return games.select("game_no", "result", outcome(F.col("result")).alias("outcome"))


CLASSIFY_OUTCOME_SQL = f"SELECT game_no, result, {sql.OUTCOME} AS outcome FROM games"


def opening_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome rates and share of games for each opening family."""
    games = read_table(spark, data_dir, "games")
    openings = read_table(spark, data_dir, "openings")
    return outcomes.summarize_by_opening_family(games, openings)


OPENING_OUTCOME_RATES_SQL = f"""
WITH {sql.FINISHED_GAMES_CTE}
SELECT family, {_RATES}, count(*) / sum(count(*)) OVER () AS share
FROM finished JOIN openings USING (eco) GROUP BY family
"""


def outcome_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by rating difference, in 50-point buckets."""
    return outcomes.summarize_by_rating_gap(
        read_table(spark, data_dir, "games"), step=50
    )


OUTCOME_BY_RATING_GAP_SQL = f"""
WITH {sql.FINISHED_GAMES_CTE}
SELECT floor((white_elo::BIGINT - black_elo) / 50)::BIGINT * 50 AS gap_from, {sql.OUTCOME_COUNTS},
    (white_wins + draws / 2) / count(*) AS white_score
FROM finished WHERE gap_from IS NOT NULL GROUP BY gap_from
"""


def monthly_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes by month and time control, with monthly subtotals and a grand total."""
    return outcomes.summarize_by_month(read_table(spark, data_dir, "games"))


MONTHLY_OUTCOME_TOTALS_SQL = f"""
SELECT CASE grouping(played_month, time_control) WHEN 0 THEN 'detail' WHEN 1 THEN 'month'
        ELSE 'total' END AS grain,
    played_month, time_control, {sql.OUTCOME_COUNTS}, count(*) - count(outcome) AS unfinished
FROM (SELECT date_trunc('month', played_at)::DATE AS played_month, time_control,
          {sql.OUTCOME} AS outcome
      FROM games WHERE played_at IS NOT NULL)
GROUP BY ROLLUP (played_month, time_control)
"""


def human_computer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes and game length by each side's player type (human or computer)."""
    return outcomes.summarize_by_player_type(read_table(spark, data_dir, "games"))


HUMAN_COMPUTER_RESULTS_SQL = f"""
WITH {sql.FINISHED_GAMES_CTE}
SELECT if(white_is_comp = 'Yes', 'computer', 'human') AS white_kind,
    if(black_is_comp = 'Yes', 'computer', 'human') AS black_kind, {_RATES},
    (sum(ply_count) // nullif(count(ply_count), 0))::INT AS avg_ply_count
FROM finished GROUP BY ALL
"""


def termination_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count termination reasons per outcome, parsed from the move text's trailing comment."""
    return outcomes.count_termination_reasons(
        spread(read_table(spark, data_dir, "games"))
    )


TERMINATION_REASONS_SQL = rf"""
WITH {sql.FINISHED_GAMES_CTE}
SELECT outcome, regexp_extract_all(moves, '\{{([^{{}}]*)\}}[-0-9/* \t\r\n]*$', 1)[1] AS reason,
    count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share
FROM finished GROUP BY outcome, reason
"""


def repeated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate game numbers and report whether their results conflict."""
    return outcomes.find_duplicate_games(read_table(spark, data_dir, "games"))


REPEATED_GAMES_SQL = """
SELECT game_no, count(*) AS copies, count(DISTINCT result) AS distinct_results,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(result ORDER BY loaded_at DESC, result DESC NULLS LAST) AS latest_result
FROM games GROUP BY game_no HAVING count(*) > 1
"""


def length_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game length by White's rating band."""
    games = read_table(spark, data_dir, "games")
    bands = read_table(spark, data_dir, "rating_bands")
    return outcomes.summarize_length_by_rating_band(games, bands)


LENGTH_BY_RATING_BAND_SQL = """
WITH bands AS (SELECT DISTINCT ON (min_elo) * FROM rating_bands ORDER BY min_elo, band_id)
SELECT band_id, band_name, count(*) AS games, min(ply_count) AS min_ply_count,
    max(ply_count) AS max_ply_count, (sum(ply_count) // count(*))::INT AS avg_ply_count,
    list_sort(list(ply_count))[(count(*) + 1) // 2] AS median_ply_count
FROM games ASOF JOIN bands ON white_elo >= min_elo WHERE ply_count IS NOT NULL GROUP BY ALL
"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of game length for each time control."""
    return outcomes.estimate_length_quantiles(read_table(spark, data_dir, "games"))
