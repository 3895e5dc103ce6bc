"""Queries on player statistics and history in the ``games`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.chess import players, sides
from rooktally.operators.relational import Predicate, where
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table


def player_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each game into one result row per player."""
    results = sides.get_player_results(read_table(spark, data_dir, "games"))
    return results.select("game_no", "color", "player", "opponent", "outcome")


PLAYER_RESULTS_SQL = f"""
WITH {sql.SIDES_CTE}
SELECT game_no, color, player, if(color = 'White', black, white) AS opponent,
    CASE WHEN outcome = color THEN 'win' WHEN outcome <> 'Draw' THEN 'lose' ELSE 'draw' END
        AS outcome
FROM sides WHERE white IS NOT NULL AND black IS NOT NULL AND result IS NOT NULL
"""


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's openings as White by descending frequency, with their shares."""
    return players.compute_repertoires(read_table(spark, data_dir, "games"))


SECONDARY_SORT_SQL = """
SELECT white AS player, eco, count(*) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY white) AS share,
    row_number() OVER (PARTITION BY white ORDER BY count(*) DESC, eco)::INT AS position
FROM games WHERE white IS NOT NULL AND eco IS NOT NULL GROUP BY white, eco
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents, across both colors."""
    return players.compute_head_to_head(read_table(spark, data_dir, "games"))


HEAD_TO_HEAD_SQL = f"""
WITH {sql.SIDES_CTE}
SELECT player AS player_a, greatest(white, black) AS player_b,
    count(*) FILTER (outcome = color) AS a_wins,
    count(*) FILTER (outcome NOT IN (color, 'Draw')) AS b_wins,
    count(*) FILTER (outcome = 'Draw') AS draws, max(played_at) AS last_played_at
FROM sides WHERE player < greatest(white, black) AND outcome IS NOT NULL GROUP BY ALL
"""


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten players by score, among those with at least ten games."""
    games = read_table(spark, data_dir, "games")
    profiles = read_table(spark, data_dir, "players")
    return players.build_country_leaderboard(games, profiles, places=10, min_games=10)


COUNTRY_LEADERBOARD_SQL = f"""
WITH {sql.SIDES_CTE},
scores AS (
    SELECT player, count(*) AS games,
        (count(*) FILTER (outcome = color) + count(*) FILTER (outcome = 'Draw') / 2)
            / count(*) AS score
    FROM sides WHERE white <> black AND outcome IS NOT NULL GROUP BY player HAVING count(*) >= 10)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY score DESC, games DESC, player)::INT
        AS position,
    player, games, score
FROM scores JOIN players ON player = handle WHERE country IS NOT NULL QUALIFY position <= 10
"""


def filter_join_aggregate_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank White players' countries by mean game length, over games of at least ten plies."""
    games = where(
        read_table(spark, data_dir, "games"), Predicate("ply_count", ">=", 10)
    )
    return players.rank_countries_by_game_length(
        games, read_table(spark, data_dir, "players")
    )


FILTER_JOIN_AGGREGATE_SORT_SQL = """
SELECT row_number() OVER (ORDER BY avg_ply_count DESC, country)::INT AS position, *
FROM (SELECT country, count(*) AS games, (sum(ply_count) // count(*))::INT AS avg_ply_count
      FROM games JOIN players ON white = handle
      WHERE ply_count >= 10 AND country IS NOT NULL GROUP BY country)
"""


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning and losing streaks."""
    return players.compute_streaks(read_table(spark, data_dir, "games"))


PLAYER_STREAKS_SQL = f"""
WITH {sql.SIDES_CTE},
results AS (
    SELECT player, played_at, game_no,
        CASE outcome WHEN color THEN 'win' WHEN 'Draw' THEN 'draw' ELSE 'loss' END AS kind
    FROM sides WHERE white <> black AND outcome IS NOT NULL AND played_at IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY played_at, game_no, kind) AS n
    FROM results),
runs AS (
    SELECT player, kind, run, count(*) AS size
    FROM (SELECT *, n - row_number() OVER (PARTITION BY player, kind ORDER BY n) AS run
          FROM numbered)
    GROUP BY ALL)
SELECT player, sum(size)::BIGINT AS games, max(if(kind = 'win', size, 0)) AS longest_win_streak,
    max(if(kind = 'loss', size, 0)) AS longest_loss_streak
FROM runs GROUP BY player
"""


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and wins per player session. A gap of over 30 minutes starts a new session."""
    return players.sessionize_games(
        read_table(spark, data_dir, "games"), max_gap_minutes=30
    )


PLAYER_SESSIONS_SQL = f"""
WITH {sql.SIDES_CTE},
breaks AS (
    SELECT player, played_at, outcome = color AS won,
        played_at > lag(played_at) OVER (PARTITION BY player ORDER BY played_at)
            + INTERVAL 30 MINUTE AS after_break
    FROM sides WHERE white <> black AND played_at IS NOT NULL)
SELECT player, min(played_at) AS started_at, max(played_at) AS last_game_at, count(*) AS games,
    count(*) FILTER (won) AS wins
FROM (SELECT *, count(*) FILTER (after_break) OVER timeline AS sitting
      FROM breaks WINDOW timeline AS (PARTITION BY player ORDER BY played_at))
GROUP BY player, sitting
"""


def monthly_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's recorded ratings by month."""
    return players.compute_rating_history(read_table(spark, data_dir, "games"))


MONTHLY_RATING_HISTORY_SQL = f"""
WITH {sql.SIDES_CTE},
months AS (
    SELECT player, date_trunc('month', played_at)::DATE AS played_month, count(*) AS observations,
        min(elo) AS min_elo, max(elo) AS max_elo,
        last(elo ORDER BY played_at, game_no, elo) AS closing_elo
    FROM sides WHERE player IS NOT NULL AND elo IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL)
SELECT *, closing_elo::BIGINT - lag(closing_elo) OVER (PARTITION BY player ORDER BY played_month)
    AS elo_change
FROM months
"""


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of active players."""
    return players.estimate_active_players(read_table(spark, data_dir, "games"))
