"""Rating and graph queries based on the pairings and results in the ``games`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.chess import networks, ratings
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table


def win_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-player cycles in the win graph, where A beat B, B beat C and C beat A."""
    return networks.find_win_cycles(read_table(spark, data_dir, "games"))


WIN_CYCLES_SQL = f"""
WITH {sql.VICTORIES_CTE}, beat AS (SELECT DISTINCT * FROM victories)
SELECT a.winner AS player_a, b.winner AS player_b, c.winner AS player_c
FROM beat a JOIN beat b ON a.loser = b.winner
JOIN beat c ON b.loser = c.winner AND c.loser = a.winner
WHERE a.winner < b.winner AND a.winner < c.winner
"""


def elo_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Elo ratings from game results alone, over successive monthly rating periods."""
    return ratings.elo_by_month(read_table(spark, data_dir, "games"))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength by fitting all game results jointly."""
    return ratings.strengths(read_table(spark, data_dir, "games"))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the win graph, so wins over successful players count more."""
    return networks.compute_win_page_rank(read_table(spark, data_dir, "games"))


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the opponent graph's connected components. Ratings are comparable only within one."""
    return networks.opponent_components(read_table(spark, data_dir, "games"))


def win_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shortest win-graph distance to the player with the most wins."""
    return networks.compute_win_distances(read_table(spark, data_dir, "games"))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly play each other."""
    return networks.player_communities(read_table(spark, data_dir, "games"))
