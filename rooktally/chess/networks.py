"""Graph analysis of the opponent graph (who played whom) and the win graph (who beat whom)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.chess.sides import filter_distinct_opponents, filter_finished_games
from rooktally.functions.results import DRAW, WHITE
from rooktally.graphs.groups import detect_communities, connected_components
from rooktally.graphs.paths import shortest_paths, find_three_cycles
from rooktally.graphs.rank import page_rank
from rooktally.operators.aggregates import count_by
from rooktally.sources.scratch import materialize


def _build_opponent_edges(games: DataFrame) -> DataFrame:
    return filter_distinct_opponents(games).select(
        F.col("white").alias("source"), F.col("black").alias("target")
    )


def _get_winner_loser_pairs(games: DataFrame) -> DataFrame:
    """Return ``(winner, loser)`` for each decisive game."""
    white_won = F.col("outcome") == WHITE
    white, black = F.col("white"), F.col("black")
    decisive_df = filter_finished_games(filter_distinct_opponents(games)).where(
        F.col("outcome") != DRAW
    )
    return decisive_df.select(
        F.when(white_won, white).otherwise(black).alias("winner"),
        F.when(white_won, black).otherwise(white).alias("loser"),
    )


def _build_loser_to_winner_edges(games: DataFrame) -> DataFrame:
    """Build directed edges from loser to winner, with the game count as ``weight``."""
    counts_df = count_by(_get_winner_loser_pairs(games), ["loser", "winner"])
    return materialize(counts_df.toDF("source", "target", "weight"))


def find_win_cycles(games: DataFrame) -> DataFrame:
    """Find 3-cycles: ``player_a`` beat ``player_b``, who beat ``player_c``, who beat ``player_a``."""
    cycles = find_three_cycles(_get_winner_loser_pairs(games).toDF("source", "target"))
    return cycles.toDF("player_a", "player_b", "player_c")


def compute_win_page_rank(games: DataFrame) -> DataFrame:
    """Return ``(player, wins, losses, score)``, scored by PageRank over loser-to-winner edges."""
    edges = _build_loser_to_winner_edges(games)
    endpoints_df = edges.selectExpr("stack(2, target, weight, 0L, source, 0L, weight)")
    totals_df = (
        endpoints_df.toDF("vertex", "wins", "losses")
        .groupBy("vertex")
        .sum("wins", "losses")
    )
    return totals_df.join(page_rank(edges), "vertex").toDF(
        "player", "wins", "losses", "score"
    )


def compute_win_distances(games: DataFrame) -> DataFrame:
    """Return ``(player, distance, via)``: shortest win paths to the player with the most wins."""
    edges = _build_loser_to_winner_edges(games)
    wins_df = edges.groupBy(F.col("target").alias("vertex")).agg(
        F.sum("weight").alias("wins")
    )
    top_winner_df = wins_df.orderBy(F.desc("wins"), "vertex").limit(1)
    return shortest_paths(edges.drop("weight"), top_winner_df).withColumnRenamed(
        "vertex", "player"
    )


def opponent_components(games: DataFrame) -> DataFrame:
    """Return the opponent graph's connected components as ``(player, component, component_size)``."""
    components = connected_components(_build_opponent_edges(games))
    return components.toDF("player", "component", "component_size")


def player_communities(games: DataFrame) -> DataFrame:
    """Detect communities in the opponent graph and return ``(player, opponents, community)``."""
    return detect_communities(_build_opponent_edges(games)).toDF(
        "player", "opponents", "community"
    )
