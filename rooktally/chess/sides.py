"""Game filters and transformations that reshape games into one row per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.functions.results import (
    BLACK,
    DRAW,
    WHITE,
    UnfinishedPolicy,
    outcome,
    outcome_for_color,
)

# The WhiteIsComp/BlackIsComp value that marks a player as a computer.
DECLARED_COMPUTER = "Yes"


def filter_finished_games(games: DataFrame) -> DataFrame:
    """Keep games with a known result and add ``outcome``: ``White``, ``Black`` or ``Draw``."""
    return games.withColumn("outcome", outcome(F.col("result"))).where(
        F.col("outcome").isNotNull()
    )


def filter_distinct_opponents(games: DataFrame) -> DataFrame:
    """Keep games whose two player names are non-null and different."""
    return games.where(F.col("white") != F.col("black"))


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side, adding ``color``, ``player`` and ``opponent``."""
    sides = games.withColumn("color", F.explode(F.array(F.lit(WHITE), F.lit(BLACK))))
    return sides.withColumns(
        {
            "player": pick_by_color("white", "black"),
            "opponent": pick_by_color("black", "white"),
        }
    )


def pick_by_color(white_col: str, black_col: str) -> Column:
    """Select ``white_col`` or ``black_col`` based on the color of an :func:`explode_sides` row."""
    return F.when(F.col("color") == WHITE, F.col(white_col)).otherwise(F.col(black_col))


def points_for_color(color: Column | str) -> Column:
    """Return the points (1, 0.5 or 0) that ``color`` scores in a :func:`filter_finished_games` row."""
    is_win = F.col("outcome") == color
    is_draw = F.col("outcome") == DRAW
    return F.when(is_win, 1.0).when(is_draw, 0.5).otherwise(0.0)


def played_month() -> Column:
    """Truncate ``played_at`` to the first day of its month."""
    return F.trunc(F.col("played_at").cast("date"), "month").alias("played_month")


def get_player_results(
    games: DataFrame, unfinished: UnfinishedPolicy = "draw"
) -> DataFrame:
    """Apply :func:`explode_sides` and add each player's ``outcome``: ``win``, ``lose`` or ``draw``.

    Games with a missing player name or result are dropped. Supports streaming DataFrames.
    """
    games_with_outcome = games.withColumn(
        "outcome", outcome(F.col("result"), unfinished)
    )
    sides = explode_sides(
        games_with_outcome.dropna(subset=["white", "black", "outcome"])
    )
    return sides.withColumn(
        "outcome", outcome_for_color(F.col("color"), F.col("outcome"))
    )


def get_rating_observations(games: DataFrame) -> DataFrame:
    """Return ``(player, elo, played_at, game_no)`` per side with a name, rating and timestamp."""
    sides = explode_sides(games.where(F.col("played_at").isNotNull()))
    elo = pick_by_color("white_elo", "black_elo").alias("elo")
    return sides.select("player", elo, "played_at", "game_no").dropna(
        subset=["player", "elo"]
    )
