"""Player ratings computed from game results only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.chess.sides import (
    explode_sides,
    filter_distinct_opponents,
    filter_finished_games,
    pick_by_color,
    played_month,
    points_for_color,
)
from rooktally.functions.results import BLACK, WHITE
from rooktally.graphs.links import CachedEdges
from rooktally.operators.sizing import choose_iterative_join_hint
from rooktally.operators.skew import HotKeySampler, look_up
from rooktally.sources.scratch import (
    IterationCheckpointer,
    materialize,
    store_with_metrics,
)

# Elo parameters: the initial rating, the rating difference that gives 10:1 odds, the maximum
# rating change per game, and the maximum total rating change per month.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 20.0
MONTHLY_K_LIMIT = 700.0

# Damping factor for strength updates. Without it, two opponents' estimates oscillate.
_STEP_SIZE = 0.8


def _aggregate_pairings(games: DataFrame, *keys: str) -> DataFrame:
    """Count games and sum each side's points, grouped by ``keys``, White and Black player."""
    return (
        filter_finished_games(filter_distinct_opponents(games))
        .groupBy(*keys, "white", "black")
        .agg(
            F.count("*").alias("games"),
            F.sum(points_for_color(WHITE)).alias("white_points"),
            F.sum(points_for_color(BLACK)).alias("black_points"),
        )
    )


def _unpivot_pairings(rated_pairings: DataFrame) -> DataFrame:
    """Unpivot rated pairings into one ``(player, games, points, own, other)`` row per side."""
    return explode_sides(rated_pairings).select(
        "player",
        "games",
        pick_by_color("white_points", "black_points").alias("points"),
        pick_by_color("white_value", "black_value").alias("own"),
        pick_by_color("black_value", "white_value").alias("other"),
    )


def elo_by_month(games: DataFrame) -> DataFrame:
    """Compute Elo ratings month by month and return the final ``(player, games, rating)``.

    All games in a calendar month use the ratings from the start of that month, so they can be
    processed in parallel. The input is scanned once and materialized partitioned by month, so each
    iteration reads only its own partition.
    """
    dated_games = games.where(F.col("played_at").isNotNull()).select(
        "*", played_month()
    )
    monthly_pairings = _aggregate_pairings(dated_games, "played_month").hint(
        "rebalance", "played_month"
    )
    pairings = materialize(monthly_pairings, partition_by=["played_month"])
    months = sorted(
        row[0] for row in pairings.select("played_month").distinct().collect()
    )

    empty_df = pairings.limit(0).select("white", "games", F.lit(INITIAL_RATING))
    ratings = empty_df.toDF("player", "games", "rating")
    checkpointer = IterationCheckpointer()
    for month in months:
        period_pairings = pairings.where(F.col("played_month") == month)
        ratings = checkpointer.materialize(
            _update_ratings_for_period(ratings, period_pairings)
        )
        checkpointer.keep_only(ratings)
    return ratings


def _update_ratings_for_period(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return all players' ``ratings`` updated with the ``pairings`` of one rating period."""
    rated_pairings = pairings
    for side in ("white", "black"):
        lookup_df = ratings.select("player", F.col("rating").alias(f"{side}_value"))
        rated_pairings = look_up(
            rated_pairings,
            side,
            lookup_df,
            "left",
            sample_from=pairings,
            hint=choose_iterative_join_hint(lookup_df),
        )
    sides = _unpivot_pairings(
        rated_pairings.fillna(INITIAL_RATING, ["white_value", "black_value"])
    )
    expected_points = F.col("games") / (
        1 + F.pow(10.0, (F.col("other") - F.col("own")) / RATING_SCALE)
    )
    # All of a player's rows carry the rating from before the period. Inactive players have one row.
    previous_ratings = ratings.withColumns(
        {"new_games": F.lit(0), "surplus": F.lit(0.0)}
    )
    period_results = sides.select(
        "player", "games", "own", "games", F.col("points") - expected_points
    )
    k_factor = F.least(
        F.lit(K_FACTOR), F.try_divide(F.lit(MONTHLY_K_LIMIT), F.sum("new_games"))
    )
    new_rating = F.max("rating") + k_factor * F.sum("surplus")
    by_player = previous_ratings.union(period_results).groupBy("player")
    return by_player.agg(F.sum("games").alias("games"), new_rating.alias("rating"))


def strengths(
    games: DataFrame, tolerance: float = 0.019, max_steps: int = 500
) -> DataFrame:
    """Fit a Bradley-Terry model and return ``(player, games, points, strength)``.

    The expected score of strength s against strength t is s / (s + t). A prior of two virtual draws
    against strength 1 keeps the estimates finite for unbeaten and winless players. The fit has
    converged when the relative error between every player's expected and actual points is within
    ``tolerance``. It uses the fixed-point iteration of Newman (2023), which needs far fewer
    iterations than the classic algorithm.
    """
    game_count = F.col("games")
    points = F.col("points")
    strength = F.max("own")
    win_prob = F.col("own") / (F.col("own") + F.col("other"))
    prior_win_prob = strength / (strength + 1)
    # Points won are weighted by the loss probability, and points lost by the win probability. The
    # sums are equal at the solution, and their difference is actual minus expected points.
    weighted_wins = F.sum(points * (1 - win_prob)) + 1 / (strength + 1)
    weighted_losses = F.sum((game_count - points) * win_prob) + prior_win_prob
    agg_exprs = [
        F.sum(game_count).alias("games"),
        F.sum(points).alias("points"),
        strength.alias("strength"),
        (F.abs(weighted_wins - weighted_losses) / (F.sum(points) + 1)).alias("error"),
        (strength * F.pow(weighted_wins / weighted_losses, _STEP_SIZE)).alias(
            "next_strength"
        ),
    ]

    checkpointer = IterationCheckpointer()
    with CachedEdges(
        _aggregate_pairings(games).withColumnRenamed("white", "source")
    ) as pairings:
        sampler = HotKeySampler(pairings.rows)
        rated_pairings = pairings.rows.withColumns(
            {"white_value": F.lit(1.0), "black_value": F.lit(1.0)}
        )
        for _ in range(max_steps):
            fit_df = (
                _unpivot_pairings(rated_pairings.withColumnRenamed("source", "white"))
                .groupBy("player")
                .agg(*agg_exprs)
            )
            fit_df, metrics = store_with_metrics(
                checkpointer.materialize, fit_df, worst=F.max("error")
            )
            checkpointer.keep_only(fit_df)
            if (metrics["worst"] or 0.0) <= tolerance:
                return fit_df.select("player", "games", "points", "strength")
            estimates = fit_df.select("player", "next_strength")
            rated_pairings = pairings.leaving(estimates.toDF("vertex", "white_value"))
            lookup_df = estimates.toDF("player", "black_value")
            rated_pairings = look_up(
                rated_pairings,
                "black",
                lookup_df,
                "left",
                sampler,
                choose_iterative_join_hint(lookup_df),
            )
    raise RuntimeError(f"the strengths did not settle within {max_steps} steps")
