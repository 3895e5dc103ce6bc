"""Outcome and game length statistics by opening, rating, month and player type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooktally.chess.sides import DECLARED_COMPUTER, filter_finished_games, played_month
from rooktally.functions.moves import closing_comment
from rooktally.functions.ratios import truncating_divide
from rooktally.functions.results import BLACK, DRAW, WHITE, outcome, outcome_count_aggs
from rooktally.operators.aggregates import count_by, integer_mean
from rooktally.operators.joins import join
from rooktally.operators.shares import with_share_of_group, with_share_of_total

_RATE_COLUMN_NAMES = {WHITE: "white_rate", BLACK: "black_rate", DRAW: "draw_rate"}


def _outcome_rate_aggs(game_count: Column) -> list[Column]:
    """Build aggregates for total games and outcome rates, weighting each row by ``game_count``."""
    outcome_counts = {
        name: F.sum(F.when(F.col("outcome") == label, game_count).otherwise(0))
        for label, name in _RATE_COLUMN_NAMES.items()
    }
    total = F.sum(game_count)
    return [
        total.alias("games"),
        *[(count / total).alias(name) for name, count in outcome_counts.items()],
    ]


def _outcome_count_aggs_with_unfinished() -> list[Column]:
    game_outcome = outcome(F.col("result"))
    return [
        *outcome_count_aggs(game_outcome),
        F.count_if(game_outcome.isNull()).alias("unfinished"),
    ]


def summarize_by_opening_family(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Return the game count, outcome rates and ``share`` of all games for each opening family."""
    counts_df = count_by(filter_finished_games(games), ["eco", "outcome"], "count")
    families_df = (
        counts_df.join(openings, "eco")
        .groupBy("family")
        .agg(*_outcome_rate_aggs(F.col("count")))
    )
    return with_share_of_total(families_df, "games")


def summarize_by_rating_gap(games: DataFrame, step: int = 50) -> DataFrame:
    """Return outcome counts and White's score by rating advantage, floored to ``step`` buckets."""
    gap = F.col("white_elo").cast("bigint") - F.col("black_elo")
    counts_df = (
        filter_finished_games(games.where(gap.isNotNull()))
        .groupBy((gap - F.pmod(gap, F.lit(step))).alias("gap_from"))
        .agg(*outcome_count_aggs(F.col("outcome")))
    )
    white_wins = F.col("white_wins")
    black_wins = F.col("black_wins")
    draws = F.col("draws")
    score = (white_wins + draws / 2) / (white_wins + black_wins + draws)
    return counts_df.withColumn("white_score", score)


def summarize_by_month(games: DataFrame) -> DataFrame:
    """Return outcome counts at three levels of ``grain``: ``detail``, ``month`` and ``total``.

    There is one detail row per month and time control. The total row exists even for empty input.
    """
    keys = ["played_month", "time_control"]
    dated_df = games.where(F.col("played_at").isNotNull())
    detail_df = dated_df.groupBy(played_month(), "time_control").agg(
        *_outcome_count_aggs_with_unfinished()
    )
    # Re-aggregating the detail rows reuses their shuffle, whereas a rollup would triple the input.
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in detail_df.columns[len(keys) :]
    ]
    monthly_df = (
        detail_df.groupBy("played_month").agg(*sums).withColumn("grain", F.lit("month"))
    )
    total_df = detail_df.agg(*sums).withColumn("grain", F.lit("total"))
    return (
        detail_df.select(F.lit("detail").alias("grain"), "*")
        .unionByName(monthly_df, allowMissingColumns=True)
        .unionByName(total_df, allowMissingColumns=True)
    )


def summarize_by_day(games: DataFrame, late_hours: int = 24) -> DataFrame:
    """Return outcome counts and ``late_rows`` for each day of play. Also supports streaming input.

    A row is late if it was loaded more than ``late_hours`` after the game began.
    """
    load_delay = F.col("loaded_at") - F.col("played_at")
    late_rows = F.count_if(
        load_delay > F.make_dt_interval(hours=F.lit(late_hours))
    ).alias("late_rows")
    return (
        games.where(F.col("played_at").isNotNull())
        .groupBy(F.col("played_at").cast("date").alias("played_on"))
        .agg(*_outcome_count_aggs_with_unfinished(), late_rows)
    )


def summarize_by_player_type(games: DataFrame) -> DataFrame:
    """Return outcome rates and mean game length for each pairing of ``human`` and ``computer``."""
    player_types = [
        F.when(F.col(f"{side}_is_comp") == DECLARED_COMPUTER, "computer")
        .otherwise("human")
        .alias(f"{side}_kind")
        for side in ("white", "black")
    ]
    mean_length = integer_mean(F.col("ply_count")).cast("int").alias("avg_ply_count")
    return (
        filter_finished_games(games)
        .groupBy(*player_types)
        .agg(*_outcome_rate_aggs(F.lit(1)), mean_length)
    )


def count_termination_reasons(games: DataFrame) -> DataFrame:
    """Count games by outcome and closing comment, returning ``(outcome, reason, games, share)``."""
    reasons_df = filter_finished_games(games).withColumn(
        "reason", closing_comment(F.col("moves"))
    )
    counts_df = count_by(reasons_df, ["outcome", "reason"], "games")
    return with_share_of_group(counts_df, ["outcome"], "games")


def find_duplicate_games(games: DataFrame) -> DataFrame:
    """Return duplicated game numbers with their row count, load times and distinct result count.

    ``latest_result`` is the most recently loaded result, with ties going to the greatest value.
    """
    versions_df = games.groupBy("game_no", "result").agg(
        F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    per_game_df = versions_df.groupBy("game_no").agg(
        F.sum("copies").alias("copies"),
        F.count("result").alias("distinct_results"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.max(F.struct("last_loaded_at", "result"))["result"].alias("latest_result"),
    )
    return per_game_df.where(F.col("copies") > 1)


def summarize_length_by_rating_band(games: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the min, max, mean and median game length for each band of White's rating.

    Each game is assigned to the highest band whose ``min_elo`` it meets, with ties going to the
    lowest band id. The median is the exact lower median, computed from a histogram to avoid
    sorting each band's games.
    """
    valid_df = games.where(
        F.col("white_elo").isNotNull() & F.col("ply_count").isNotNull()
    )
    counts_df = count_by(valid_df, ["white_elo", "ply_count"], "count")
    highest_band = F.min(
        F.struct(-F.col("min_elo").cast("bigint"), "band_id", "band_name")
    )
    histogram_df = (
        join(counts_df, bands, "white_elo", ">=", "min_elo")
        .groupBy(*counts_df.columns)
        .agg(highest_band.alias("band"))
        .groupBy("band.band_id", "band.band_name", "ply_count")
        .agg(F.sum("count").alias("count"))
    )
    band_window = Window.partitionBy("band_id")
    length, count = F.col("ply_count"), F.col("count")
    reaches_median = 2 * F.sum(count).over(band_window.orderBy(length)) >= F.sum(
        count
    ).over(band_window)
    mean = truncating_divide(F.sum(length * count), F.sum(count))
    return (
        histogram_df.withColumn("reaches_middle", reaches_median)
        .groupBy("band_id", "band_name")
        .agg(
            F.sum(count).alias("games"),
            F.min(length).alias("min_ply_count"),
            F.max(length).alias("max_ply_count"),
            mean.cast("int").alias("avg_ply_count"),
            F.min(F.when(F.col("reaches_middle"), length)).alias("median_ply_count"),
        )
    )


def estimate_length_quantiles(
    games: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the game count and approximate length percentiles (``p10`` etc.) per time control.

    Each estimate is an observed length, with a relative rank error of at most ``rank_error``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("ply_count", fractions, round(1 / rank_error))
    return (
        games.where(F.col("ply_count").isNotNull())
        .groupBy("time_control")
        .agg(
            F.count("*").alias("games"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
