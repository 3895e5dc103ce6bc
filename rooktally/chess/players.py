"""Per-player statistics and histories.

The data can be heavily skewed toward one account, so no function here sorts or collects all of a
player's games in a single task. Games are first pre-aggregated to a row count bounded by the number
of time periods or tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooktally.chess.sides import (
    explode_sides,
    filter_distinct_opponents,
    filter_finished_games,
    played_month,
    get_player_results,
    points_for_color,
    get_rating_observations,
)
from rooktally.functions.ratios import truncating_divide
from rooktally.functions.results import BLACK, DRAW, WHITE, outcome
from rooktally.operators.aggregates import count_by
from rooktally.operators.ordering import (
    SLICE_COLUMN,
    rank_within_group,
    partition_by_slice,
    sort_rows,
    top_n_per_group,
)


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Return each pair's head-to-head record across both colors. ``player_a`` sorts first by name."""
    result = F.col("outcome")
    player_a_color = F.when(F.col("white") < F.col("black"), WHITE).otherwise(BLACK)
    player_a = F.least("white", "black")
    player_b = F.greatest("white", "black")
    return (
        filter_finished_games(filter_distinct_opponents(games))
        .groupBy(player_a.alias("player_a"), player_b.alias("player_b"))
        .agg(
            F.count_if(result == player_a_color).alias("a_wins"),
            F.count_if((result != player_a_color) & (result != DRAW)).alias("b_wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def build_country_leaderboard(
    games: DataFrame, players: DataFrame, places: int = 10, min_games: int = 10
) -> DataFrame:
    """Return each country's top ``places`` players by score, among those with ``min_games`` or more."""
    eligible_df = (
        explode_sides(filter_finished_games(filter_distinct_opponents(games)))
        .groupBy("player")
        .agg(
            F.count("*").alias("games"),
            F.avg(points_for_color(F.col("color"))).alias("score"),
        )
        .where(F.col("games") >= min_games)
    )
    countries_df = players.select(F.col("handle").alias("player"), "country").dropna()
    order_by = [F.desc("score"), F.desc("games"), "player"]
    top_df = top_n_per_group(
        eligible_df.join(countries_df, "player"), ["country"], order_by, places
    )
    return top_df.select("country", "position", "player", "games", "score")


def rank_countries_by_game_length(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return ``(position, country, games, avg_ply_count)``, ranked by mean game length as White.

    Games are pre-aggregated per player, so the join key is not skewed.
    """
    totals_df = games.groupBy(F.col("white").alias("handle")).agg(
        F.count("ply_count").alias("games"), F.sum("ply_count").alias("plies")
    )
    mean = truncating_divide(F.sum("plies"), F.sum("games")).cast("int")
    countries_df = (
        totals_df.join(players.select("handle", "country").dropna(), "handle")
        .groupBy("country")
        .agg(F.sum("games").alias("games"), mean.alias("avg_ply_count"))
    )
    ranked_df = sort_rows(
        countries_df, "avg_ply_count", ascending=False, ties=["country"]
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def compute_repertoires(games: DataFrame) -> DataFrame:
    """Rank each player's openings as White by game count, with each opening's ``share``."""
    player_openings_df = games.select(F.col("white").alias("player"), "eco").dropna()
    counts_df = count_by(player_openings_df, ["player", "eco"], "games")
    # Each player now has only one row per ECO code, and both windows share one shuffle.
    share = F.col("games") / F.sum("games").over(Window.partitionBy("player"))
    return rank_within_group(
        counts_df.withColumn("share", share), ["player"], [F.desc("games"), "eco"]
    )


def compute_streaks(games: DataFrame) -> DataFrame:
    """Return each player's number of ``games`` and longest win and loss streaks.

    Games are range-partitioned into equal slices by player and time. Each player's rows in a slice
    are reduced to one summary, and the few summaries per player are then merged in order.
    """
    order_by = ["played_at", "game_no", "outcome"]
    dated_df = filter_distinct_opponents(games).where(F.col("played_at").isNotNull())
    results_df = get_player_results(dated_df, unfinished="skip").select(
        "player", *order_by
    )
    summaries_df = _summarize_streaks(
        partition_by_slice(results_df, ["player", *order_by]), order_by
    )

    sorted_summaries = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "summary")))[
        "summary"
    ]
    remaining_summaries = F.slice("parts", 2, F.size("parts"))
    merged_summary = F.aggregate(
        remaining_summaries, F.col("parts")[0], _merge_streak_summaries
    )
    return (
        summaries_df.groupBy("player")
        .agg(sorted_summaries.alias("parts"))
        .select("player", merged_summary.alias("whole"))
        .select("player", "whole.games", "whole.best", -F.col("whole.worst"))
        .toDF("player", "games", "longest_win_streak", "longest_loss_streak")
    )


def _summarize_streaks(results_df: DataFrame, order_by: list[str]) -> DataFrame:
    """Build a ``summary`` per player and slice: game count and first, last, best and worst streak.

    Streaks are signed lengths: 3 for three consecutive wins, -2 for two losses, 0 for draws.
    """
    window = Window.partitionBy("player", SLICE_COLUMN).orderBy(*order_by)
    row_number = F.col("number")
    result = F.col("outcome")
    streak = F.col("streak")
    streak_start = F.when(
        ~result.eqNullSafe(F.lag(result).over(window)), F.row_number().over(window)
    )
    sign = (
        F.when(result == "win", 1)
        .when(result == "lose", -1)
        .otherwise(0)
        .cast("bigint")
    )
    summary = F.struct(
        F.count("*").alias("games"),
        F.sum(F.when(F.col("since") == 1, sign)).alias("first"),
        F.max_by(streak, row_number).alias("last"),
        F.greatest(F.max(streak), F.lit(0)).alias("best"),
        F.least(F.min(streak), F.lit(0)).alias("worst"),
    )
    return (
        results_df.withColumns(
            {"number": F.row_number().over(window), "since": streak_start}
        )
        .withColumn(
            "since",
            F.max("since").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("streak", sign * (row_number - F.col("since") + 1))
        .groupBy("player", SLICE_COLUMN)
        .agg(summary.alias("summary"))
    )


def _merge_streak_summaries(earlier: Column, later: Column) -> Column:
    """Merge two consecutive summaries, combining any streak that spans their boundary."""
    trailing_streak = earlier["last"]
    leading_streak = later["first"]
    spanning_streak = F.when(
        F.signum(trailing_streak) == F.signum(leading_streak),
        trailing_streak + leading_streak,
    )

    def extend_outer_streak(summary: Column, field: str) -> Column:
        is_single_streak = F.abs(summary[field]) == summary["games"]
        return F.coalesce(
            F.when(is_single_streak, spanning_streak), summary[field]
        ).alias(field)

    return F.struct(
        (earlier["games"] + later["games"]).alias("games"),
        extend_outer_streak(earlier, "first"),
        extend_outer_streak(later, "last"),
        F.greatest(earlier["best"], later["best"], spanning_streak).alias("best"),
        F.least(earlier["worst"], later["worst"], spanning_streak).alias("worst"),
    )


def sessionize_games(games: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Split each player's games into sessions where start times are over ``max_gap_minutes`` apart.

    Games in the same time bucket of that width always share a session, so they are pre-aggregated
    per bucket and only the buckets are sorted.
    """
    max_gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    since_epoch = F.col("played_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    buckets_df = (
        explode_sides(
            filter_distinct_opponents(games).where(F.col("played_at").isNotNull())
        )
        # Division truncates toward zero, so the sign separates the two buckets around the epoch.
        .groupBy(
            "player",
            F.signum(since_epoch),
            F.call_function("div", since_epoch, max_gap),
        ).agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("last_game_at"),
            F.count("*").alias("games"),
            F.count_if(outcome(F.col("result")) == F.col("color")).alias("wins"),
        )
    )
    player_window = Window.partitionBy("player").orderBy("started_at")
    gap = F.col("started_at") - F.lag("last_game_at").over(player_window)
    return (
        buckets_df.withColumn("after_break", gap > max_gap)
        .withColumn("session_no", F.count_if("after_break").over(player_window))
        .groupBy("player", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_game_at").alias("last_game_at"),
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
        )
        .drop("session_no")
    )


def compute_rating_history(games: DataFrame) -> DataFrame:
    """Summarize each player's ratings by month, with the change since their last active month."""
    monthly_df = (
        get_rating_observations(games)
        .groupBy("player", played_month())
        .agg(
            F.count("*").alias("observations"),
            F.min("elo").alias("min_elo"),
            F.max("elo").alias("max_elo"),
            F.max(F.struct("played_at", "game_no", "elo"))["elo"].alias("closing_elo"),
        )
    )
    closing_elo = F.col("closing_elo").cast("bigint")
    previous_elo = F.lag(closing_elo).over(
        Window.partitionBy("player").orderBy("played_month")
    )
    return monthly_df.withColumn("elo_change", closing_elo - previous_elo)


def estimate_active_players(games: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return monthly game counts with approximate monthly and cumulative distinct player counts.

    A single scan builds a HyperLogLog sketch per month, and the cumulative estimate merges them.
    With ``2 ** 14`` registers, the standard error is 0.8%.
    """

    def build_sketch(side: str) -> Column:
        # Hash the names first, because sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(side).isNotNull(), F.xxhash64(side)), sketch_bits
        )

    monthly_df = (
        games.where(F.col("played_at").isNotNull())
        .groupBy(played_month())
        .agg(
            F.count("*").alias("games"),
            F.hll_union(build_sketch("white"), build_sketch("black")).alias("names"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch = F.hll_union_agg("names").over(Window.orderBy("played_month"))
    return monthly_df.select(
        "played_month",
        "games",
        F.hll_sketch_estimate("names").alias("approx_players"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_players_so_far"),
    )
