"""Players' opening preferences as White, by ECO volume (the code's first letter, A to E)."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.functions.linear import weighted_sum
from rooktally.operators.aggregates import count_by
from rooktally.operators.ordering import rank_within_group, top_n_per_group
from rooktally.operators.shares import with_share_of_group, with_share_of_total
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import checkpoint, materialize

ECO_VOLUMES = "ABCDE"

_SHARE_COLUMNS = [f"share_{volume.lower()}" for volume in ECO_VOLUMES]

# Openings are ranked by popularity within a scope (`shelf`): one per volume, plus this global one.
_ALL_VOLUMES = "all"


def cluster_players(
    games: DataFrame, min_games: int = 10, max_steps: int = 1000
) -> DataFrame:
    """Return ``games``, volume shares and ``cluster_id`` (0-4) for players with ``min_games`` or more.

    Runs k-means with one one-hot initial centroid per volume. Unlike random initialization, this
    gives the same clusters regardless of partitioning, and cluster 0 is the one seeded by volume A.
    Raises ``RuntimeError`` if the centroids have not converged after ``max_steps`` iterations.
    """
    valid_df = games.where(
        F.col("white").isNotNull() & F.col("eco").rlike(rf"\A[{ECO_VOLUMES}]\d\d\z")
    )
    shares = [
        F.avg(F.col("eco").startswith(volume).cast("int")).alias(name)
        for volume, name in zip(ECO_VOLUMES, _SHARE_COLUMNS)
    ]
    players = checkpoint(
        valid_df.groupBy(F.col("white").alias("player"))
        .agg(F.count("*").alias("games"), *shares)
        .where(F.col("games") >= min_games)
    )

    centroids = np.eye(len(ECO_VOLUMES))
    for _ in range(max_steps):
        prev_centroids = centroids.copy()
        for cluster_id, *mean in (
            players.groupBy(_nearest_centroid(prev_centroids))
            .avg(*_SHARE_COLUMNS)
            .collect()
        ):
            centroids[cluster_id] = mean
        if np.allclose(centroids, prev_centroids, atol=1e-4):
            return players.withColumn("cluster_id", _nearest_centroid(centroids))
    raise RuntimeError(f"the clusters did not settle within {max_steps} steps")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    # Squared distance, omitting the share vector's squared norm, which is equal for all centroids.
    costs = F.array(
        *[
            weighted_sum(_SHARE_COLUMNS, -2 * centroid, centroid @ centroid)
            for centroid in centroids
        ]
    )
    return (F.array_position(costs, F.array_min(costs)) - 1).cast("int")


def recommend_openings(
    games: DataFrame,
    openings: DataFrame,
    cutoff: date,
    count: int = 5,
    min_games: int = 5,
    prior_weight: float = 1.0,
) -> DataFrame:
    """Return ``(player, position, eco)`` for each player's top openings unplayed before ``cutoff``.

    An opening's score is the player's game count in its volume times its popularity within that
    volume, plus ``prior_weight`` times its overall popularity. Popularity counts distinct players,
    so a single high-volume account cannot dominate it.

    To avoid a cross join of players and openings, only the top candidates are scored: the best
    unplayed openings must rank near the top either overall or in a volume the player has played.
    """
    history_df = games.where(
        F.col("white").isNotNull() & (F.col("played_at") < F.lit(cutoff))
    )
    counts_df = count_by(
        history_df.withColumnRenamed("white", "player"), ["player", "eco"], "games"
    )
    played_df = materialize(look_up(counts_df, "eco", openings.select("eco"), "semi"))

    # If a player has played n openings in a scope, its top n + `count` include `count` unplayed ones.
    totals_df = played_df.groupBy("player").agg(F.sum("games").alias("total"))
    candidate_ranks = F.sequence(F.lit(1), F.size("tried") + count)
    candidates_df = (
        _explode_volume_scopes(
            played_df.join(
                totals_df.where(F.col("total") >= min_games), "player", "semi"
            )
        )
        .groupBy("player", "shelf")
        .agg(F.sum("games").alias("games"), F.collect_list("eco").alias("tried"))
        .withColumn("place", F.explode(candidate_ranks))
        .withColumn("slot", F.concat_ws(" ", "shelf", "place"))
    )

    affinity = F.when(
        F.col("shelf") != _ALL_VOLUMES, F.col("games") * F.col("in_volume")
    ).otherwise(0)
    scores_df = (
        look_up(candidates_df, "slot", _rank_candidate_openings(played_df, openings))
        .where(~F.array_contains("tried", F.col("eco")))
        .groupBy("player", "eco")
        .agg(F.max(affinity + prior_weight * F.col("overall")).alias("score"))
    )
    top_df = top_n_per_group(scores_df, ["player"], [F.desc("score"), "eco"], count)
    return top_df.select("player", "position", "eco")


def _explode_volume_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice, with ``shelf`` set to its ECO volume and to the global scope."""
    scopes = F.array(F.substring("eco", 1, 1), F.lit(_ALL_VOLUMES))
    return df.withColumn("shelf", F.explode(scopes))


def _rank_candidate_openings(played_df: DataFrame, openings: DataFrame) -> DataFrame:
    """Map each ``slot`` (scope and rank) to its opening and ``in_volume``/``overall`` popularity."""
    # Apply add-one smoothing to the player counts so unplayed openings can be recommended too.
    player_counts_df = count_by(
        played_df.select("eco").union(openings.select("eco")), ["eco"], "fans"
    )
    volumes_df = player_counts_df.withColumn("volume", F.substring("eco", 1, 1))
    shares_df = with_share_of_group(volumes_df, ["volume"], "fans", "in_volume")
    scoped_df = _explode_volume_scopes(
        with_share_of_total(shares_df, "fans", "overall")
    )
    ranked_df = rank_within_group(
        scoped_df, ["shelf"], [F.desc("fans"), "eco"], "place"
    )
    join_key = F.concat_ws(" ", "shelf", "place").alias("slot")
    return materialize(ranked_df.select(join_key, "eco", "in_volume", "overall"))
