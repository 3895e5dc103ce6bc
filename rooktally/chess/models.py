"""Predictive models trained on stored games.

Models are fitted with MLlib and applied as column expressions. Every training set includes a few
neutral pseudo-examples as a prior, so fitting succeeds even on single-class or empty data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rooktally.chess.ratings import RATING_SCALE
from rooktally.chess.sides import (
    DECLARED_COMPUTER,
    explode_sides,
    filter_finished_games,
    pick_by_color,
)
from rooktally.functions.linear import weighted_sum
from rooktally.functions.results import BLACK, DRAW, WHITE, outcome
from rooktally.sources.scratch import checkpoint

_OUTCOME_CLASSES = (WHITE, BLACK, DRAW)

# Baselines used to impute missing values and center the features near zero.
_BASELINE_RATING = 1500
_BASELINE_PLIES = 60
_BASELINE_SECONDS = 300

# Total time is the base time plus this many increments. Under three minutes counts as bullet.
_NOMINAL_MOVES = 40
_BULLET_SECONDS = 180

# Features are scaled to a spread of about 1, then discretized into bins of this width.
_FEATURE_BIN_WIDTH = 0.05


def _clamp(value: Column, limit: float = 4) -> Column:
    """Clamp ``value`` to ``[-limit, limit]`` so outlier ratings or lengths cannot skew a fit."""
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)


def _scale_rating(elo: Column) -> Column:
    """Center a rating on the baseline and divide by the rating scale. Treat 0 as missing."""
    return (F.when(elo > 0, elo) - _BASELINE_RATING) / RATING_SCALE


def _build_rating_features() -> dict[str, Column]:
    """Build features for White's rating advantage, its absolute value and the mean rating."""
    white_rating = _scale_rating(F.col("white_elo"))
    black_rating = _scale_rating(F.col("black_elo"))
    rating_diff = _clamp(F.coalesce(white_rating - black_rating, F.lit(0.0)))
    mean_rating = _clamp(F.coalesce((white_rating + black_rating) / 2, F.lit(0.0)))
    return {"lead": rating_diff, "mismatch": F.abs(rating_diff), "level": mean_rating}


def _time_control_seconds() -> Column:
    """Parse a time control such as ``180+2`` or ``40/7200`` into total seconds per side."""
    base, increment = (
        F.regexp_extract(
            "time_control", r"\A(?:\d+/)?(\d{1,9})(?:\+(\d{1,9}))?\z", group
        )
        for group in (1, 2)
    )
    total_increment = _NOMINAL_MOVES * F.concat(F.lit("0"), increment).cast("double")
    return F.coalesce(
        F.nullif(base, F.lit("")).cast("double") + total_increment,
        F.lit(_BASELINE_SECONDS),
    )


def _train_test_split(games: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split games that have both ratings into train (before ``cutoff``) and test (on or after)."""
    rated_df = games.where(
        F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull()
    )
    is_train = F.col("played_at") < F.lit(cutoff)
    return rated_df.where(is_train), rated_df.where(~is_train)


def _group_by_feature_bins(
    games: DataFrame, features: Iterable[str], *keys: Column
) -> GroupedData:
    """Group games by binned features, so the cost per training pass does not grow with the data."""
    bins = [
        (F.rint(F.col(name) / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH).alias(name)
        for name in features
    ]
    return games.groupBy(*keys, *bins)


def _build_training_examples(
    df: DataFrame, features: Sequence[str], imaginary: Sequence[float]
) -> DataFrame:
    """Build MLlib ``(features, label, weight)`` rows, plus a pseudo-example per ``imaginary`` label."""
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.explode(F.lit(list(imaginary))), F.lit(1.0)
    )
    observed_df = df.select(F.array(*features).alias("features"), "label", "weight")
    return observed_df.union(prior_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def predict_outcomes(games: DataFrame, cutoff: date) -> DataFrame:
    """Predict outcome probabilities for finished games played on or after ``cutoff``.

    Trains a multinomial logistic regression on both players' ratings in earlier games.
    Returns ``(game_no, outcome, p_white, p_black, p_draw)``.
    """
    features = _build_rating_features()
    train_df, test_df = (
        df.withColumns(features)
        for df in _train_test_split(filter_finished_games(games), cutoff)
    )
    label = (
        F.array_position(F.lit(list(_OUTCOME_CLASSES)), F.col("outcome")) - 1
    ).alias("label")
    binned_df = checkpoint(
        _group_by_feature_bins(train_df, features, label).agg(
            F.count("*").alias("weight")
        )
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(
        _build_training_examples(
            binned_df, list(features), imaginary=range(len(_OUTCOME_CLASSES))
        )
    )

    exp_logits = {
        f"p_{name.lower()}": F.exp(
            _clamp(weighted_sum(features, weights, intercept), limit=30)
        )
        for name, weights, intercept in zip(
            _OUTCOME_CLASSES, model.coefficientMatrix.toArray(), model.interceptVector
        )
    }
    total = sum(map(F.col, exp_logits))
    probabilities = [(F.col(name) / total).alias(name) for name in exp_logits]
    return test_df.withColumns(exp_logits).select("game_no", "outcome", *probabilities)


def predict_lengths(games: DataFrame, cutoff: date) -> DataFrame:
    """Return ``(game_no, ply_count, predicted_plies)`` for games played on or after ``cutoff``.

    Trains a linear regression on the log length of earlier games, so it targets the typical length
    rather than the mean. Features cover ratings, computer flags and thinking time. Thinking time is
    numeric, so unseen time controls need no special handling.
    """
    computer_flags = [
        F.col(f"{side}_is_comp").eqNullSafe(DECLARED_COMPUTER)
        for side in ("white", "black")
    ]
    features = {
        **_build_rating_features(),
        "thinking_time": F.log1p(F.col("seconds")) - F.log1p(F.lit(_BASELINE_SECONDS)),
        "is_bullet": (F.col("seconds") < _BULLET_SECONDS).cast("double"),
        "computers": sum(flag.cast("double") for flag in computer_flags),
    }
    valid_df = games.where(F.col("ply_count") >= 0).withColumn(
        "seconds", _time_control_seconds()
    )
    train_df, test_df = _train_test_split(valid_df.withColumns(features), cutoff)
    label = F.log1p("ply_count") - F.log1p(F.lit(_BASELINE_PLIES))
    aggs = F.avg(label).alias("label"), F.count("*").alias("weight")
    binned_df = checkpoint(_group_by_feature_bins(train_df, features).agg(*aggs))
    estimator = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3)
    model = estimator.fit(
        _build_training_examples(binned_df, list(features), imaginary=[-0.1, 0.1])
    )

    predicted_ratio = F.exp(weighted_sum(features, model.coefficients, model.intercept))
    predicted_plies = F.greatest(
        predicted_ratio * (_BASELINE_PLIES + 1) - 1, F.lit(0.0)
    )
    return test_df.select(
        "game_no", "ply_count", predicted_plies.alias("predicted_plies")
    )


def score_computer_likelihood(
    games: DataFrame, min_appearances: int = 10, folds: int = 3
) -> DataFrame:
    """Score how closely each player's behavior resembles that of declared computers.

    Fits a logistic regression on rating, win rate, game length, activity and time-of-day
    regularity. Players are assigned to ``folds`` by a hash of their game numbers and scored
    out-of-fold, so a player's own flags never leak into their score.
    Returns ``(player, appearances, declared, computer_score)``.
    """
    hour_angle = F.radians(F.hour("played_at") * 15)
    features = {
        "level": F.avg(_scale_rating(pick_by_color("white_elo", "black_elo"))),
        "success": F.avg((outcome(F.col("result")) == F.col("color")).cast("double"))
        - 0.5,
        "length": F.avg("ply_count") / _BASELINE_PLIES - 1,
        "activity": F.log10(F.count("*") / min_appearances),
        # Before centering: near 1 if always playing at the same hour, near 0 if spread evenly.
        "regularity": F.hypot(F.avg(F.sin(hour_angle)), F.avg(F.cos(hour_angle))) - 0.5,
    }
    is_declared = pick_by_color("white_is_comp", "black_is_comp").eqNullSafe(
        DECLARED_COMPUTER
    )
    players = checkpoint(
        explode_sides(games)
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.count("*").alias("appearances"),
            F.bool_or(is_declared).alias("declared"),
            F.pmod(F.min(F.xxhash64("game_no", "color")), F.lit(folds)).alias("fold"),
            *[_clamp(value).alias(name) for name, value in features.items()],
        )
        .where(F.col("appearances") >= min_appearances)
        .fillna(0.0, list(features))
    )

    labeled_df = players.withColumns(
        {"label": F.col("declared").cast("double"), "weight": F.lit(1.0)}
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-3)
    margins = []
    for fold in range(folds):
        train_df = labeled_df.where(F.col("fold") != fold)
        model = estimator.fit(
            _build_training_examples(train_df, list(features), imaginary=[0, 1])
        )
        margins.append(weighted_sum(features, model.coefficients, model.intercept))
    score = 1 / (1 + F.exp(-F.array(*margins)[F.col("fold")]))
    return players.select(
        "player", "appearances", "declared", score.alias("computer_score")
    )
