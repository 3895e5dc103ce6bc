"""Prediction, scoring, clustering and recommendation queries trained on the ``games`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooktally.chess import models, preferences
from rooktally.sources.dataset import read_table

# Models train on games before this date. The remaining games are held out for evaluation.
TRAINING_CUTOFF = date(2023, 10, 1)


def predict_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pre-game White win, Black win and draw probabilities for each holdout game."""
    return models.predict_outcomes(
        read_table(spark, data_dir, "games"), TRAINING_CUTOFF
    )


def predict_game_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of plies in each holdout game."""
    return models.predict_lengths(read_table(spark, data_dir, "games"), TRAINING_CUTOFF)


def detect_computer_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players with at least ten appearances by similarity to declared computer players."""
    return models.score_computer_likelihood(
        read_table(spark, data_dir, "games"), min_appearances=10
    )


def cluster_player_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into five clusters by their opening repertoire as White."""
    return preferences.cluster_players(
        read_table(spark, data_dir, "games"), min_games=10
    )


def recommend_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five openings that each player has not yet played as White."""
    games = read_table(spark, data_dir, "games")
    openings = read_table(spark, data_dir, "openings")
    return preferences.recommend_openings(games, openings, TRAINING_CUTOFF, count=5)
