"""Test that models beat simple baselines on held-out games and have no target leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooktally.chess.models import (
    score_computer_likelihood,
    predict_lengths,
    predict_outcomes,
)
from rooktally.chess.preferences import cluster_players
from rooktally.plans import models
from rooktally.plans import sql_parts as sql
from rooktally.plans.models import TRAINING_CUTOFF
from rooktally.sources.dataset import read_table
from tests.helpers import assert_same_rows, to_multiset, run_sql

BEFORE_CUTOFF_FILTER = f"played_at < '{TRAINING_CUTOFF}'"
BOTH_RATED_FILTER = "white_elo IS NOT NULL AND black_elo IS NOT NULL"


def test_outcome_probabilities_beat_class_prior_baseline(spark, any_data):
    games_sql = f"WITH {sql.FINISHED_GAMES_CTE} SELECT game_no, outcome FROM finished WHERE {BOTH_RATED_FILTER}"
    rows = models.predict_outcome(spark, any_data).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        run_sql(any_data, f"{games_sql} AND NOT {BEFORE_CUTOFF_FILTER}")
    )
    assert all(min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in rows)
    if len(rows) >= 500:
        train_counts = Counter(
            outcome
            for _, outcome in run_sql(
                any_data, f"{games_sql} AND {BEFORE_CUTOFF_FILTER}"
            )
        )
        baseline_log_loss = fmean(
            -math.log(train_counts[row.outcome] / train_counts.total()) for row in rows
        )
        assert (
            fmean(-math.log(row[f"p_{row.outcome.lower()}"]) for row in rows)
            < 0.8 * baseline_log_loss
        )


def test_predicted_lengths_beat_mean_baseline(spark, any_data):
    games_sql = f"SELECT game_no, ply_count FROM games WHERE {BOTH_RATED_FILTER} AND ply_count >= 0"
    rows = models.predict_game_length(spark, any_data).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        run_sql(any_data, f"{games_sql} AND NOT {BEFORE_CUTOFF_FILTER}")
    )
    assert all(0 <= row.predicted_plies < math.inf for row in rows)
    if len(rows) >= 500:
        train_mean = fmean(
            plies
            for _, plies in run_sql(any_data, f"{games_sql} AND {BEFORE_CUTOFF_FILTER}")
        )
        baseline_mae = fmean(abs(row.ply_count - train_mean) for row in rows)
        assert (
            fmean(abs(row.ply_count - row.predicted_plies) for row in rows)
            < 0.87 * baseline_mae
        )


@pytest.mark.parametrize("predict", [predict_outcomes, predict_lengths])
def test_predictions_ignore_post_game_columns(spark, small_data, predict):
    games_df = read_table(spark, small_data, "games").where(
        "result = '1-0' OR result = '0-1'"
    )
    games_df = games_df.where("ply_count >= 0")
    overrides = {"result": "1/2-1/2", "moves": "", "ply_count": 1, "eco": "A00"}
    altered_df = games_df.withColumns(
        {
            name: F.when(F.expr(BEFORE_CUTOFF_FILTER), F.col(name)).otherwise(v)
            for name, v in overrides.items()
        }
    )
    expected_df, actual_df = (
        predict(df, TRAINING_CUTOFF).drop("outcome", "ply_count")
        for df in (games_df, altered_df)
    )
    assert np.allclose(
        sorted(expected_df.collect()), sorted(actual_df.collect()), rtol=0, atol=1e-6
    )


def test_computer_scores_rank_declared_computers_high(spark, any_data):
    eligible_players_sql = f"""WITH {sql.SIDES_CTE}
        SELECT player, count(*),
            count(*) FILTER (if(color = 'White', white_is_comp, black_is_comp) = 'Yes') > 0
        FROM sides WHERE player IS NOT NULL GROUP BY player HAVING count(*) >= 10"""
    rows = models.detect_computer_players(spark, any_data).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_sql(any_data, eligible_players_sql)
    )
    assert all(0 <= row.computer_score <= 1 for row in rows)
    human_scores, computer_scores = (
        [row[3] for row in rows if row.declared == label] for label in (False, True)
    )
    if min(len(human_scores), len(computer_scores)) >= 15:
        assert np.greater.outer(computer_scores, human_scores).mean() > 0.85


def test_computer_score_ignores_own_flags_and_player_names(spark, small_data):
    games_df = read_table(spark, small_data, "games")
    before = (
        score_computer_likelihood(games_df).where("declared").orderBy("player").first()
    )
    for side in ("white", "black"):
        masked_flag = F.when(F.col(side) != before.player, F.col(f"{side}_is_comp"))
        games_df = games_df.withColumns(
            {f"{side}_is_comp": masked_flag, side: F.concat(F.lit("x"), side)}
        )
    after = (
        score_computer_likelihood(games_df)
        .where(F.col("player") == "x" + before.player)
        .first()
    )
    assert not after.declared
    assert after.computer_score == pytest.approx(before.computer_score)


def test_clustering_raises_when_not_converged(spark, small_data):
    with pytest.raises(RuntimeError, match="settle"):
        cluster_players(read_table(spark, small_data, "games"), max_steps=1)


def test_within_cluster_variance_is_low(spark, any_data):
    share_exprs = ", ".join(
        f"avg(starts_with(eco, '{volume}')::INT)" for volume in "ABCDE"
    )
    eligible_players_sql = f"""SELECT white, count(*), {share_exprs} FROM games
        WHERE white IS NOT NULL AND regexp_full_match(eco, '[A-E][0-9][0-9]')
        GROUP BY white HAVING count(*) >= 10"""
    rows = models.cluster_player_repertoires(spark, any_data).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(any_data, eligible_players_sql)
    )
    assert {row.cluster_id for row in rows} <= set(range(5))
    if len(rows) >= 50:
        features = np.array([row[2:-1] for row in rows])
        labels = np.array([row[-1] for row in rows])
        within_variance = sum(
            features[labels == i].var(axis=0).sum() * np.mean(labels == i)
            for i in set(labels)
        )
        assert within_variance < 0.2 * features.var(axis=0).sum()


def test_recommendations_are_unplayed_and_beat_popularity_baseline(spark, any_data):
    assert_valid_recommendations(spark, any_data)


def test_recommendations_beat_popularity_baseline_on_large_data(spark, large_data):
    assert assert_valid_recommendations(spark, large_data) >= 200


def assert_valid_recommendations(spark, data_dir):
    """Validate opening recommendations and return the number of players evaluated for hits."""
    codes = {code for (code,) in run_sql(data_dir, "SELECT eco FROM openings")}
    history_sql = f"""SELECT white, list(eco) FILTER ({BEFORE_CUTOFF_FILTER}), list(eco) FILTER (NOT {BEFORE_CUTOFF_FILTER})
        FROM games SEMI JOIN openings USING (eco) WHERE white IS NOT NULL GROUP BY white"""
    histories = {
        name: (train or [], set(test or []))
        for name, train, test in run_sql(data_dir, history_sql)
    }
    recommendations = defaultdict(list)
    for player, position, eco in sorted(
        models.recommend_openings(spark, data_dir).collect()
    ):
        recommendations[player].append(eco)
        assert position == len(recommendations[player])

    play_counts = Counter(
        code for train_codes, _ in histories.values() for code in train_codes
    )
    by_popularity = sorted(codes, key=lambda code: (-play_counts[code], code))
    num_evaluated = hits = baseline_hits = 0
    for player, (train_codes, test_codes) in histories.items():
        unplayed = (
            [code for code in by_popularity if code not in train_codes]
            if len(train_codes) >= 5
            else []
        )
        new_recommendations = set(recommendations[player]) & set(unplayed)
        assert (
            len(new_recommendations)
            == len(recommendations[player])
            == len(unplayed[:5])
        )
        num_evaluated += not test_codes.isdisjoint(unplayed)
        hits += not test_codes.isdisjoint(recommendations[player])
        baseline_hits += not test_codes.isdisjoint(unplayed[:5])
    if num_evaluated >= 200:
        assert hits > 1.3 * baseline_hits
    return num_evaluated
