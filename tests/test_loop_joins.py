"""Test that iterative algorithms do not broadcast per-player state on every iteration."""

from __future__ import annotations

import pytest

from rooktally.chess import networks, ratings
from rooktally.sources import scratch
from tests.helpers import get_executed_plan

NUM_PLAYERS = 8000


@pytest.fixture
def games(spark):
    """Create one game per player, with long synthetic names so few rows are needed to reach 1 MB."""
    games_df = spark.range(0, NUM_PLAYERS, 2, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS white",
        "sha2(string(id + 1), 512) AS black",
        "'1-0' AS result",
        "make_timestamp_ntz(2020, 1 + id % 4, 1, 0, 0, 0) AS played_at",
    )
    return scratch.materialize(games_df)


@pytest.fixture
def plans(games, monkeypatch):
    """Capture the executed plan of every DataFrame materialized after the ``games`` fixture."""
    captured_plans = []
    original_store = scratch._stored_in

    def capture_plan_and_store(directory, df, *args):
        captured_plans.append(get_executed_plan(df))
        return original_store(directory, df, *args)

    monkeypatch.setattr(scratch, "_stored_in", capture_plan_and_store)
    return captured_plans


@pytest.mark.parametrize("rate", [ratings.strengths, ratings.elo_by_month])
def test_ratings_are_not_broadcast(games, plans, rate):
    assert rate(games).count() == NUM_PLAYERS
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[2:])


def test_visited_players_are_not_broadcast(games, plans):
    star_df = games.selectExpr("'champion' AS white", "black", "result")
    bidirectional_df = star_df.union(star_df.select("black", "white", "result"))
    assert (
        networks.compute_win_distances(bidirectional_df).count() == NUM_PLAYERS // 2 + 1
    )
    assert "Broadcast" not in plans[-1]


@pytest.mark.parametrize(
    "split", [networks.player_communities, networks.opponent_components]
)
def test_group_labels_are_not_broadcast(games, plans, split):
    assert split(games).count() == NUM_PLAYERS
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
