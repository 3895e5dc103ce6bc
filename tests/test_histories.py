"""Test streaks, sessions and the opening tree when one player or game spans many partitions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from rooktally.chess.moves import build_opening_tree
from rooktally.chess.players import sessionize_games, compute_streaks
from tests.helpers import to_multiset, settings

pytestmark = pytest.mark.usefixtures("as_if_large")

GAMES_SCHEMA = (
    "game_no bigint, white string, black string, played_at timestamp_ntz, result string"
)


@pytest.mark.parametrize("longest_run", [1, 30, 400])
def test_streaks_span_partitions(spark, longest_run):
    rng, results = random.Random(longest_run), []
    while len(results) < 800:
        results += [rng.choice(["1-0", "0-1", "1/2-1/2"])] * rng.randint(1, longest_run)
    games = [
        (i, "a", "b", datetime(2023, 1, 1), result) for i, result in enumerate(results)
    ]
    rng.shuffle(games)

    longest_streaks = Counter()
    for result, streak in groupby(results):
        longest_streaks[result] = max(longest_streaks[result], len(list(streak)))
    wins = longest_streaks["1-0"]
    losses = longest_streaks["0-1"]
    expected = [("a", len(games), wins, losses), ("b", len(games), losses, wins)]
    assert to_multiset(
        compute_streaks(spark.createDataFrame(games, GAMES_SCHEMA))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "start", [datetime(2023, 3, 12, 1, 0), datetime(1969, 12, 31, 22, 45)]
)
def test_session_ends_only_when_gap_is_exceeded_regardless_of_time_zone(spark, start):
    times = [
        start + timedelta(seconds=seconds)
        for seconds in (0, 1800, 3600, 3600, 5401, 7201)
    ]
    games_df = spark.createDataFrame(
        [(1, "a", "b", time, "1-0") for time in times], GAMES_SCHEMA
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = to_multiset(sessionize_games(games_df).where("player = 'a'"))
    assert actual == to_multiset(
        [("a", times[0], times[3], 4, 4), ("a", times[4], times[5], 2, 2)]
    )


@pytest.mark.parametrize("min_games", [1, 2, 5, 8])
def test_opening_tree_matches_brute_force_prefix_counts(spark, min_games):
    rng = random.Random(min_games)
    lines = [
        rng.choices(["e4", "e4", "e4x", "d4"], k=rng.randrange(12)) for _ in range(300)
    ]
    lines += [["c4"] * 40] * 150
    prefix_counts = Counter(
        " ".join(line[: i + 1]) for line in lines for i in range(len(line))
    )
    games = [(" ".join(line), "1-0") for line in lines]
    tree_df = build_opening_tree(
        spark.createDataFrame(games, "moves string, result string"), min_games
    )
    expected = [
        (line, count) for line, count in prefix_counts.items() if count >= min_games
    ]
    assert to_multiset(tree_df.select("line", "games")) == to_multiset(expected)


def test_opening_tree_handles_very_long_game(spark):
    games = [("e4 e5", "1-0")] * 5 + [("e4 " + "h6 " * 200_000, "0-1")]
    tree_df = build_opening_tree(
        spark.createDataFrame(games, "moves string, result string")
    )
    assert to_multiset(tree_df) == to_multiset(
        [("e4", 1, 6, 5, 1, 0), ("e4 e5", 2, 5, 5, 0, 0)]
    )
