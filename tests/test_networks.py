"""Test ratings and graph algorithms against single-machine reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rooktally.chess.ratings import strengths
from rooktally.graphs import groups
from rooktally.graphs.groups import detect_communities, connected_components
from rooktally.graphs.rank import page_rank
from rooktally.operators import skew
from rooktally.plans import networks
from rooktally.plans import sql_parts as sql
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    run_sql,
    max_partition_share,
    treated_as_large,
)

EDGES_SCHEMA = "source int, target int"


def fetch_player_scores(data_dir):
    """Yield ``(month, player, opponent, points)`` for both sides of each finished game."""
    games = run_sql(
        data_dir,
        f"""WITH {sql.FINISHED_GAMES_CTE}
        SELECT date_trunc('month', played_at), white, black, outcome FROM finished
        WHERE white <> black""",
    )
    for month, white, black, outcome in games:
        points = {"White": 1.0, "Draw": 0.5, "Black": 0.0}[outcome]
        yield from [(month, white, black, points), (month, black, white, 1 - points)]


def fetch_victories(data_dir):
    return run_sql(
        data_dir, f"WITH {sql.VICTORIES_CTE} SELECT winner, loser FROM victories"
    )


def build_opponent_graph(data_dir):
    adjacency = defaultdict(set)
    for white, black in run_sql(
        data_dir, "SELECT white, black FROM games WHERE white <> black"
    ):
        adjacency[white].add(black)
        adjacency[black].add(white)
    return adjacency


def reference_connected_components(adjacency):
    """Map each vertex to the smallest vertex in its connected component."""
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = start
                stack += adjacency[vertex]
    return labels


def test_monthly_elo_matches_sequential_reference(spark, any_data):
    scores = [score for score in fetch_player_scores(any_data) if score[0] is not None]
    ratings = defaultdict(lambda: 1500.0)
    for current_month in sorted({score[0] for score in scores}):
        residuals_by_player = defaultdict(list)
        for month, player, opponent, points in scores:
            if month == current_month:
                expected_points = 1 / (
                    1 + 10 ** ((ratings[opponent] - ratings[player]) / 400)
                )
                residuals_by_player[player].append(points - expected_points)
        for player, residuals in residuals_by_player.items():
            ratings[player] += min(20, 700 / len(residuals)) * sum(residuals)
    game_counts = Counter(score[1] for score in scores)
    expected_rows = [
        (player, game_counts[player], rating) for player, rating in ratings.items()
    ]
    assert_same_rows(networks.elo_by_month(spark, any_data).collect(), expected_rows)


def test_fitted_strengths_reproduce_observed_points(spark, any_data):
    rows = networks.player_strength(spark, any_data).collect()
    strength = {row.player: row.strength for row in rows}
    game_counts = Counter()
    total_points = Counter()
    expected_points = Counter()
    for _, player, opponent, points in fetch_player_scores(any_data):
        game_counts[player] += 1
        total_points[player] += points
        expected_points[player] += strength[player] / (
            strength[player] + strength[opponent]
        )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (name, game_counts[name], total_points[name]) for name in game_counts
    )
    for player, estimate in strength.items():
        assert 0 < estimate < math.inf
        assert expected_points[player] + 2 * estimate / (estimate + 1) == pytest.approx(
            total_points[player] + 1, rel=0.02
        )


def test_strengths_converge_with_many_duplicate_games(spark):
    games_df = spark.range(200_000).selectExpr(
        "'a' AS white", "'b' AS black", "'1-0' AS result"
    )
    a, b = (row.strength for row in sorted(strengths(games_df).collect()))
    assert 200_000 * b / (a + b) + 2 * b / (b + 1) == pytest.approx(1, rel=0.02)


def reference_page_rank(edges):
    vertex_index = {
        vertex: i
        for i, vertex in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    edge_counts = np.zeros((len(vertex_index), len(vertex_index)))
    for source, target in edges:
        edge_counts[vertex_index[target], vertex_index[source]] += 1
    edge_counts[:, edge_counts.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(vertex_index)) - 0.85 * edge_counts / edge_counts.sum(
        axis=0
    )
    scores = np.linalg.solve(coefficients, np.full(len(vertex_index), 0.15)) / len(
        vertex_index
    )
    return dict(zip(vertex_index, scores))


def test_win_rank_is_within_one_percent_of_the_exact_solution(spark, any_data):
    victories = fetch_victories(any_data)
    exact_scores = reference_page_rank([(loser, winner) for winner, loser in victories])
    wins = Counter(winner for winner, _ in victories)
    losses = Counter(loser for _, loser in victories)
    rows = networks.win_graph_rank(spark, any_data).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (name, wins[name], losses[name]) for name in exact_scores
    )
    assert {row.player: row.score for row in rows} == pytest.approx(
        exact_scores, rel=0.01
    )


@pytest.mark.parametrize(
    "links",
    [[(0, 1)], [(i, i + 1) for i in range(14)] + [(14, 12)]],
    ids=["one link", "lasso"],
)
def test_page_rank_handles_dangling_nodes_and_rank_sinks(spark, links):
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in links], f"{EDGES_SCHEMA}, weight int"
    )
    scores = dict(page_rank(edges_df).collect())
    assert scores == pytest.approx(reference_page_rank(links), rel=0.01)


def test_win_distances_match_breadth_first_search(spark, any_data):
    victories = fetch_victories(any_data)
    wins = Counter(winner for winner, _ in victories)
    frontier = dict.fromkeys(sorted(wins, key=lambda name: (-wins[name], name))[:1])
    expected, distance = {}, 0
    while frontier:
        expected |= {
            player: (player, distance, parent) for player, parent in frontier.items()
        }
        next_edges = [
            edge
            for edge in victories
            if edge[1] in frontier and edge[0] not in expected
        ]
        frontier, distance = dict(sorted(next_edges, reverse=True)), distance + 1
    assert to_multiset(networks.win_distance(spark, any_data)) == to_multiset(
        expected.values()
    )


def test_connected_components_match_reference(spark, any_data):
    labels = reference_connected_components(build_opponent_graph(any_data))
    component_sizes = Counter(labels.values())
    expected = [
        (player, label, component_sizes[label]) for player, label in labels.items()
    ]
    assert to_multiset(networks.opponent_components(spark, any_data)) == to_multiset(
        expected
    )


def test_long_chain_is_single_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (901, 900), (950, 950)], EDGES_SCHEMA
    )
    expected = [(vertex, 0, 300) for vertex in chain] + [(900, 900, 2), (901, 900, 2)]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_giant_component_is_spread_across_partitions(spark, monkeypatch):
    partition_shares = []

    def look_up_spy(*args):
        joined_df = skew.look_up(*args)
        partition_shares.append(
            max_partition_share(joined_df) if joined_df.count() == 30_000 else 0
        )
        return joined_df

    monkeypatch.setattr(groups, "look_up", look_up_spy)
    edges_df = spark.range(30_000).selectExpr(
        "id AS source", "if(id < 10000, 0, id ^ 1) AS target"
    )
    assert connected_components(edges_df).where("group_size = 10000").count() == 10_000
    assert (
        sum(share > 0 for share in partition_shares) == 2
        and max(partition_shares) < 0.25
    )


def test_iterative_algorithms_sample_hot_keys_once_and_clean_up_checkpoints(
    spark, awkward_data, monkeypatch
):
    def count_scratch_entries():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*")))

    sampled_columns = []
    original_find = skew.find_hot_keys
    monkeypatch.setattr(
        skew,
        "find_hot_keys",
        lambda *args: sampled_columns.append(args[1]) or original_find(*args),
    )
    initial_count = count_scratch_entries()
    with treated_as_large(spark):
        networks.player_strength(spark, awkward_data).collect()
    assert sampled_columns == ["black"] and count_scratch_entries() - initial_count <= 2
    networks.win_graph_rank(spark, awkward_data).collect()
    assert count_scratch_entries() - initial_count <= 5


def modularity(adjacency, labels):
    endpoint_labels = [
        (labels[a], labels[b]) for a, neighbors in adjacency.items() for b in neighbors
    ]
    volumes = Counter(source for source, _ in endpoint_labels).values()
    internal_fraction = sum(
        source == target for source, target in endpoint_labels
    ) / len(endpoint_labels)
    return internal_fraction - sum(
        (volume / len(endpoint_labels)) ** 2 for volume in volumes
    )


def get_validated_communities(spark, data_dir):
    """Return each player's community after checking invariants that must hold for any dataset."""
    adjacency = build_opponent_graph(data_dir)
    rows = networks.player_communities(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (name, len(neighbors)) for name, neighbors in adjacency.items()
    )
    communities = {row.player: row.community for row in rows}
    components = reference_connected_components(adjacency)
    for player, label in communities.items():
        assert (
            communities[label] == label <= player
            and components[label] == components[player]
        )
    return communities


@pytest.mark.usefixtures("as_if_large")
def test_communities_are_valid_on_edge_case_data(spark, awkward_data, empty_data):
    assert get_validated_communities(spark, awkward_data)
    assert not get_validated_communities(spark, empty_data)


def test_communities_have_high_modularity(spark, large_data):
    communities = get_validated_communities(spark, large_data)
    assert modularity(build_opponent_graph(large_data), communities) > 0.62


def test_detects_planted_communities_in_large_graph(spark):
    rng = random.Random(0)
    adjacency = defaultdict(set)
    community_size = 4000
    num_communities = 10
    for _ in range(5 * community_size * num_communities):
        a, b = rng.sample(range(community_size * num_communities), 2)
        if rng.random() < 0.72:
            a, b = (
                a // community_size * community_size + offset
                for offset in rng.sample(range(community_size), 2)
            )
        adjacency[a].add(b)
        adjacency[b].add(a)
    edges_pdf = pd.DataFrame(
        [(a, b) for a, neighbors in adjacency.items() for b in neighbors if a < b]
    )
    detected_df = detect_communities(
        spark.createDataFrame(pa.table(edges_pdf)).toDF("source", "target")
    )
    planted_modularity = modularity(
        adjacency, {vertex: vertex // community_size for vertex in adjacency}
    )
    assert (
        modularity(adjacency, dict(detected_df.select("vertex", "group").collect()))
        > 0.95 * planted_modularity
    )


def test_loosely_connected_cliques_form_separate_communities(spark):
    clique_edges = [
        edge
        for start in (0, 10, 20)
        for edge in combinations(range(start, start + 8), 2)
    ]
    detected_df = detect_communities(
        spark.createDataFrame([*clique_edges, (0, 10), (11, 20)], EDGES_SCHEMA)
    )
    assert all(row.group == row.vertex // 10 * 10 for row in detected_df.collect())
