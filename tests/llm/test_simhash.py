"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rooktally.llm import anchors, queries
from rooktally.llm.anchors import replicate_to_anchors, find_near_duplicate_edges
from rooktally.llm.simhash import find_near_duplicate_groups
from tests.helpers import to_multiset, settings
from tests.llm.awkward_corpus import read_texts


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.uint64(
        [xxhash.xxh64(b" ".join(words[i : i + 4]), 42).intdigest() for i in starts]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(vertices, edges) -> dict[int, int]:
    neighbors, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for start in sorted(vertices):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in component_ids:
                component_ids[vertex] = start
                stack += neighbors[vertex]
    return component_ids


def reference_duplicate_groups(
    fingerprints: dict[int, int], distance: int
) -> dict[int, int]:
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def generate_near_fingerprints(
    rng: random.Random, count: int, bits, flip_counts
) -> set[int]:
    """Return a random signed fingerprint plus variants with some of the given bits flipped."""
    base = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.choice(flip_counts)))
        for _ in range(count)
    )
    return {(base ^ mask) - 2**63 for mask in [0, *masks]}


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")


def test_groups_match_brute_force_reference(spark, any_corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(any_corpus).items()
    }
    groups = reference_duplicate_groups(fingerprints, 4)
    expected = [
        (doc_id, f"{fp:016x}", groups[doc_id]) for doc_id, fp in fingerprints.items()
    ]
    assert to_multiset(queries.simhash_groups(spark, any_corpus)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_finds_near_duplicates_regardless_of_bit_positions(spark, distance):
    rng = random.Random(distance)
    bit_sets = [range(64), range(32), range(32, 64), [0, 1, 30, 31, 32, 33, 62, 63]]
    fingerprints = set().union(
        *(
            generate_near_fingerprints(rng, 1, bits, range(1, 7))
            for bits in bit_sets * 100
        )
    )
    edges = find_near_duplicate_edges(
        make_fingerprints_df(spark, fingerprints), distance
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups({fp: fp for fp in fingerprints}, distance)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_anchor_is_split_with_bounded_edge_count(spark):
    rng = random.Random(1)
    fingerprints = generate_near_fingerprints(
        rng, 600, range(32, 50), range(4)
    ) | generate_near_fingerprints(rng, 400, range(32), [4, 5])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = find_near_duplicate_edges(
            make_fingerprints_df(spark, fingerprints), 4, cell_size=64
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups({fp: fp for fp in fingerprints}, 4)
    assert len(edges) < 8 * len(fingerprints)


def test_each_half_is_within_one_bit_of_its_home_anchor(spark):
    fingerprints = generate_near_fingerprints(
        random.Random(2), 200, range(64), range(64)
    )
    home_rows = (
        replicate_to_anchors(make_fingerprints_df(spark, fingerprints), 4)
        .where("at_home")
        .collect()
    )
    assert len(home_rows) == 2 * len(fingerprints)
    for anchor, fp, _ in home_rows:
        half = fp >> 32 if anchor >> 32 else fp
        assert ((anchor ^ half) % 2**32).bit_count() <= 1


def test_replication_factor_is_bounded(spark):
    fingerprints = generate_near_fingerprints(
        random.Random(3), 200, range(64), range(64)
    )
    assert replicate_to_anchors(
        make_fingerprints_df(spark, fingerprints), 4
    ).count() < 27 * len(fingerprints)


@pytest.mark.parametrize("distance", range(1, anchors.MAX_DISTANCE + 1))
def test_finds_pairs_detectable_through_only_one_half(spark, distance):
    rng, pairs = random.Random(distance), []
    low, high = range(32), range(32, 64)
    for near_half, far_half, max_flips in [
        (low, high, distance // 2),
        (high, low, (distance - 1) // 2),
    ]:
        for count in range(max_flips + 1):
            choices = list(combinations(near_half, count))
            for bits in choices * max(1000 // len(choices), 1):
                fp = rng.getrandbits(64)
                mask = sum(
                    1 << bit for bit in [*bits, *rng.sample(far_half, distance - count)]
                )
                pairs.append((fp - 2**63, (fp ^ mask) - 2**63))
    fingerprints = {fp for pair in pairs for fp in pair}
    edges = find_near_duplicate_edges(
        make_fingerprints_df(spark, fingerprints), distance
    ).collect()
    groups = reference_connected_components(fingerprints, edges)
    assert all(groups[a] == groups[b] for a, b in pairs)


def test_cell_size_and_replication_are_bounded_when_fingerprints_share_a_half(
    spark, monkeypatch
):
    rng = random.Random(4)
    cell_dfs = []
    original_in_cells = anchors._in_cells
    skewed = generate_near_fingerprints(rng, 1500, range(32, 64), [16])
    fingerprints = skewed | {
        fp ^ 3 << rng.randrange(31) ^ 3 << 40 for fp in sorted(skewed)[:100]
    }

    def spy_in_cells(replicas_df):
        cell_dfs.append(original_in_cells(replicas_df))
        return cell_dfs[-1]

    monkeypatch.setattr(anchors, "_in_cells", spy_in_cells)
    edges = find_near_duplicate_edges(
        make_fingerprints_df(spark, fingerprints), 4, cell_size=64
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups({fp: fp for fp in fingerprints}, 4)
    sizes = [size for _, size in cell_dfs[0].groupBy("cell").count().collect()]
    assert max(sizes) < 3 * 64 and sum(sizes) < 60 * len(fingerprints)


def test_grouping_handles_nulls_empty_texts_and_duplicate_ids(spark):
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (9, "A  b"),
    ]
    groups_df = find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = [(3, 3), (4, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )


def test_rejects_distance_above_maximum(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(make_fingerprints_df(spark, [1]), 8)
