"""Tests for nearest neighbor search, validated against brute-force inner product search."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rooktally.llm import neighbors, queries
from rooktally.llm.dimension_scan import compute_critical_ratios, prune_candidates
from rooktally.llm.neighbors import measure_recall, find_nearest_neighbors
from rooktally.llm.vector_index import CoarseQuantizer, build_index, list_array
from tests.llm.awkward_corpus import read_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def get_valid_vectors(rows) -> dict[int, np.ndarray]:
    valid = {
        i: v
        for i, v in rows
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    }
    dim_counts = Counter(map(len, valid.values()))
    return {
        i: np.array(v)
        for i, v in valid.items()
        if len(v) == dim_counts.most_common(1)[0][0]
    }


def validate_and_compute_recall(rows, vectors, query_ids, k) -> float:
    """Check the scores, ranking and neighbor counts in ``rows``, then return recall@k."""
    results_by_query, hits = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(rows):
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=0
        )
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    assert set(results_by_query) == set(query_ids)
    for query_id, results in results_by_query.items():
        candidates = [
            (-(vectors[query_id] * v).sum(), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        assert results == sorted(set(results)) and len(results) == min(
            k, len(candidates)
        )
        retrieved_ids = {vec_id for _, vec_id in results}
        hits += [i in retrieved_ids for _, i in sorted(candidates)[:k]]
    return np.mean(hits) if hits else 1.0


def test_embedding_neighbors_meets_minimum_recall(spark, any_corpus, monkeypatch):
    monkeypatch.setattr(neighbors, "MIN_PIECE_ROWS", 4)
    vectors = get_valid_vectors(
        read_rows(any_corpus, "embeddings", "vec_id", "embedding")
    )
    rows = queries.embedding_neighbors(spark, any_corpus).collect()
    assert (
        validate_and_compute_recall(
            rows, vectors, [i for i in vectors if i % 20 == 0], 20
        )
        >= 0.93
    )


def test_recall_on_clustered_vectors_generalizes_beyond_trial_queries(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(30, 48))[np.arange(3000) % 30]
        + rng.normal(size=(3000, 48)) / 2
    )
    vectors_df = spark.createDataFrame(enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(vectors_df, sample_size=600)
    query_df = vectors_df.where("vec_id % 23 = 0")
    neighbors_df = find_nearest_neighbors(index, query_df, k=10, trial_queries=50)
    recall = validate_and_compute_recall(
        neighbors_df.collect(), dict(enumerate(points)), range(0, 3000, 23), 10
    )
    assert index.sizes.sum() == 3000 and recall >= 0.9
    assert measure_recall(index, query_df, neighbors_df, k=10) == pytest.approx(recall)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {i: np.array([math.cos(i), math.sin(i)]) for i in range(300)}
    vectors_df = spark.createDataFrame(
        [(i, v.tolist()) for i, v in vectors.items()], EMBEDDINGS_SCHEMA
    )
    rows = find_nearest_neighbors(
        build_index(vectors_df), vectors_df, k=310, recall=0.1
    ).collect()
    assert validate_and_compute_recall(rows, vectors, vectors, 310) == 1


def test_first_block_prunes_distant_candidates_with_few_false_negatives():
    rng = np.random.default_rng(1)
    quantizer = CoarseQuantizer(
        np.linalg.qr(rng.normal(size=(128, 128)))[0], 32, np.eye(128)[:1]
    )
    query = np.eye(128)[:1]
    orthogonal = rng.normal(size=(5000, 128)) * (1 - query)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)

    def compute_pass_rate(cosine: float) -> float:
        query_vectors, candidates = (
            quantizer.vectors(
                pa.table({"id": range(len(rows)), "vector": list_array(rows)})
            )
            for rows in (query, cosine * query + math.sqrt(1 - cosine**2) * orthogonal)
        )
        first_ratio = compute_critical_ratios([32] * 4, significance=0.01)[:1]
        return (
            len(
                prune_candidates(
                    query_vectors, np.array([0.8]), candidates, first_ratio
                )[0]
            )
            / 5000
        )

    assert compute_pass_rate(0.8) == pytest.approx(0.99, abs=0.01)
    assert compute_pass_rate(0.1) < 0.01
