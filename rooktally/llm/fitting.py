"""Shared classifier training utilities: bounded sampling and a minimal optimizer."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing the unique ``key_col``.

    Rows are prefiltered on the hash. Otherwise, every task would send ``max_rows`` rows to the
    final task.
    """
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1)
    normalized_hash = F.xxhash64(key_col) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash < fraction)
        .orderBy(normalized_hash, key_col)
        .limit(max_rows)
    )


def sample_candidates(
    documents_df: DataFrame, candidates_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` candidates whose ``doc_id`` exists in ``documents_df``."""
    matched_df = candidates_df.join(documents_df.select("doc_id"), "doc_id", "semi")
    return hash_sample(matched_df, "doc_id", max_rows)


def join_texts(sample_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded sample with a broadcast join. Duplicate document ids count once."""
    joined_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    return joined_df.groupBy(*sample_df.columns).agg(F.max("text").alias("text"))


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(values))`` without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015), decaying the learning rate to zero over ``steps``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        params = np.maximum(params - rate * (1 - step / steps) * update, lowest)
    return params
