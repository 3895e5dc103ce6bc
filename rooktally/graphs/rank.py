"""PageRank with a guaranteed relative error bound for every vertex.

Scores are computed by residual propagation. Each vertex starts with one unit of rank mass and
forwards a fixed fraction of all it receives along its outgoing edges. Its score is proportional to
its total ``received`` mass, and mass not yet propagated is its residual (``pending``). Once no
residual exceeds e, every total is within a relative error e of its limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.functions.linear import weighted_sum
from rooktally.graphs.links import CachedEdges, explode_endpoints
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import IterationCheckpointer, store_with_metrics


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    extrapolation_interval: int = 8,
) -> DataFrame:
    """Return ``(vertex, score)`` for edges with a ``weight``, within relative error ``tolerance``.

    Scores sum to 1, and a dangling vertex (one without outgoing edges) distributes its score over
    all vertices. ``edges`` is read more than once, so materialize it if it is expensive to compute.

    Every ``extrapolation_interval`` iterations, the iterates are linearly combined to minimize the
    residual. This reduced rank extrapolation (Sidi, 2008) saves about half of the iterations.
    """
    out_weights = edges.groupBy("source").sum("weight").toDF("vertex", "outgoing")
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("part")
    transitions = look_up(edges, "source", out_weights).select(
        "source", "target", damped_weight
    )
    propagated_residual = F.sum(F.col("pending") * F.col("part")).alias("pending")
    # Tighten the threshold, as normalizing by the sum of totals can add that sum's error to each score.
    residual_threshold = tolerance / (2 + tolerance)

    checkpointer = IterationCheckpointer()
    with CachedEdges(transitions) as graph:
        initial_values = {"received": F.lit(0.0), "pending": F.lit(1.0)}
        state = checkpointer.checkpoint(
            explode_endpoints(graph.rows).distinct().withColumns(initial_values)
        )
        max_residual, max_residual_expr = 1.0, F.max(F.abs("pending"))
        while max_residual > residual_threshold:
            iterates = [state]
            while (
                len(iterates) <= extrapolation_interval
                and max_residual > residual_threshold
            ):
                messages = graph.leaving(iterates[-1].select("vertex", "pending"))
                residuals = messages.groupBy(F.col("target").alias("vertex")).agg(
                    propagated_residual
                )
                iterate, metrics = store_with_metrics(
                    checkpointer.checkpoint, residuals, most=max_residual_expr
                )
                iterates.append(iterate)
                max_residual = metrics["most"] or 0.0
            state, max_residual = _extrapolate(iterates, checkpointer)
    score = F.col("received") / state.agg(F.sum("received")).scalar()
    return state.select("vertex", score.alias("score"))


def _extrapolate(
    iterates: Sequence[DataFrame], checkpointer: IterationCheckpointer
) -> tuple[DataFrame, float]:
    """Return the best linear combination of consecutive iterates and its maximum residual."""
    residual_columns = [f"pending_{i}" for i in range(len(iterates))]
    renamed_dfs = [
        df.withColumnRenamed("pending", name)
        for df, name in zip(iterates, residual_columns)
    ]
    stacked = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
        for name in ["received", *residual_columns]
    ]
    dot_products = F.expr(
        f"array({', '.join(f'sum({a} * {b})' for a in residual_columns for b in residual_columns)})"
    )
    history = stacked.groupBy("vertex").agg(*sums)
    history, metrics = store_with_metrics(
        checkpointer.checkpoint, history, rows=F.count("*"), products=dot_products
    )
    if not metrics["rows"]:
        return iterates[0], 0.0
    checkpointer.keep_only(history)

    # The last iterate always reduces the residual's L1 norm, so keep it as a fallback candidate.
    gram = np.reshape(
        list(metrics["products"]), (len(residual_columns), len(residual_columns))
    )
    candidate_weights = [
        _solve_extrapolation_weights(gram),
        np.eye(len(residual_columns))[-1],
    ]
    abs_residuals = [
        F.abs(weighted_sum(residual_columns, weights)) for weights in candidate_weights
    ]
    norms = history.agg(
        *[F.struct(F.sum(residual), F.max(residual)) for residual in abs_residuals]
    ).first()
    weights, (_, max_residual) = min(
        zip(candidate_weights, norms), key=lambda candidate: candidate[1]
    )

    received = F.col("received") + weighted_sum(
        residual_columns, 1 - np.cumsum(weights)
    )
    pending = weighted_sum(residual_columns, weights)
    extrapolated = history.select(
        "vertex", received.alias("received"), pending.alias("pending")
    )
    return extrapolated, max_residual


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the combined vector's L2 norm, given the Gram matrix."""
    *earlier, last = np.eye(len(gram))
    directions = np.array(earlier) - last
    coefficients = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ last, rcond=None
    )[0]
    return last + coefficients @ directions
