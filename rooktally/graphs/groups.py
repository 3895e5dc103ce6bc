"""Connected components and community detection for undirected graphs.

Each group (component or community) is labeled with its minimum vertex ID.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.graphs.links import CachedEdges, to_undirected, with_endpoint_values
from rooktally.operators.sizing import choose_iterative_join_hint
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import (
    IterationCheckpointer,
    materialize,
    store_with_metrics,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(vertex, group, group_size)``, assigning each vertex to its connected component.

    Uses randomized contraction. In each iteration, every vertex picks the vertex with the minimum
    hash among itself and its neighbors as its representative, and vertices with the same
    representative are merged. This shrinks any graph by a constant factor, so even long paths take
    a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020). In alternate iterations a
    vertex cannot pick itself, which merges all leaves of a high-degree vertex at once.
    """
    checkpointer = IterationCheckpointer()
    mappings = []
    links, metrics = store_with_metrics(
        checkpointer.materialize, to_undirected(links), links=F.count("*")
    )
    while metrics["links"] or not mappings:
        seed = F.lit(len(mappings))
        hashed_source, hashed_target = (
            F.struct(
                F.xxhash64(seed, endpoint).alias("hash"),
                F.col(endpoint).alias("vertex"),
            )
            for endpoint in ("source", "target")
        )
        candidate = (
            F.least(hashed_source, hashed_target)
            if len(mappings) % 2
            else hashed_target
        )
        representatives = links.groupBy("source").agg(F.min(candidate)["vertex"])
        mappings.append(
            checkpointer.materialize(representatives.toDF("vertex", "group"))
        )
        contracted_edges = _get_inter_group_edges(links, mappings[-1]).distinct()
        links, metrics = store_with_metrics(
            checkpointer.materialize, contracted_edges, links=F.count("*")
        )
        checkpointer.keep_only(links, *mappings)

    components = mappings.pop()
    while mappings:
        components = _apply_group_merges(mappings.pop(), components)
    components = checkpointer.materialize(components)
    checkpointer.keep_only(components)
    return _label_groups(components)


def detect_communities(links: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Return ``(vertex, degree, group)``, partitioning the graph into high-modularity communities.

    Uses a synchronous variant of the Louvain method (Blondel et al., 2008). First individual
    vertices, then whole communities, move to the neighboring community with the highest modularity
    gain. The two phases alternate, so vertices can leave a community that was merged too early,
    until either phase improves modularity by less than ``tolerance``.
    """
    links = materialize(to_undirected(links).withColumn("weight", F.lit(1)))
    degrees = links.groupBy("source").sum("weight").toDF("vertex", "degree")
    vertices, metrics = store_with_metrics(materialize, degrees, total=F.sum("degree"))
    state = vertices.withColumn("group", F.col("vertex"))
    if metrics["total"] is None:
        return state

    optimizer = _ModularityOptimizer(metrics["total"], tolerance)
    checkpointer = IterationCheckpointer()
    coarse_modularity = -math.inf
    with _with_target_degrees(links, vertices) as graph:
        while True:
            state, modularity = optimizer.climb(graph, state, checkpointer)
            checkpointer.keep_only(state)
            if modularity - coarse_modularity < tolerance:
                break
            coarse_edges = (
                _get_inter_group_edges(links, state)
                .groupBy("source", "target")
                .sum("weight")
            )
            volumes = checkpointer.materialize(
                state.groupBy("group").sum("degree").toDF(*degrees.columns)
            )
            with _with_target_degrees(
                coarse_edges.toDF(*links.columns), volumes
            ) as coarse_graph:
                singletons = volumes.withColumn("group", F.col("vertex"))
                coarse_state, coarse_modularity = optimizer.climb(
                    coarse_graph, singletons, checkpointer
                )
            state = checkpointer.materialize(_apply_group_merges(state, coarse_state))
            if coarse_modularity - modularity < tolerance:
                break
    checkpointer.keep_only(state)
    return _label_groups(state).drop("group_size")


def _look_up_without_broadcast(
    rows: DataFrame, key: str, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Call :func:`look_up` with a join hint that keeps per-vertex or per-group data off the driver."""
    return look_up(
        rows, key, lookup_df, how, rows, choose_iterative_join_hint(lookup_df)
    )


def _with_target_degrees(links: DataFrame, degrees: DataFrame) -> CachedEdges:
    return CachedEdges(
        _look_up_without_broadcast(
            links, "target", degrees.toDF("vertex", "target_degree")
        )
    )


class _ModularityOptimizer:
    """Optimizes modularity with repeated local-moving sweeps over the vertices.

    A group's volume is the sum of its vertex degrees, and ``total`` is the volume of the graph.
    """

    def __init__(self, total: int, tolerance: float) -> None:
        self._total = total
        self._tolerance = tolerance

    def climb(
        self, graph: CachedEdges, state: DataFrame, result: IterationCheckpointer
    ) -> tuple[DataFrame, float]:
        """Sweep until convergence; return the best ``(vertex, degree, group)`` state and its modularity."""
        checkpointer = IterationCheckpointer()
        best_state = state
        best_modularity = -math.inf
        for iteration in itertools.count():
            next_state = self._sweep(
                graph, state.select("vertex", "degree", "group"), iteration
            )
            next_state, metrics = store_with_metrics(
                checkpointer.materialize, next_state, before=F.sum("share")
            )
            gain = metrics["before"] - best_modularity
            if gain > 0:
                best_state = state
                best_modularity = metrics["before"]
            if gain < self._tolerance:
                best_state = result.materialize(
                    best_state.select("vertex", "degree", "group")
                )
                checkpointer.keep_only()
                return best_state, best_modularity
            state = next_state
            checkpointer.keep_only(best_state, state)

    def _sweep(self, graph: CachedEdges, state: DataFrame, number: int) -> DataFrame:
        """Compute each vertex's next ``group`` and its ``share`` of the modularity before the move."""
        volumes = state.groupBy("group").agg(F.sum("degree").alias("volume"))
        state = _look_up_without_broadcast(state, "group", volumes)
        current_groups = state.selectExpr(
            "vertex", "degree", "group", "volume - degree", "0", "true"
        )
        # Neighbors that move simultaneously would oscillate between groups. To prevent this, a
        # vertex never joins a group whose volume is below its own degree, and each sweep after the
        # first skips 10% of the vertices.
        is_larger = F.expr("(volume, `group`) > (target_degree, target)")
        is_active = F.expr(f"{number} = 0 OR pmod(xxhash64({number}, target), 10) > 0")
        candidate_volume = F.when(is_larger & is_active, F.col("volume"))
        candidate_groups = graph.leaving(state).select(
            "target", "target_degree", "group", candidate_volume, "weight", F.lit(False)
        )

        weight = F.sum("weight")
        degree = F.col("degree")
        volume = F.min("volume")
        total_volume = self._total
        # Give large groups a bonus worth less than one edge. Breaking near-ties consistently
        # across vertices halves the number of sweeps needed to form groups.
        gain = (
            weight
            - degree * (volume / total_volume)
            + F.log1p(volume) / math.log1p(total_volume)
        )
        contribution = F.when(
            F.max("is_own"),
            (weight - degree * ((volume + degree) / total_volume)) / total_volume,
        )
        best_group = F.max(F.struct("gain", "group"))["group"]
        return (
            current_groups.union(candidate_groups)
            .toDF("vertex", "degree", "group", "volume", "weight", "is_own")
            .groupBy("vertex", "degree", "group")
            .agg(gain.alias("gain"), contribution.alias("share"))
            .groupBy("vertex", "degree")
            .agg(best_group.alias("group"), F.sum("share").alias("share"))
        )


def _get_inter_group_edges(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges between different groups, with each endpoint replaced by its group."""
    source_group = F.col("of_source")
    target_group = F.col("of_target")
    labeled_edges = with_endpoint_values(
        links, groups, "group", "group", choose_iterative_join_hint(groups)
    )
    inter_group_edges = labeled_edges.where(source_group != target_group)
    return inter_group_edges.withColumns(
        {"source": source_group, "target": target_group}
    ).select(*links.columns)


def _apply_group_merges(assignments: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each ``group`` in ``assignments`` using ``merges``, where it appears as a ``vertex``."""
    group_mapping = merges.select("vertex", F.col("group").alias("into"))
    joined = _look_up_without_broadcast(assignments, "group", group_mapping, "left")
    return joined.withColumn("group", F.coalesce("into", "group")).drop("into")


def _label_groups(assignments: DataFrame) -> DataFrame:
    """Relabel each ``group`` with its minimum vertex ID and add its ``group_size``."""
    labels = assignments.groupBy("group").agg(F.min("vertex"), F.count("*"))
    labeled = look_up(assignments, "group", labels.toDF("group", "name", "group_size"))
    return labeled.withColumn("group", F.col("name")).drop("name")
