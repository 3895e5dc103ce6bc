"""Shortest paths and directed 3-cycle enumeration."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.graphs.links import CachedEdges, explode_endpoints, with_endpoint_values
from rooktally.operators.aggregates import count_by
from rooktally.operators.sizing import choose_iterative_join_hint
from rooktally.sources.scratch import checkpoint, materialize, store_with_metrics


def shortest_paths(edges: DataFrame, start_vertices: DataFrame) -> DataFrame:
    """Return ``(vertex, distance, via)`` for every vertex reachable from ``start_vertices``.

    ``via`` is the smallest predecessor on any shortest path, or null for a start vertex. Uses
    breadth-first search with one iteration per level, materializing only the new frontier.
    """
    null_predecessor = (
        F.lit(None).cast(start_vertices.schema["vertex"].dataType).alias("via")
    )
    visited = frontier = checkpoint(
        start_vertices.select("vertex", F.lit(0).alias("distance"), null_predecessor)
    )
    with CachedEdges(edges) as graph:
        for distance in itertools.count(1):
            edges_by_target = graph.leaving(frontier.select("vertex")).groupBy("target")
            neighbors = edges_by_target.agg(F.lit(distance), F.min("source")).toDF(
                *visited.columns
            )
            unvisited = neighbors.join(
                visited.hint(choose_iterative_join_hint(visited) or "broadcast"),
                "vertex",
                "anti",
            )
            frontier, metrics = store_with_metrics(
                materialize, unvisited, vertices=F.count("*")
            )
            if not metrics["vertices"]:
                return visited
            visited = visited.union(frontier)


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return ``(a, b, c)`` for each cycle a -> b -> c -> a, where ``a`` is the smallest vertex.

    Vertices are ranked by degree, and their adjacency lists hold only higher-ranked neighbors. This
    bounds each list by sqrt(2 * number of edges), even for high-degree vertices. Each cycle is then
    found once, from the edge opposite its highest-ranked vertex, by intersecting two adjacency
    lists (Chiba and Nishizeki, 1985).
    """
    source, target = F.col("source"), F.col("target")
    edges = materialize(edges.select(source, target).where(source != target).distinct())
    degrees = materialize(count_by(explode_endpoints(edges), ["vertex"], "degree"))

    target_ranks_higher = F.expr("(of_source, source) < (of_target, target)")
    adjacency_lists = materialize(
        with_endpoint_values(edges, degrees, "degree", "degree")
        .groupBy(F.when(target_ranks_higher, source).otherwise(target).alias("vertex"))
        .agg(
            F.collect_list(F.when(target_ranks_higher, target)).alias("successors"),
            F.collect_list(F.when(~target_ranks_higher, source)).alias("predecessors"),
        )
    )
    edges_with_neighbors = with_endpoint_values(
        edges, adjacency_lists, "predecessors", "successors"
    )
    triangles = edges_with_neighbors.withColumn(
        "top", F.explode(F.array_intersect("of_source", "of_target"))
    )

    unrolled_cycle = F.array(source, target, "top", source, target)
    start_index = (
        F.array_position(unrolled_cycle, F.least(source, target, "top")).cast("int") - 1
    )
    return triangles.select(
        *[unrolled_cycle[start_index + i].alias(name) for i, name in enumerate("abc")]
    )
