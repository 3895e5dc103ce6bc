"""Joins between edges and vertex attributes that handle skew from high-degree vertices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.operators.sizing import (
    choose_iterative_join_hint,
    get_shuffle_partitions,
)
from rooktally.operators.skew import (
    HotKeys,
    explode_salts,
    find_hot_keys,
    look_up,
    compute_salt,
)
from rooktally.sources.scratch import checkpoint, store_with_metrics

LINKS_PER_TASK = 50_000


class CachedEdges:
    """Edges prepared for repeated joins on their source vertex in an iterative algorithm.

    The edges are partitioned and sorted once, and cached for the duration of a ``with`` block.
    Edges of high-degree vertices are salted across tasks, and only those vertices' rows are
    replicated.
    """

    def __init__(self, links: DataFrame) -> None:
        self.rows, metrics = store_with_metrics(checkpoint, links, links=F.count("*"))
        num_tasks = math.ceil(metrics["links"] / LINKS_PER_TASK)
        hot_keys = find_hot_keys(self.rows, "source") if num_tasks > 1 else HotKeys()
        self._pieces = hot_keys.piece_count("source")
        # Use at least two partitions, because the planner would reshuffle a single one.
        num_partitions = max(
            2, min(num_tasks, get_shuffle_partitions(links.sparkSession))
        )
        self._cached = (
            self.rows.withColumn("_piece", compute_salt(self.rows, self._pieces))
            .repartition(num_partitions, "source", "_piece")
            .sortWithinPartitions("source", "_piece")
        )

    def __enter__(self) -> CachedEdges:
        # The planner only uses a cache's partitioning once the cache is materialized.
        self._cached.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()

    def leaving(self, vertices: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``vertex`` in ``vertices``, with its other columns."""
        sources = vertices.withColumnRenamed("vertex", "source")
        salted_sources = sources.withColumn("_piece", explode_salts(self._pieces))
        # Without a hint, the planner might rebroadcast the edges in every iteration.
        join_hint = choose_iterative_join_hint(vertices) or "broadcast"
        return self._cached.join(
            salted_sources.hint(join_hint), ["source", "_piece"]
        ).drop("_piece")


def to_undirected(links: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and return each one in both directions."""
    canonical_edges = links.where(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return canonical_edges.distinct().select(
        F.inline(F.array(F.struct("source", "target"), reversed_edge))
    )


def explode_endpoints(links: DataFrame) -> DataFrame:
    """Return a ``vertex`` column with one row per endpoint of each edge."""
    return links.select(F.explode(F.array("source", "target")).alias("vertex"))


def with_endpoint_values(
    links: DataFrame,
    vertices: DataFrame,
    source_column: str,
    target_column: str,
    hint: str | None = None,
) -> DataFrame:
    """Join a column of ``vertices`` onto each edge endpoint, as ``of_source`` and ``of_target``."""
    joined = links
    for endpoint, column in (("source", source_column), ("target", target_column)):
        lookup_df = vertices.select("vertex", F.col(column).alias(f"of_{endpoint}"))
        joined = look_up(joined, endpoint, lookup_df, sample_from=links, hint=hint)
    return joined
