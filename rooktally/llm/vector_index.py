"""Inverted file (IVF) vector index that stores normalized, rotated vectors in column blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rooktally.llm.dimension_scan import BlockedVectors
from rooktally.llm.fitting import hash_sample
from rooktally.llm.tasks import map_batches
from rooktally.sources.scratch import materialize

SAMPLES_PER_LIST = 16
# K-means stops when the relative gain in mean cosine similarity to the centroids falls below this.
TOLERANCE = 2e-3

_MAX_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True, eq=False)
class CoarseQuantizer:
    """Holds the random rotation, the column block width and the inverted list centroids."""

    rotation: np.ndarray
    block_width: int
    centers: np.ndarray

    @property
    def dimension(self) -> int:
        """The vector dimensionality."""
        return len(self.rotation)

    @property
    def blocks(self) -> dict[str, slice]:
        """A mapping from each block's column name to its slice of dimensions."""
        starts = range(0, self.dimension, self.block_width)
        ends = [*starts[1:], self.dimension]
        return {f"block_{start}": slice(start, end) for start, end in zip(starts, ends)}

    def vectors(self, rows: pa.RecordBatch | pa.Table) -> BlockedVectors:
        """Convert ``(id, vector)`` rows to matrices, rotating them unless block columns exist."""
        originals = lists_to_matrix(rows["vector"])
        norms = np.linalg.norm(originals.astype(float), axis=1)
        if self.blocks.keys() <= set(rows.column_names):
            blocks = [lists_to_matrix(rows[name]) for name in self.blocks]
        else:
            rotated = originals / norms[:, None] @ self.rotation
            blocks = [
                rotated[:, dim_slice].astype(np.float32)
                for dim_slice in self.blocks.values()
            ]
        return BlockedVectors(rows["id"].to_numpy(), originals, norms, blocks)

    def affinities(self, vectors: BlockedVectors) -> np.ndarray:
        """Return the cosine similarity between each vector and each centroid."""
        return np.float32(vectors.originals / vectors.norms[:, None]) @ self.centers.T

    def slices(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split ``rows`` into chunks to limit the memory used by the similarity matrix."""
        chunk_size = (
            _MAX_PRODUCTS_PER_BATCH // max(len(self.centers), self.dimension) + 1
        )
        return (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index.

    ``rows`` has ``id``, ``vector``, ``list`` and the block columns. ``sizes`` holds the row count
    of each inverted list.
    """

    space: CoarseQuantizer
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_size: int = 32_768,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, fitting the centroids on at most ``sample_size`` of them.

    The number of inverted lists is the square root of the row count, capped by what the sample can
    support. A vector is skipped if it is null, empty or zero, has a null or non-finite component,
    has a null id, or does not have the most common length (ties go to the shorter length). Rows
    are deduplicated by id.
    """
    valid_df = select_valid_vectors(embeddings, id_col, vector_col)
    length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, num_vectors = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimension)

    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    sample_table = hash_sample(valid_df, "id", sample_size).toArrow()
    sample = (
        lists_to_matrix(sample_table["vector"])
        if num_vectors
        else np.ones((1, dimension))
    )
    num_lists = max(min(math.isqrt(num_vectors), len(sample) // SAMPLES_PER_LIST), 1)
    quantizer = CoarseQuantizer(
        rotation, block_width, _fit_spherical_kmeans(sample, num_lists, rng)
    )

    def assign_to_lists(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in quantizer.slices(batch):
            vectors = quantizer.vectors(chunk)
            list_ids = np.int32(quantizer.affinities(vectors).argmax(axis=1))
            yield [*chunk.columns, list_ids, *map(list_array, vectors.blocks)]

    index_fields = {"list": pa.int32()} | dict.fromkeys(
        quantizer.blocks, pa.list_(pa.float32())
    )
    schema = pa.schema([*to_arrow_schema(valid_df.schema), *pa.schema(index_fields)])
    rows = materialize(
        map_batches(deduplicate_by_id(valid_df), assign_to_lists, schema)
    )
    return VectorIndex(quantizer, rows, count_rows_per_list(rows, quantizer))


def select_valid_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return the ``(id, vector)`` rows with a non-null id and a finite, non-zero norm."""
    is_float32 = embeddings.schema[vector_col].dataType.simpleString() == "array<float>"
    values = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector")
    )
    # A null component makes the sum null, and Spark orders NaN above infinity.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.where(F.col("id").isNotNull() & (F.log(squared_norm) < math.inf))


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate ``(id, vector)`` rows by id, keeping the lexicographically largest vector."""
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def count_rows_per_list(rows: DataFrame, quantizer: CoarseQuantizer) -> np.ndarray:
    """Return the row count for each inverted list, based on the ``list`` column."""
    counts = dict(rows.groupBy("list").count().collect())
    return np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantizer.centers))]
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _fit_spherical_kmeans(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most ``num_clusters`` centroids to the L2-normalized sample."""
    unit_vectors = np.float32(
        sample / np.linalg.norm(sample.astype(float), axis=1, keepdims=True)
    )
    unit_vectors = np.unique(unit_vectors, axis=0)
    centroids = rng.permutation(unit_vectors)[:num_clusters]
    objective = -math.inf
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * num_clusters // _MAX_PRODUCTS_PER_BATCH + 1
    )
    while True:
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
        prev_objective = objective
        objective = float(norms.sum())
        if objective - prev_objective <= TOLERANCE * objective:
            return centroids
