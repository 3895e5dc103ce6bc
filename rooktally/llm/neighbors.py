"""Approximate nearest neighbors by inner product, for any number of queries.

A query first scans its few nearest lists. The k-th best score from there is the floor with which
it scans its other lists, where most candidates can then be dropped early. Lists and their queries
are both cut into pieces of bounded size, and one call scans a piece of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rooktally.llm.arrays import bounds_of
from rooktally.llm.dimension_scan import (
    Matches,
    best_of,
    critical_shares,
    inner_products,
    scan,
)
from rooktally.llm.fitting import hash_sample
from rooktally.llm.tasks import map_batches
from rooktally.llm.vector_index import (
    VectorIndex,
    one_per_id,
    rows_per_list,
    usable_vectors,
)
from rooktally.operators.ordering import top_within
from rooktally.operators.sizing import shuffle_partitions
from rooktally.operators.skew import every_piece
from rooktally.sources.scratch import materialize

FIRST_PROBES = 4
# A piece of a list, or of its queries, is about one task's share of them all, within these bounds.
MIN_PIECE_ROWS = 64
MAX_PIECE_VALUES = 1 << 21

_EXACT_ROWS = 2048
_MATCH = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    significance: float = 0.002,
    trial_queries: int = 256,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the ``k`` best vectors found for each query.

    The score is the exact inner product of the original vectors in double precision. Ranks count
    from 1, and ties, as between repeated vectors, go to the smaller id. The vector with the query's
    own id is no candidate. If there are ``k`` candidates or fewer, all are returned. A query that
    the index would not take gets no rows, and other columns are ignored.

    Args:
        recall: enough lists are probed to hold this share of the true neighbors, as measured by
            brute force for a sample of ``trial_queries``. Unclustered data needs most of the lists.
        significance: the most that one test risks dropping a true neighbor.
    """
    asked = _usable_queries(index, queries, key, vector)
    probes = _probes_for(
        index, hash_sample(asked, "id", trial_queries).toArrow(), k, recall
    )
    routed = materialize(_routed(index, asked, probes, k))
    widths = [part.stop - part.start for part in index.space.blocks.values()]
    shares = critical_shares(widths, significance)

    nearest = routed.withColumn("lists", F.slice("lists", 1, FIRST_PROBES))
    nearest = nearest.withColumn("floor", F.lit(None).cast("double"))
    found = materialize(_ranked(_scanned(index, nearest, k, shares), k))
    floors = (
        found.where(F.col("rank") == k).select("query_id", "score").toDF("id", "floor")
    )
    further = routed.withColumn(
        "lists", F.slice("lists", FIRST_PROBES + 1, len(index.sizes))
    )
    more = _scanned(index, further.join(floors, "id", "left"), k, shares)
    return _ranked(more.unionByName(found.drop("rank")), k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    found: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_size: int = 1024,
) -> float:
    """The share of the true neighbors that ``found`` has, for a sample of the queries."""
    sample = hash_sample(
        _usable_queries(index, queries, key, vector), "id", sample_size
    ).toArrow()
    truth = _brute_force(index, sample, k).select("query_id", "vec_id")
    compared = truth.join(found, ["query_id", "vec_id"], "left")
    hits, total = compared.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _usable_queries(
    index: VectorIndex, queries: DataFrame, key: str, vector: str
) -> DataFrame:
    usable = usable_vectors(queries, key, vector).where(
        F.size("vector") == index.space.dimension
    )
    return materialize(one_per_id(usable))


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    best = top_within(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return best.select("query_id", "rank", *matches.columns[1:])


def _brute_force(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    """The true neighbors of a few queries, each with its ``list``."""
    space = index.space

    def compare(batch: pa.RecordBatch) -> Iterator[list]:
        queries = space.vectors(sample)
        for start in range(0, len(batch), _EXACT_ROWS):
            part = batch[start : start + _EXACT_ROWS]
            candidates = space.vectors(part)
            rough = queries.originals.astype(float) @ candidates.originals.T
            place = max(len(part) - k - 1, 0)
            least = np.partition(rough, place, axis=1)[:, place, None]
            rows, columns = np.nonzero(rough >= least - 1e-9 * np.abs(least))
            other = queries.ids[rows] != candidates.ids[columns]
            rows, columns = rows[other], columns[other]
            scores = inner_products(
                queries.originals, rows, candidates.originals, columns
            )
            best, _ = best_of(Matches(rows, candidates.ids[columns], scores), k)
            lists = dict(zip(candidates.ids.tolist(), part["list"].to_pylist()))
            yield [
                queries.ids[best.queries],
                *best[1:],
                [lists[i] for i in best.ids.tolist()],
            ]

    rows = index.rows.where(F.lit(len(sample) > 0))
    return _ranked(
        map_batches(rows, compare, _MATCH.append(pa.field("list", pa.int32()))), k
    )


def _probes_for(index: VectorIndex, sample: pa.Table, k: int, recall: float) -> int:
    """How many lists the sample's queries must probe to reach ``recall`` on average."""
    truth = _brute_force(index, sample, k).toArrow()
    if not len(truth):
        return 1
    queries = index.space.vectors(sample.sort_by("id"))
    turns = np.argsort(np.argsort(-index.space.affinities(queries), kind="stable"))
    needed = turns[
        np.searchsorted(queries.ids, truth["query_id"]), truth["list"].to_numpy()
    ]
    return int(np.quantile(needed, recall, method="higher")) + 1


def _routed(index: VectorIndex, queries: DataFrame, probes: int, k: int) -> DataFrame:
    """Add each query's ``lists``, nearest first. They hold more than ``k`` vectors, or all."""
    space, sizes = index.space, index.sizes

    def route(batch: pa.RecordBatch) -> Iterator[list]:
        for part in space.slices(batch):
            order = np.argsort(-space.affinities(space.vectors(part)), kind="stable")
            held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = ((np.arange(len(sizes)) < probes) | (held_before <= k)) & (
                sizes[order] > 0
            )
            bounds = np.int32(bounds_of(wanted.sum(axis=1)))
            yield [
                *part.columns,
                pa.ListArray.from_arrays(bounds, np.int32(order[wanted])),
            ]

    schema = to_arrow_schema(queries.schema).append(
        pa.field("lists", pa.list_(pa.int32()))
    )
    return map_batches(queries, route, schema)


def _scanned(
    index: VectorIndex, queries: DataFrame, k: int, shares: list[float]
) -> DataFrame:
    """The best matches at or above each query's ``floor``, from every piece of its ``lists``."""
    space = index.space
    visits = queries.select("id", "vector", "floor", F.explode("lists").alias("list"))

    def piece_counts(sizes: np.ndarray) -> np.ndarray:
        share = sizes.sum() // shuffle_partitions(queries.sparkSession)
        return (
            sizes
            // max(min(share, MAX_PIECE_VALUES // space.dimension), MIN_PIECE_ROWS)
            + 1
        )

    layout = {
        "list": np.arange(len(index.sizes)),
        "pieces": piece_counts(index.sizes),
        "query_pieces": piece_counts(rows_per_list(visits, space)),
    }
    # This has a row for each list, and the sample of the index bounds their number.
    grid = F.broadcast(queries.sparkSession.createDataFrame(pa.table(layout)))

    def dealt(rows: DataFrame, divided: str, copied: str):
        own = F.pmod(F.xxhash64("id"), f"{divided}s")
        cells = rows.join(grid, "list").withColumn(divided, own)
        cells = cells.withColumn(copied, every_piece(F.col(f"{copied}s")))
        return cells.select(*rows.columns, divided, copied).groupBy(
            "list", "piece", "query_piece"
        )

    def scan_cell(asking: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asking) or not len(stored):
            return _MATCH.empty_table()
        visitors = space.vectors(asking)
        floors = asking["floor"].fill_null(-np.inf).to_numpy()
        best = scan(visitors, floors, space.vectors(stored.sort_by("id")), k, shares)
        return pa.table(
            [visitors.ids[best.queries], best.ids, best.scores], schema=_MATCH
        )

    cells = dealt(visits, "query_piece", "piece").cogroup(
        dealt(index.rows, "piece", "query_piece")
    )
    return cells.applyInArrow(scan_cell, from_arrow_schema(_MATCH))
