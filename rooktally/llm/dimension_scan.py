"""Scanning candidates block by block of dimensions, and dropping hopeless ones early.

After a random rotation, the first dimensions of a difference are a random sample of it: their share
of its squared length has a beta distribution. So a partial distance tests the hypothesis that a
candidate is still good enough, and most are rejected before their last block is read (Gao and Long,
2023; Kuffo, Krippner and Boncz, 2025). An inner product is large enough just if the two directions
are within some distance, so the test is on directions, with a radius for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rooktally.llm.arrays import owners, run_bounds

# While more than this share of the pairs is left, one matrix product beats picking them out.
DENSE_SHARE = 0.1

_QUERIES_AT_ONCE = 256
_LONGEST_RUN = 1024
_EXACT_VALUES = 1 << 20
# This is more than single precision can be off in a squared distance of directions.
_SLACK = 1e-4


class Vectors(NamedTuple):
    """Vectors with their lengths, and their rotated directions as one matrix per column block."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: Sequence[np.ndarray]

    def part(self, rows: slice | np.ndarray) -> Vectors:
        """Some of the vectors."""
        blocks = [block[rows] for block in self.blocks]
        return Vectors(self.ids[rows], self.originals[rows], self.norms[rows], blocks)


class Matches(NamedTuple):
    """For each match, the row of its query, the id of its candidate and their inner product."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def critical_shares(widths: Sequence[int], significance: float) -> list[float]:
    """After each block, the share of a squared distance that is exceeded with this probability."""
    total, shares = sum(widths), []
    grid = (np.arange(10_000) + 0.5) / 10_000
    for seen in np.cumsum(widths)[:-1]:
        density = (seen / 2 - 1) * np.log(grid) + ((total - seen) / 2 - 1) * np.log1p(
            -grid
        )
        below = np.cumsum(np.exp(density - density.max()))
        shares.append(
            float(np.mean(below <= (1 - significance) * below[-1])) + 1 / len(grid)
        )
    return [*shares, 1.0]


def scan(
    queries: Vectors,
    floors: np.ndarray,
    candidates: Vectors,
    k: int,
    shares: Sequence[float],
) -> Matches:
    """Each query's best ``k`` candidates that reach its floor, other than one with its own id.

    The candidates are taken in growing runs, and after each a floor rises to the k-th best so far.
    """
    found = []
    for start in range(0, len(floors), _QUERIES_AT_ONCE):
        rows = slice(start, start + _QUERIES_AT_ONCE)
        best = _scan_together(
            queries.part(rows), floors[rows].copy(), candidates, k, shares
        )
        found.append(best._replace(queries=best.queries + start))
    return Matches(*map(np.concatenate, zip(*found)))


def _scan_together(
    queries: Vectors,
    floors: np.ndarray,
    candidates: Vectors,
    k: int,
    shares: Sequence[float],
) -> Matches:
    best = Matches(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))
    for run in _runs(
        len(candidates.ids), k + 1 if np.isinf(floors).any() else _LONGEST_RUN
    ):
        part = candidates.part(run)
        rows, columns = survivors(queries, floors, part, shares)
        scores = inner_products(queries.originals, rows, part.originals, columns)
        good = (scores >= floors[rows]) & (queries.ids[rows] != part.ids[columns])
        found = (rows[good], part.ids[columns[good]], scores[good])
        best, ranks = best_of(Matches(*map(np.concatenate, zip(best, found))), k)
        floors[best.queries[ranks == k - 1]] = best.scores[ranks == k - 1]
    return best


def survivors(
    queries: Vectors, floors: np.ndarray, candidates: Vectors, shares: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the queries and of the candidates, for the pairs that pass every test."""
    cosines = np.outer(floors / queries.norms, 1 / candidates.norms).clip(-1e6, 2)
    radii = np.float32(2 + _SLACK - 2 * cosines)
    tests = zip(queries.blocks, candidates.blocks, shares)

    distances, alive = np.zeros_like(radii), np.ones(radii.shape, bool)
    for left, right, share in tests:
        distances += _squares(left)[:, None] + _squares(right) - 2 * left @ right.T
        alive &= distances <= share * radii
        if np.count_nonzero(alive) <= DENSE_SHARE * alive.size:
            break

    rows, columns = np.nonzero(alive)
    distances, radii = distances[rows, columns], radii[rows, columns]
    for left, right, share in tests:
        distances += _squares(left[rows] - right[columns])
        alive = distances <= share * radii
        rows, columns, distances, radii = (
            x[alive] for x in (rows, columns, distances, radii)
        )
    return rows, columns


def inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The inner products of pairs of vectors in double precision. Equal pairs give equal ones."""
    scores = np.empty(len(rows))
    step = _EXACT_VALUES // left.shape[1] + 1
    for start in range(0, len(rows), step):
        part = slice(start, start + step)
        scores[part] = np.multiply(
            left[rows[part]], right[columns[part]], dtype=float
        ).sum(axis=1)
    return scores


def best_of(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """The best ``k`` matches of each query, ties to the smaller id, and their ranks from 0."""
    order = np.lexsort((matches.ids, -matches.scores, matches.queries))
    bounds = run_bounds(matches.queries[order])
    ranks = np.arange(len(order)) - bounds[owners(bounds)]
    return Matches(*(values[order[ranks < k]] for values in matches)), ranks[ranks < k]


def _runs(count: int, length: int) -> Iterator[slice]:
    start = 0
    while start < count:
        yield slice(start, start + length)
        start = start + length
        length = min(2 * length, _LONGEST_RUN)


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
