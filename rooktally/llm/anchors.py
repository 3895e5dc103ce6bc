"""Link 64-bit fingerprints within a small Hamming distance using anchor points (Afrati et al., 2012).

The *anchors* are the codewords of a covering code, so every word has a *home* anchor within the
covering radius. Two near-duplicate fingerprints have a *midpoint* within half the threshold of
both. Replicating each fingerprint to all anchors within the radius plus half the threshold
therefore co-locates the pair at the midpoint's home anchor.

A code over all 64 bits either needs thousands of replicas or has too few anchors to be selective.
Each 32-bit half is therefore covered separately, with part of the threshold: if two fingerprints
differ in four bits, their low halves differ in at most two or their high halves in at most one.
The code is the Hamming code with one free bit: the 2^27 words whose set-bit positions XOR to zero.
That XOR is a word's *syndrome*. Flipping the bit at that position gives the home anchor, so the
covering radius is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.llm.arrays import owners, concat_ranges, find_run_offsets
from rooktally.llm.tasks import iter_bounded_slices, prepare_executors
from rooktally.operators.sizing import get_shuffle_partitions
from rooktally.sources.scratch import materialize

COVERING_RADIUS = 1
# At this threshold there are 11,000 flip masks, and each fingerprint is replicated 340 times.
MAX_DISTANCE = 7

_HALF_BITS = 32
_HALF_MASK = (1 << _HALF_BITS) - 1
# XOR masks that map an anchor to each word that has it as its home anchor.
_TO_RESIDENTS = np.uint32([1 << syndrome & -2 for syndrome in range(_HALF_BITS)])
_SAMPLED_PER_CELL = 32
_PAIRS_AT_ONCE = 1 << 19


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = 2048
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as the near-duplicate graph.

    Each task reduces its pairs to a spanning forest, so a dense cluster produces few edges.

    Args:
        fingerprints_df: distinct values in a ``fingerprint`` column. Scanned twice.
        cell_size: approximate size of the groups that a skewed anchor's fingerprints are split
            into. They are compared in a grid with one cell per pair of groups.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    prepare_executors(fingerprints_df.sparkSession)
    # Repartition first: a fingerprint file is small, but its replicas would overload a single task.
    num_partitions = get_shuffle_partitions(fingerprints_df.sparkSession)
    replicas_df = replicate_to_anchors(
        fingerprints_df.repartition(num_partitions, "fingerprint"), max_distance
    )
    with_grids_df = replicas_df.join(
        _plan_skewed_anchor_grids(fingerprints_df, max_distance, cell_size),
        "anchor",
        "left",
    )
    return (
        _in_cells(with_grids_df.fillna(1, ["groups", "crowd_groups"]))
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_find_partition_edges, max_distance), "source long, target long"
        )
    )


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to its nearby anchors as ``(anchor, fingerprint, at_home)`` rows.

    Anchors of the high half have bit 32 set. Halves that may differ in only one bit are their own
    midpoints and need to be co-located at just one of the two home anchors, so they are not
    replicated to anchors smaller than their home anchor.
    """
    low_half = F.col("fingerprint").bitwiseAND(_HALF_MASK)
    high_half = F.shiftrightunsigned("fingerprint", _HALF_BITS) + (1 << _HALF_BITS)
    halves_df = fingerprints_df.select(
        "fingerprint", F.posexplode(F.array(low_half, high_half))
    )
    halves_df = halves_df.toDF("fingerprint", "half", "word").withColumn(
        "syndrome", _syndrome("word")
    )

    flips_df = fingerprints_df.sparkSession.createDataFrame(
        _build_anchor_flip_table(max_distance)
    )
    anchor = F.expr("word ^ flips")
    home_anchor = F.expr("word ^ (shiftleft(1L, syndrome) & -2)")
    is_needed = (F.col("threshold") > 1) | (anchor >= home_anchor)
    replicas_df = halves_df.join(F.broadcast(flips_df), ["half", "syndrome"]).where(
        is_needed
    )
    return replicas_df.select(
        anchor.alias("anchor"), "fingerprint", (anchor == home_anchor).alias("at_home")
    )


def _syndrome(word_col: str) -> Column:
    def parity(bit: int) -> Column:
        parity_mask = sum(
            1 << position for position in range(_HALF_BITS) if position >> bit & 1
        )
        return F.bit_count(F.col(word_col).bitwiseAND(parity_mask)) % 2

    return sum(parity(bit) * (1 << bit) for bit in range((_HALF_BITS - 1).bit_length()))


def _half_distance_thresholds(max_distance: int) -> list[int]:
    """Return distance thresholds for the low and high halves. Near duplicates meet at least one."""
    return [max_distance // 2, (max_distance - 1) // 2]


def _build_anchor_flip_table(max_distance: int) -> pa.Table:
    """Build the lookup table of XOR masks that map a half with a given syndrome to anchors in range."""
    rows = [
        (
            half,
            threshold,
            reduce(xor, positions, 0),
            sum(1 << position for position in positions),
        )
        for half, threshold in enumerate(_half_distance_thresholds(max_distance))
        if threshold >= 0
        for num_flips in range(COVERING_RADIUS + (threshold + 1) // 2 + 1)
        for positions in combinations(range(_HALF_BITS), num_flips)
    ]
    schema = dict.fromkeys(["half", "threshold", "syndrome"], pa.int32()) | {
        "flips": pa.int64()
    }
    return pa.table(list(map(list, zip(*rows))), schema=pa.schema(schema))


def _non_home_half() -> Column:
    """Return the fingerprint half that mapped a replica to its anchor, or null at its home anchor."""
    high_half = F.shiftright("fingerprint", _HALF_BITS)
    half = F.when(F.col("anchor") > _HALF_MASK, high_half).otherwise(
        F.col("fingerprint")
    )
    return F.when(~F.col("at_home"), half.bitwiseAND(_HALF_MASK))


def _plan_skewed_anchor_grids(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``(anchor, crowd, groups, crowd_groups)`` for skewed anchors, estimated from a sample.

    ``crowd`` is the hot key: the most frequent half among an anchor's non-home replicas. Replicas
    with that half are compared with each other at their home anchor instead, so they get separate
    groups. Sampling affects only how the work is distributed, not correctness.
    """
    sample_interval = max(cell_size // _SAMPLED_PER_CELL, 1)
    sample_df = fingerprints_df.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_interval)) == 0
    )
    replicas_df = replicate_to_anchors(sample_df, max_distance)
    counts_df = replicas_df.groupBy("anchor", _non_home_half().alias("half")).count()
    non_home_count = F.when(F.col("half").isNotNull(), F.col("count")).otherwise(0)
    counts = {
        "groups": F.sum("count") - F.max(non_home_count),
        "crowd_groups": F.max(non_home_count),
    }
    grids_df = counts_df.groupBy("anchor").agg(
        F.max_by("half", non_home_count).alias("crowd"),
        *[
            (F.floor(count * sample_interval / cell_size) + 1).alias(name)
            for name, count in counts.items()
        ],
    )
    return materialize(grids_df.where("groups > 1 OR crowd_groups > 1"))


def _in_cells(copies: DataFrame) -> DataFrame:
    """Assign replicas to grid cells as ``(cell, fingerprint)`` rows.

    Each pair of an anchor's groups shares a cell, unless both belong to its hot key (``crowd``).
    """
    num_groups = F.col("groups")
    salt = F.hash("fingerprint")
    total_groups = num_groups + F.col("crowd_groups")
    is_hot_key = _non_home_half() == F.col("crowd")
    group_id = F.when(is_hot_key, num_groups + F.pmod(salt, F.col("crowd_groups")))
    other_group_ids = F.sequence(
        F.lit(0), F.when(is_hot_key, num_groups).otherwise(total_groups) - 1
    )
    group_pairs_df = copies.select(
        *("anchor", "fingerprint", total_groups.alias("total")),
        group_id.otherwise(F.pmod(salt, num_groups)).alias("own"),
        F.explode(other_group_ids).alias("other"),
    )
    grid_index = F.least("own", "other") * F.col("total") + F.greatest("own", "other")
    cell = F.col("anchor") + F.shiftleft(grid_index, _HALF_BITS + 1)
    return group_pairs_df.where("own != other").select(
        cell.alias("cell"), "fingerprint"
    )


def _find_partition_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_edge_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(_build_star_forest(np.hstack(buffered_pairs))), ["source", "target"]
        )

    buffered_pairs, num_buffered = [], 0
    for columns in _rebatch_by_cell(batches):
        for pairs in _find_near_pairs(*columns, max_distance):
            buffered_pairs.append(pairs)
            num_buffered += pairs.shape[1]
            if num_buffered >= _PAIRS_AT_ONCE:
                yield build_edge_batch()
                buffered_pairs, num_buffered = [], 0
    if num_buffered:
        yield build_edge_batch()


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the columns of batches sorted by cell, rebatched so that no cell spans two batches."""
    carryover = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if carryover:
            columns = [np.concatenate(parts) for parts in zip(carryover, columns)]
        last_cell_start = np.searchsorted(columns[0], columns[0][-1])
        carryover = [column[last_cell_start:] for column in columns]
        yield [column[:last_cell_start] for column in columns]
    if carryover:
        yield carryover


def _find_near_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare fingerprints that share a cell and a midpoint, and yield matches as ``(2, n)`` arrays."""
    cell_sizes = np.diff(find_run_offsets(cells))
    in_shared_cell = np.repeat(cell_sizes > 1, cell_sizes)
    bucketed, starts, sizes = _bucket_by_midpoint(
        cells[in_shared_cell], fingerprints[in_shared_cell], max_distance
    )
    for chunk in iter_bounded_slices(sizes, _PAIRS_AT_ONCE):
        left = np.repeat(bucketed[chunk], sizes[chunk])
        right = bucketed[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        yield np.stack([left[is_match], right[is_match]])


def _bucket_by_midpoint(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return fingerprints bucketed by midpoint, with the start and size of each one's candidate range.

    Each bucket is sorted by the XOR mask that maps a half to the midpoint. Given two near halves,
    the one with the lowest differing bit set can clear it and leave the higher bits for the other
    to flip. So only such a half, or one equal to the midpoint, needs to probe for candidates.
    """
    half_indices = cells >> _HALF_BITS & 1
    thresholds = np.take(_half_distance_thresholds(max_distance), half_indices)
    words = (fingerprints >> half_indices * _HALF_BITS).astype(np.uint32)
    flips = (words ^ cells.astype(np.uint32))[:, None] ^ _TO_RESIDENTS
    rows, midpoints = np.nonzero(
        np.bitwise_count(flips) <= (thresholds[:, None] + 1) // 2
    )
    order = np.lexsort((flips[rows, midpoints], midpoints, cells[rows]))
    rows, midpoints = rows[order], midpoints[order]
    cells = cells[rows]
    words = words[rows]
    flips = flips[rows, midpoints]

    is_probe = (words & flips == flips) & (
        np.bitwise_count(flips) <= thresholds[rows] // 2
    )
    # Equal halves share all their midpoints, so compare them only at the midpoint they equal.
    starts = np.where(
        flips == 0, np.arange(len(flips)) + 1, _run_end_offsets(cells, midpoints, flips)
    )
    return (
        fingerprints[rows],
        starts,
        np.where(is_probe, _run_end_offsets(cells, midpoints) - starts, 0),
    )


def _run_end_offsets(*keys: np.ndarray) -> np.ndarray:
    offsets = find_run_offsets(*keys)
    return offsets[owners(offsets) + 1]


def _build_star_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
