"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip files.

Rows that are near each other on the curve are near in every dimension, and so a run of the curve
has narrow minimum and maximum statistics in all of them. Only built-in functions touch the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.columns import get_column
from rooktally.functions.search import search_sorted_right
from rooktally.operators.ordering import (
    RunningAggregate,
    with_position,
    with_running_totals,
)
from rooktally.sources.folders import replacing

MAX_DIMENSIONS = 5
MAX_BITS = 10

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    key: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, and deliver the rows in that order.

    Each dimension is quantized to ``bits`` bits by the exact ranks of its values, so any ordered
    type and any distribution will do. Nulls rank lowest. The rows are sorted by their place on the
    curve, ties by ``key``, and cut into runs whose counts differ by one at most. So rows that are
    alike in all dimensions can span shards, and fewer rows than shards leave some empty. Slots
    count from 0 in each shard.

    Every row gets a slot of its own, also a repeated one or one with a null key, whatever its size.
    Columns with the added names are replaced, and an empty table gives no rows.
    """
    if (
        shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= MAX_BITS
    ):
        raise ValueError(
            f"need a shard, 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits"
        )
    cells, total = _quantize_by_rank(
        rows, [get_column(rows, name) for name in dimensions], bits
    )
    kept = [
        get_column(rows, name)
        for name in rows.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    names = [f"cell_{number}" for number in range(len(cells))]
    points = rows.select(F.struct(*kept), get_column(rows, key), *cells).toDF(
        "row", "key", *names
    )
    index = hilbert_index([F.col(name) for name in names], bits).alias("curve_index")
    ordered = with_position(points.select("row", "key", index), ["curve_index", "key"])

    shard = F.expr(f"int((position - 1) * {shards} div {max(total, 1)})")
    slot = F.expr(f"position - 1 - (shard * {total}L + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard)
        .withColumn("slot", slot)
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of :func:`hilbert_shards` as Parquet, with a subfolder for each shard.

    Every task writes its own run of the curve, so a large shard has many files, each still narrow.
    """
    with replacing(sharded.sparkSession, folder) as target:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(target)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a point whose coordinates have ``bits`` bits each."""
    count = len(coordinates)
    mask = (1 << count) - 1
    table = _int_array_literal(_build_hilbert_transitions(count))

    def descend(so_far: Column, level: Column) -> Column:
        point = so_far["point"]
        corner = sum(
            F.getbit(point[axis], level) * (1 << axis) for axis in range(count)
        )
        step = table[so_far["state"] + corner]
        index = F.shiftleft(so_far["index"], count) + step.bitwiseAND(mask)
        return so_far.withField("index", index).withField(
            "state", step.bitwiseAND(~mask)
        )

    zeros = F.lit(0).cast("long").alias("index"), F.lit(0).alias("state")
    start = F.struct(F.array(*coordinates).alias("point"), *zeros)
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend)["index"]


def _build_hilbert_transitions(dimensions: int) -> list[int]:
    """The curve as a state machine (Hamilton, 2006).

    A state is the corner where the curve enters a cube and the axis along which it leaves. For a
    state and a corner, the table has the next state and, in the low bits, the corner's turn.
    """
    corners = 1 << dimensions

    def rotated(bits: int, by: int) -> int:
        return (bits << by | bits >> (dimensions - by)) % corners

    table = [0] * (corners * dimensions * corners)
    for entry, axis, turn in product(range(corners), range(dimensions), range(corners)):
        corner = entry ^ rotated(_gray_code(turn), axis + 1)
        inner_entry = entry ^ rotated(_gray_code(max(turn - 1, 0) & ~1), axis + 1)
        inner_axis = (
            axis + 1 + (_count_trailing_ones((turn - 1) | 1) if turn else 0)
        ) % dimensions
        inner = inner_entry * dimensions + inner_axis
        table[(entry * dimensions + axis) * corners + corner] = inner * corners + turn
    return table


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1


def _quantize_by_rank(
    rows: DataFrame, values: Sequence[Column], bits: int
) -> tuple[list[Column], int]:
    """The cell of each of the ``values``, and the number of rows.

    A value's cell is the quantile in which the middle one of its rows lies. One pass ranks the
    values of all dimensions, and only the least value of each cell comes to the driver.
    """
    names = [f"value_{number}" for number in range(len(values))]
    counts = (
        rows.select(*values)
        .toDF(*names)
        .groupingSets([[name] for name in names], *names)
        .agg(F.grouping_id().alias("axis"), F.count("*").alias("rows"))
    )
    ranked, final = with_running_totals(
        counts, ["axis", *names], {"end": RunningAggregate("sum", "rows")}
    )
    total = (final["end"] or 0) // len(values)
    size = max(total, 1)
    cell = F.expr(f"int(((end - rows) % {size} + rows div 2) * {1 << bits} div {size})")
    least = ranked.groupBy(cell.alias("cell")).agg(*map(F.min, names))
    found = sorted(least.collect(), key=lambda row: row.cell)

    cells = []
    for number, value in enumerate(values, 1):
        used = [row for row in found if row[number] is not None]
        lows = F.lit([row[number] for row in used])
        lows = lows.cast(f"array<{least.schema[number].dataType.simpleString()}>")
        numbers = _int_array_literal([0, *(row.cell for row in used)])
        cells.append(numbers[search_sorted_right(lows, value, len(used))])
    return cells, total


def _int_array_literal(values: Sequence[int]) -> Column:
    """An array literal, made in one call to the JVM and not in one for each value."""
    return F.expr(f"array({', '.join(map(str, values))})")
