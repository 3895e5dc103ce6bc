"""Skew-resistant equi-joins that salt hot keys.

Adaptive query execution (AQE) splits join partitions that are large in bytes. It does not detect
keys with high join fan-out, and it skips joins where one side is already partitioned. Hot keys are
therefore detected from a sample and salted. The sample only affects how the work is distributed:
the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FractionalType,
    NullType,
    VariantType,
)

from rooktally.operators.sizing import get_shuffle_partitions, under_broadcast_threshold

SAMPLE_FRACTION = 0.01
# Lower bound on the target number of rows per salt bucket.
MIN_PIECE_ROWS = 5_000
# Any key beyond this limit has under 0.4% of the rows and is left to AQE.
MAX_HOT_KEYS = 256
# Salt buckets are hash-partitioned. Using several per task evens out hash collisions.
PIECES_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hot key values, possibly null, each paired with its number of salt buckets."""

    pieces: list[tuple[Any, int]] = field(default_factory=list)
    key_type: DataType = field(default_factory=NullType)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def piece_count(self, key: str) -> Column:
        """Return the number of salt buckets for each row's ``key``, or 1 if the key is not hot."""
        if not self:
            return F.lit(1)
        key_col = F.col(key)
        hot_values = [F.lit(value).cast(self.key_type) for value, _ in self.pieces]
        salt_counts = [
            F.when(key_col.eqNullSafe(v), count)
            for v, (_, count) in zip(hot_values, self.pieces)
        ]
        # A single set lookup lets most rows skip the per-value comparisons.
        may_be_hot = key_col.isNull() | key_col.isin(hot_values)
        return F.when(may_be_hot, F.coalesce(*salt_counts, F.lit(1))).otherwise(1)


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Sample ``rows`` to find the values of ``key`` that have too many rows for one salt bucket.

    Keys with nested types are left to AQE.
    """
    key_type = rows.schema[key].dataType
    if not _is_scalar_type(key_type):
        return HotKeys()
    min_bucket_size = MIN_PIECE_ROWS * SAMPLE_FRACTION
    counts = (
        rows.select(F.col(key).alias("value"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .agg(F.count("*").alias("rows"), F.grouping_id().alias("is_total"))
        .where(F.col("rows") > min_bucket_size)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not counts:
        return HotKeys()
    total, *top_keys = counts
    bucket_size = max(
        total.rows / (PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        min_bucket_size,
    )
    hot_keys = [
        (row.value, math.ceil(row.rows / bucket_size))
        for row in top_keys
        if row.rows > bucket_size
    ]
    return HotKeys(hot_keys, key_type)


class HotKeySampler:
    """Caches the hot keys of a repeatedly joined table, so each column is sampled only once."""

    def __init__(self, rows: DataFrame) -> None:
        self.hot_keys: Callable[[str], HotKeys] = cache(partial(find_hot_keys, rows))


def _is_scalar_type(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def compute_salt(rows: DataFrame, pieces: Column | int) -> Column:
    """Return a salt in ``[0, pieces)`` that spreads a key's rows, including exact duplicates.

    Unlike a random salt, it is deterministic across task retries, so no row is lost or duplicated
    between the old and new shuffle output. It hashes every non-fractional scalar column of
    ``rows``, so drop unused columns first.
    """
    # Fractional sums can differ in the last digit between task attempts.
    hash_cols = [
        column.name
        for column in rows.schema
        if _is_scalar_type(column.dataType)
        and not isinstance(column.dataType, FractionalType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), F.lit(pieces)).cast(
        "int"
    )
    return F.when(F.lit(pieces) > 1, salt).otherwise(0)


def explode_salts(pieces: Column | int) -> Column:
    """Return a generator expression that replicates a row for each salt in ``[0, pieces)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(pieces) - 1))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    hint: str | None = None,
    sample_from: DataFrame | HotKeySampler | None = None,
    right_is_unique: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys. The two sides must not share a column name.

    Rows with a hot key are split into salt buckets, and matching rows from the other side are
    replicated to each bucket. In an inner join, a key that is hot on both sides is salted on both.
    Sampling and salting are skipped if Spark will broadcast one side.

    Args:
        hint: the name of a shuffle join strategy.
        sample_from: a table to sample instead of ``left``, with a similar ``left_key``
            distribution. In chained joins, this avoids running the upstream joins for the sample.
        right_is_unique: whether the right side has one row per key, so it need not be sampled.
    """
    conditions = [F.col(left_key) == F.col(right_key)]
    broadcast_candidates = [right, left] if how == "inner" else [right]
    if hint is None and any(map(under_broadcast_threshold, broadcast_candidates)):
        return left.join(right, conditions, how)

    # Null keys never match, and must not be replicated to the other side's null salt buckets.
    right = right.where(F.col(right_key).isNotNull())
    if how == "inner":
        left = left.where(F.col(left_key).isNotNull())
    if not isinstance(sample_from, HotKeySampler):
        sample_from = HotKeySampler(left if sample_from is None else sample_from)
    left_hot_keys = sample_from.hot_keys(left_key)
    can_salt_right = how == "inner" and not right_is_unique
    right_hot_keys = find_hot_keys(right, right_key) if can_salt_right else HotKeys()

    if left_hot_keys:
        left = left.withColumn(
            "_left_piece", compute_salt(left, left_hot_keys.piece_count(left_key))
        )
        right = right.withColumn(
            "_for_left", explode_salts(left_hot_keys.piece_count(right_key))
        )
        conditions.append(F.col("_left_piece") == F.col("_for_left"))
    if right_hot_keys:
        right = right.withColumn(
            "_right_piece", compute_salt(right, right_hot_keys.piece_count(right_key))
        )
        left = left.withColumn(
            "_for_right", explode_salts(right_hot_keys.piece_count(left_key))
        )
        conditions.append(F.col("_right_piece") == F.col("_for_right"))
    joined_df = left.join(right.hint(hint) if hint else right, conditions, how)
    return joined_df.drop("_left_piece", "_for_left", "_right_piece", "_for_right")


def look_up(
    rows: DataFrame,
    key: str,
    lookup_df: DataFrame,
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    sample_from: DataFrame | HotKeySampler | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join ``key`` to the first column of ``lookup_df`` using :func:`skew_join`.

    That column must be unique. The remaining columns of ``lookup_df`` are appended to ``rows``.
    """
    keyed_df = lookup_df.toDF("_lookup_key", *lookup_df.columns[1:])
    joined_df = skew_join(
        rows, keyed_df, key, "_lookup_key", how, hint, sample_from, right_is_unique=True
    )
    return joined_df.drop("_lookup_key")
