"""Exact and approximate join cardinality, computed without materializing the join.

Counts are decimals because joining two tables of a few billion rows each can overflow 64 bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.functions.comparison import resolve_operator
from rooktally.operators.ordering import RunningAggregate, with_running_totals
from rooktally.sources.scratch import IterationCheckpointer

# At sampling rate p, the estimate of J pairs has a variance of at most 0.162 * J / p**2 for any
# key distribution. Requiring J * p**2 to reach this value keeps the standard error under 1.8%.
_MIN_SAMPLE_SUPPORT = 500
# Maximum size, in 64-bit words, of the broadcast bitmap of sampled keys.
BITMAP_WORDS = 1 << 21


def _union_join_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return ``(key, is_left)`` for every row of both sides."""
    resolve_operator(
        left.schema[left_key].dataType, "=", right.schema[right_key].dataType
    )
    union_df = left.select(left_key, F.lit(True)).union(
        right.select(right_key, F.lit(False))
    )
    return union_df.toDF("key", "is_left")


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return ``(key, left_rows, right_rows)`` for every key on either side, including null."""
    is_left = F.col("is_left")
    counts = F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias(
        "right_rows"
    )
    return (
        _union_join_keys(left, right, left_key, right_key).groupBy("key").agg(*counts)
    )


def _to_decimal_count(count: Column) -> Column:
    return F.coalesce(count, F.lit(0)).cast("decimal(38, 0)")


def count_matches(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return exact ``(op, matches, candidate_pairs)`` for ``=``, ``>``, ``>=``, ``<`` and ``<=``.

    ``candidate_pairs`` is the product of the two row counts, which is the number of comparisons a
    nested loop join would make.
    """
    has_key = F.col("key").isNotNull()
    counts_df = _count_rows_per_key(left, right, left_key, right_key).withColumn(
        "right_keyed", F.when(has_key, F.col("right_rows"))
    )
    counts_df, totals = with_running_totals(
        counts_df, ["key"], {"up_to": RunningAggregate("sum", "right_keyed")}
    )
    eq_count = F.col("right_keyed")
    le_count = F.col("up_to")
    gt_count = F.lit(totals["up_to"] or 0) - le_count
    matches_by_op = {
        "=": eq_count,
        ">": le_count - eq_count,
        ">=": le_count,
        "<": gt_count,
        "<=": gt_count + eq_count,
    }
    candidate_pairs = _to_decimal_count(F.sum("left_rows")) * _to_decimal_count(
        F.sum("right_rows")
    )
    entries = [
        F.struct(
            F.lit(op).alias("op"),
            _to_decimal_count(
                F.sum(
                    F.when(
                        has_key, _to_decimal_count(F.col("left_rows")) * matches_per_row
                    )
                )
            ).alias("matches"),
            candidate_pairs.alias("candidate_pairs"),
        )
        for op, matches_per_row in matches_by_op.items()
    ]
    return counts_df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def estimate_matches(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    input_row_count: int | None = None,
) -> DataFrame:
    """Return one row with ``approx_matches``, the estimated cardinality of the equi-join.

    The keys of sampled rows are counted exactly on both sides, and each key's pair count is divided
    by its inclusion probability (Horvitz and Thompson, 1952). Frequent keys are almost certain to
    be sampled, so the estimate is robust to skew. The sampling rate depends on the join size and
    increases until the standard error is under 1.8%: a trillion pairs need one row in 45,000, while
    a few hundred pairs need every row.

    Args:
        input_row_count: approximate combined row count of both sides, to avoid counting them.
    """
    keys_df = _union_join_keys(left, right, left_key, right_key).dropna()
    assumed_size = (keys_df.count() if input_row_count is None else input_row_count) / 4
    while True:
        sample_rate = math.sqrt(
            _MIN_SAMPLE_SUPPORT / max(assumed_size, _MIN_SAMPLE_SUPPORT)
        )
        estimate = _estimate_from_sample(keys_df, sample_rate)
        if estimate >= assumed_size or sample_rate == 1:
            return left.sparkSession.range(1).select(
                _to_decimal_count(F.lit(estimate)).alias("approx_matches")
            )
        assumed_size = max(estimate / 2, assumed_size / 100)


def _estimate_from_sample(keys_df: DataFrame, sample_rate: float) -> float:
    """Return the Horvitz-Thompson estimate of the join size from one sample of keys.

    A bitmap of the sampled keys filters rows before the shuffle. False positives cost time but do
    not affect the estimate.
    """
    checkpointer = IterationCheckpointer()
    is_left = F.col("is_left")
    key_hash = F.xxhash64("key")
    sample_df = checkpointer.materialize(
        keys_df.sample(fraction=sample_rate, seed=0).select("key").distinct()
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias("word")
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("bits")
    joined_df = keys_df.select("*", word_index).join(
        F.broadcast(sample_df.groupBy(word_index).agg(bitmask)), "word"
    )
    candidates = joined_df.where(F.getbit("bits", bit_index) == 1).select(
        "key", "is_left"
    )

    inclusion_prob = 1 - F.pow(F.lit(1 - sample_rate), F.count(is_left))
    weighted_pairs = F.try_divide(
        F.count_if(is_left).cast("double") * F.count_if(~is_left), inclusion_prob
    )
    grouped = candidates.unionByName(sample_df, allowMissingColumns=True).groupBy("key")
    weighted_df = grouped.agg(
        F.when(F.bool_or(is_left.isNull()), weighted_pairs).alias("pairs")
    )
    estimate = weighted_df.agg(F.sum("pairs")).first()[0] or 0.0
    checkpointer.keep_only()
    return estimate
