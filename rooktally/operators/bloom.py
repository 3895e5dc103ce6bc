"""Bloom filter that drops non-matching rows before a join shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1 in 200.
BYTES_PER_HASH = 2
MAX_FILTER_BYTES = 32 << 20

_BLOCK_WORDS = 64


def apply_bloom_filter(
    rows: DataFrame, key: str, hashes_df: DataFrame, count: int
) -> DataFrame:
    """Keep the rows whose 64-bit hash ``key`` may be in the first column of ``hashes_df``.

    The Bloom filter is sized for about ``count`` hashes, and only its bit array is broadcast. Once
    it reaches ``MAX_FILTER_BYTES`` the false positive rate rises, but there are no false negatives.
    """
    num_blocks = max(
        min(count * BYTES_PER_HASH, MAX_FILTER_BYTES) // (8 * _BLOCK_WORDS), 1
    )
    positions_df = hashes_df.select(*_locate_bits(hashes_df[0], num_blocks)).toDF(
        "_block", "word", "mask"
    )
    words_df = positions_df.groupBy("_block", "word").agg(
        F.bit_or("mask").alias("bits")
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "by_word"
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1)),
        lambda word_idx: F.coalesce(F.try_element_at("by_word", word_idx), F.lit(0)),
    )
    filter_df = (
        words_df.groupBy("_block")
        .agg(bits_by_word)
        .select("_block", dense_words.alias("_words"))
    )

    block_idx, word_idx, mask = _locate_bits(F.col(key), num_blocks)
    might_contain = F.col("_words")[word_idx].bitwiseAND(mask) == mask
    return rows.join(
        F.broadcast(filter_df), [block_idx == F.col("_block"), might_contain], "semi"
    )


def _locate_bits(hash_col: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a block index, a word index and a mask of up to four bits from disjoint hash bits."""
    word_idx, *bit_positions = (
        F.shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int") for i in range(5)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)
    return F.pmod(F.shiftright(hash_col, 30), F.lit(num_blocks)), word_idx, mask
