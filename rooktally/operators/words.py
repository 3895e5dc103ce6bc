"""Word frequency operators for DataFrames with a ``line`` text column."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.functions.strings import words
from rooktally.operators.aggregates import count_by
from rooktally.operators.ordering import rank_by_count, top_n_per_group
from rooktally.operators.shares import with_share_of_group


def split_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode lines into the ``keep`` columns, ``word_no`` (1-based per line) and ``word``."""
    exploded = lines.select(
        *keep, F.posexplode(words(F.col("line"))).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", F.col("word_no") + 1)


def count_words(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return ``(word, occurrences)`` grouped by the ``per`` columns. Supports streaming input."""
    return count_by(split_words(lines, per), [*per, "word"], "occurrences")


def rank_words(lines: DataFrame) -> DataFrame:
    """Rank words by descending frequency, with individual and cumulative percentages."""
    return rank_by_count(count_words(lines), "occurrences", tie="word").drop("total")


def top_words(lines: DataFrame, per: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most frequent words in each ``per`` group, with their ``share``."""
    counts = count_words(lines, [per])
    top_counts = top_n_per_group(counts, [per], [F.desc("occurrences"), "word"], count)
    shares = with_share_of_group(top_counts, [per], "occurrences", whole=counts)
    return shares.select(per, "word", "position", "occurrences", "share")


def frequent_words(
    lines: DataFrame, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Return ``(word, approx_occurrences)`` for words making up at least ``support`` of the text.

    Given N total words, estimates never overcount and undercount by at most ``error * N``. There
    are no false negatives, and no word with a count below ``(support - error) * N`` is returned.
    Each task reduces its partition to a summary of ``1 / error`` counters (Misra and Gries, 1982;
    Agarwal et al., 2012), so the shuffle size does not grow with the vocabulary.
    """
    if not 0 < error < support <= 1:
        raise ValueError("expected 0 < error < support <= 1")
    max_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("count", pa.int64())])
        summary, total_tokens = schema.empty_table(), 0
        for batch in batches:
            tokens = batch.column(0).flatten()
            total_tokens += len(tokens)
            batch_counts = pa.table(pc.value_counts(tokens).flatten(), schema=schema)
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            summary = grouped.aggregate([("count", "sum")]).rename_columns(schema.names)
            if len(summary) > max_counters:
                counts = summary["count"]
                cutoff = counts.sort("descending")[max_counters]
                decremented = summary.set_column(
                    1, "count", pc.subtract(counts, cutoff)
                )
                summary = decremented.filter(pc.greater(counts, cutoff))
        # Emit the discarded count under a null word so that all counts still sum to N.
        discarded_count = total_tokens - (pc.sum(summary["count"]).as_py() or 0)
        yield from summary.to_batches()
        yield pa.record_batch([[None], [discarded_count]], schema=schema)

    summaries = lines.select(words(F.col("line"))).mapInArrow(
        summarize_partition, "word string, count long"
    )
    estimates = summaries.groupBy("word").agg(
        F.sum("count").alias("approx_occurrences")
    )
    min_count = estimates.agg(F.sum("approx_occurrences")).scalar() * (support - error)
    # Combining the null check with the estimate prevents predicate pushdown below the shuffle, so
    # the same exchange can be reused to compute the total.
    is_frequent = (
        F.when(F.col("word").isNotNull(), F.col("approx_occurrences")) >= min_count
    )
    return estimates.where(is_frequent)
