"""Substring joins, where the left string contains the right one, without a cartesian product.

Matching is literal and case-sensitive. An empty term matches every text, and nulls never match.
The two sides must not share a column name.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.operators.bloom import apply_bloom_filter
from rooktally.operators.sizing import is_broadcastable
from rooktally.operators.skew import look_up, skew_join
from rooktally.sources.scratch import materialize, store_with_metrics

# The automaton uses tens of bytes of memory per term character in every Python worker.
MAX_AUTOMATON_TERMS = 200_000
MAX_AUTOMATON_BYTES = 8 << 20

PIECE_BYTES = (0, 1, 2, 4, 8, 16)
# Sampling one in this many texts is enough to identify frequent n-grams.
TEXTS_PER_SAMPLED = 20
# Stride between a term's candidate n-grams, since heavily overlapping ones are about equally rare.
TERM_PIECE_STEP = 4


def substring_join(
    texts: DataFrame, terms: DataFrame, text: str, term: str
) -> DataFrame:
    """Inner join ``texts`` and ``terms`` where the ``text`` column contains the ``term`` column.

    Small term lists are matched in a single pass over each text, with no shuffle. Larger lists use
    :func:`piecewise_join`.
    """
    if not is_broadcastable(terms, MAX_AUTOMATON_TERMS, MAX_AUTOMATON_BYTES):
        return piecewise_join(texts, terms, text, term)
    search_terms = {row[0] for row in terms.select(term).dropna().collect()}
    matched_terms = _build_term_matcher(texts, search_terms)(text)
    matches_df = texts.where(F.col(text).isNotNull()).withColumn(
        "_found", F.explode(matched_terms)
    )
    return matches_df.join(F.broadcast(terms), F.col("_found") == F.col(term)).drop(
        "_found"
    )


def _build_term_matcher(texts: DataFrame, terms: set[str]):
    """Build a column function listing the distinct ``terms`` in a text (Aho and Corasick, 1975)."""
    empty_terms = terms & {""}
    if terms == empty_terms:
        return lambda text: F.lit(list(empty_terms)).cast("array<string>")
    automaton = ahocorasick.Automaton()
    for term in terms - empty_terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    broadcast_automaton = texts.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def find_terms(batch: pd.Series) -> pd.Series:
        iter_matches = broadcast_automaton.value.iter
        return batch.map(
            lambda text: [*empty_terms, *{term for _, term in iter_matches(text)}]
        )

    return find_terms


def piecewise_join(
    texts: DataFrame, terms: DataFrame, text: str, term: str
) -> DataFrame:
    """Run :func:`substring_join` for any number of terms, as equi-joins that broadcast no terms.

    Texts are split into byte n-grams of a few fixed lengths, and each term into n-grams of the
    longest such length that fits. A term is only checked against texts containing its *anchor*, one
    of its rare n-grams. The cost therefore grows with neither the number of distinct term lengths
    nor the substrings that many terms share. N-gram frequency is estimated from a sample, but the
    result is exact for any anchor.

    A text's n-grams are many times larger than the text, and very few are anchors. A Bloom filter
    drops the rest in the task that generates them, so they are never stored or shuffled.
    """
    non_null_texts = texts.where(F.col(text).isNotNull()).withColumn(
        "_text_hash", F.xxhash64(text)
    )
    term_length = F.octet_length("_term")
    ngram_length = F.array_max(
        F.filter(F.lit(list(PIECE_BYTES)), lambda length: length <= term_length)
    )
    distinct_terms = terms.select(F.col(term).alias("_term")).dropna().distinct()
    metrics = {"lengths": F.collect_set("_length"), "terms": F.count("*")}
    search_terms, term_stats = store_with_metrics(
        materialize, distinct_terms.withColumn("_length", ngram_length), **metrics
    )

    ngram_lengths = F.explode(F.lit(list(term_stats["lengths"])).cast("array<int>"))
    source_texts = (
        non_null_texts.select("_text_hash", text).toDF("_source", "_text").distinct()
    )
    source_texts = source_texts.withColumn("_length", ngram_lengths)
    sampled_texts = source_texts.where(F.col("_source") % TEXTS_PER_SAMPLED == 0)
    anchors = materialize(_select_anchors(search_terms, sampled_texts))
    ngrams = _pieces(source_texts, "_source", "_text")
    ngrams = apply_bloom_filter(
        ngrams, "_piece", anchors.select("_anchor"), term_stats["terms"]
    )
    ngrams = materialize(ngrams.distinct())

    sort_merge_join = partial(skew_join, hint="merge")
    anchor_matches = sort_merge_join(ngrams, anchors, "_piece", "_anchor")
    candidates = materialize(anchor_matches.select("_source", "_term"))
    # Join the texts last to avoid storing or shuffling each text once per candidate term.
    with_terms = sort_merge_join(candidates, terms, "_term", term).drop("_term")
    pairs = sort_merge_join(
        with_terms, non_null_texts, "_source", "_text_hash", sample_from=candidates
    )
    return pairs.where(F.col(text).contains(F.col(term))).select(
        *texts.columns, *terms.columns
    )


def _select_anchors(search_terms: DataFrame, sampled_texts: DataFrame) -> DataFrame:
    """Return each ``_term`` with its least frequent n-gram in ``sampled_texts`` as ``_anchor``."""
    ngram_counts = _pieces(sampled_texts, "_source", "_text").groupBy("_piece").count()
    term_ngrams = _pieces(search_terms, "_term", "_term", TERM_PIECE_STEP)
    # The planner ignores the row growth from exploding n-grams and might broadcast the counts.
    candidates = look_up(term_ngrams, "_piece", ngram_counts, "left", hint="merge")
    # N-grams missing from the sample have a null count and sort first.
    rarest_ngram = F.min(F.struct("count", "_piece"))["_piece"].alias("_anchor")
    return candidates.groupBy("_term").agg(rarest_ngram)


def _pieces(rows: DataFrame, key: str, text: str, step: int = 1) -> DataFrame:
    """Explode ``text`` into ``_length``-byte n-grams, returning ``key`` and the hash ``_piece``.

    An n-gram starts every ``step`` bytes, and the last n-gram is always included.
    """
    # Byte slicing takes constant time, and UTF-8 only matches at character boundaries.
    text_bytes = F.col("_bytes")
    length = F.col("_length")
    last_start = F.when(length == 0, 1).otherwise(F.length(text_bytes) - length + 1)
    starts = F.sequence(F.lit(1), last_start + (step - 1), F.lit(step))
    ngram_hash = F.xxhash64(
        F.substring(text_bytes, F.least("_start", last_start), length)
    ).alias("_piece")
    encoded_df = rows.withColumn("_bytes", F.col(text).cast("binary"))
    eligible_df = encoded_df.where(length <= F.length(text_bytes))
    return eligible_df.withColumn("_start", F.explode(starts)).select(key, ngram_hash)
