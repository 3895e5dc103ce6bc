"""Substring joins with many terms keep only the text fragments that can produce a match."""

from __future__ import annotations

import random

import pytest

from rooktally.operators import bloom, substring
from rooktally.sources.scratch import materialize
from tests.helpers import to_multiset


def test_unmatched_fragments_are_not_materialized(spark, monkeypatch):
    materialized_counts = []

    def materialize_and_count(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(substring, "materialize", materialize_and_count)
    rng = random.Random(0)
    texts = [rng.randbytes(100).hex() for _ in range(300)]
    terms = [text[rng.randrange(160) :][: rng.randrange(5, 40)] for text in texts]
    texts_df = spark.createDataFrame(zip(texts), "text string")
    terms_df = spark.createDataFrame(zip(terms), "term string")
    joined_df = substring.piecewise_join(texts_df, terms_df, "text", "term")
    assert to_multiset(joined_df) == to_multiset(
        (text, term) for text in texts for term in terms if term in text
    )
    assert max(materialized_counts) < 10 * len(texts)


@pytest.mark.parametrize(
    ("max_bytes", "least", "most"), [(1 << 20, 0, 500), (2048, 5000, 30_000)]
)
def test_bloom_filter_has_no_false_negatives_even_if_undersized(
    spark, monkeypatch, max_bytes, least, most
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    df = spark.range(50_000).selectExpr("xxhash64(id) AS hash", "id")
    filtered_df = bloom.apply_bloom_filter(df, "hash", df.where("id < 5000"), 5000)
    assert filtered_df.where("id < 5000").count() == 5000
    assert least <= filtered_df.where("id >= 5000").count() < most
