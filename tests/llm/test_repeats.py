"""Tests for duplicate span removal, validated against a brute-force n-gram reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rooktally.llm import queries, repeats
from rooktally.llm.repeats import (
    REQUESTS_PER_PIECE,
    deal_requests,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from rooktally.llm.seeds import WinnowingParams, find_seed_chains
from tests.helpers import assert_matches_sql, to_multiset, settings
from tests.llm.awkward_corpus import prose

DOCUMENTS_SCHEMA = "doc_id long, text string"


def reference_deduplicated_words(
    texts: dict[int, str], window: int
) -> dict[int, list[bytes]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
        seen.update(ngrams)
    return retained_words


def test_repeated_passages_matches_reference_sql(spark, any_corpus):
    result_df = queries.repeated_passages(spark, any_corpus)
    assert_matches_sql(result_df, queries.REPEATED_PASSAGES_SQL, any_corpus)


@pytest.mark.parametrize(
    ("window", "letters", "batch"), [(13, "ab", 7), (13, "ab", 1), (4, "abcdefgh", 50)]
)
def test_removes_all_duplicates_despite_spurious_seed_matches(
    spark, window, letters, batch
):
    rng = random.Random(window)
    ids = rng.sample(range(1000), 120)
    texts = {
        doc_id: " ".join(rng.choices(letters, k=rng.randrange(45))) for doc_id in ids
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        rows = remove_duplicate_spans(
            spark.createDataFrame(texts.items(), DOCUMENTS_SCHEMA), window
        ).collect()
    retained_words = {row.doc_id: row.text.encode().split() for row in rows}
    assert retained_words == reference_deduplicated_words(texts, window)
    assert (
        0.1
        < sum(row.n_removed for row in rows) / sum(row.n_words for row in rows)
        < 0.9
    )


def test_extends_match_in_both_directions_to_one_maximal_span(spark):
    rng = random.Random(0)
    passage = prose(rng, 200)
    short_span = prose(rng, 12)
    texts = [
        f"a b c {passage} d {short_span} e",
        f"{prose(rng, 40)} x {passage} y {short_span} z",
    ]
    spans_df = find_duplicate_spans(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    assert to_multiset(spans_df) == to_multiset([(1, 41, 241, 0)])


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c", 0, "p"),
        (2, "x\n\ny a\tb c\nz  w", 0, "q"),
        (3, None, 0, None),
    ]
    documents_df = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, N_Words int, `a.b` string"
    )
    result_df = remove_duplicate_spans(documents_df, min_words=3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "a.b",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "a b c", 3, "p", 0, []),
        (2, "x\n\ny z  w", 7, "q", 3, [(2, 5)]),
        (3, None, 0, None, 0, []),
    ]


def test_passage_in_every_document_does_not_create_hot_key(spark):
    duplicates_df = spark.range(0, 2000, numPartitions=8).selectExpr(
        "id AS doc_id", f"binary('{prose(random.Random(1), 30)}') AS text"
    )
    source_counts = (
        find_seed_chains(duplicates_df, WinnowingParams(13))
        .groupBy("source_id")
        .count()
        .collect()
    )
    assert max(row["count"] for row in source_counts) < 300


def test_removes_passage_duplicated_across_many_documents(spark):
    rng = random.Random(3)
    texts = {0: prose(rng, 60), 1: prose(rng, 60)}
    for doc_id in range(2, 3 * REQUESTS_PER_PIECE):
        texts[doc_id] = f"{prose(rng, 5)} {texts[int(doc_id < 10)]} {prose(rng, 5)}"
    rows = remove_duplicate_spans(
        spark.createDataFrame(texts.items(), DOCUMENTS_SCHEMA).coalesce(1)
    ).collect()
    assert {
        row.doc_id: row.text.encode().split() for row in rows
    } == reference_deduplicated_words(texts, 13)


@pytest.mark.parametrize(("times", "requests_each"), [(20, 1), (100, 2)])
def test_repeated_phrase_is_not_requested_per_occurrence(
    spark, monkeypatch, times, requests_each
):
    request_counts = []

    def deal_requests_spy(requests_df, texts_df):
        request_counts.append(requests_df.count())
        return deal_requests(requests_df, texts_df)

    monkeypatch.setattr(repeats, "deal_requests", deal_requests_spy)
    phrase = " ".join(f"word{i}" for i in range(15))
    texts = dict.fromkeys(range(30), " ".join(f"{phrase} {i}" for i in range(times)))
    rows = remove_duplicate_spans(
        spark.createDataFrame(texts.items(), DOCUMENTS_SCHEMA).coalesce(1)
    ).collect()
    assert {
        row.doc_id: row.text.encode().split() for row in rows
    } == reference_deduplicated_words(texts, 13)
    assert request_counts == [29 * requests_each]


@pytest.mark.usefixtures("as_if_large")
def test_distributes_hot_source_requests_across_partitions(spark):
    requests_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS source_id", "id AS request"
    )
    texts_df = spark.range(30_000).selectExpr("id AS doc_id", "'some words' AS text")
    batched_df = deal_requests(requests_df, texts_df)
    rows = batched_df.select("source_id", F.spark_partition_id(), "requests").collect()
    assert sorted(request for *_, batch in rows for request in batch) == list(
        range(30_000)
    )
    assert max(len(batch) for *_, batch in rows) < 2 * REQUESTS_PER_PIECE
    assert (
        len({partition_id for source_id, partition_id, _ in rows if source_id == 0})
        >= 6
    )
