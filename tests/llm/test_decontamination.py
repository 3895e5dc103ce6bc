"""Tests for benchmark decontamination. The benchmark items and documents are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from rooktally.llm import queries
from rooktally.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from rooktally.llm.queries import read_corpus_table
from rooktally.llm.words import TokenizedTexts
from tests.helpers import assert_matches_sql, to_multiset, run_and_get_plan

ROWS = [
    (1, "Ask: WHAT is\nseven, plus five? Then go.", "a"),
    (2, "what is seven plus six", "b"),
    (3, "what is seven plus five " + "more " * 96, "c"),
    (4, None, None),
]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, contaminated string")


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [("q", "What is seven plus five?")], "item_id string, text string"
    )


def test_benchmark_overlap_matches_reference_sql(spark, any_corpus):
    result_df = queries.benchmark_overlap(spark, any_corpus)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, any_corpus)


def test_result_is_independent_of_benchmark_block_size(spark, awkward_corpus):
    tables = [
        read_corpus_table(spark, awkward_corpus, name)
        for name in ("documents", "benchmark")
    ]
    multi_block_df = find_contamination(*tables, block_bytes=300)
    assert sorted(multi_block_df.collect()) == sorted(
        find_contamination(*tables).collect()
    )


def test_drops_contaminated_documents_in_single_scan(documents, benchmark):
    clean_df = drop_contaminated(documents, benchmark)
    assert to_multiset(clean_df) == to_multiset(ROWS[1:])
    assert (
        "Exchange" not in run_and_get_plan(clean_df)
        and run_and_get_plan(clean_df).count("EvalPython") == 1
    )
    assert to_multiset(drop_contaminated(documents, benchmark.limit(0))) == to_multiset(
        ROWS
    )


def test_removes_contaminated_spans(documents, benchmark):
    expected = [(1, "Ask: Then go.", "a"), ROWS[1], (3, "more " * 96, "c"), ROWS[3]]
    assert to_multiset(remove_contaminated_spans(documents, benchmark)) == to_multiset(
        expected
    )


def test_hash_collision_is_not_a_match():
    # A Thue-Morse word and its complement collide under polynomial hashing.
    word, complement = (
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    )
    assert len(set(TokenizedTexts(pa.array([word, complement])).hashes)) == 1
    results = NgramIndex(["1"], pa.array([word]), 13).scan(pa.array([word, complement]))
    assert [result["item_ids"] for result in results.to_pylist()] == [["1"], []]
