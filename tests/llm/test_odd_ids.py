"""Tests for every query on synthetic data with null IDs and duplicate rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from rooktally.llm import queries
from tests.helpers import to_multiset
from tests.llm.awkward_corpus import prose, write_corpus

ALL_ID_ROWS = [(None,), (1,), (1,), (2,), (2,)]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    text = prose(random.Random(0), 20)
    texts = [(None, text), (1, text), (1, text), (2, text), (2, "short")]
    vectors = [(None, [1.0]), (0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [3.0])]
    tables = {
        "documents": [(doc_id, text, None, None, None) for doc_id, text in texts],
        "labels": [(None, 1, 1), (1, 1, 1), (1, 1, 0)],
        "benchmark": [(None, None), (0, "short")],
        "pages": [(None, None, "a")] * 2,
        "embeddings": [(vec_id, vector, None) for vec_id, vector in vectors],
    }
    return write_corpus(tmp_path_factory.mktemp("odd_ids"), tables, files=2)


def deduplicated(spark, folder):
    documents_df = queries.read_corpus_table(spark, folder, "documents")
    return corpus_pipeline.drop_near_copies(
        spark, documents_df.where("text != 'short'"), folder
    )


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (
            queries.simhash_groups,
            "doc_id component_id",
            [(1, 1), (1, 1), (2, 1), (2, 2)],
        ),
        (queries.repeated_passages, "n_removed", [(0,), (0,), (0,), (20,), (1,)]),
        (queries.page_texts, "page_id text", [(None, "a")] * 2),
        (queries.document_shards, "doc_id", ALL_ID_ROWS),
        (queries.packed_pieces, "doc_id", [(1,), (2,)]),
        (queries.token_records, "doc_id", ALL_ID_ROWS[1:]),
        (queries.benchmark_overlap, "contaminated", [(False,)] * 4 + [(True,)]),
        (queries.toxicity_scores, "doc_id", ALL_ID_ROWS),
        (queries.quality_scores, "doc_id", ALL_ID_ROWS),
        (queries.embedding_neighbors, "query_id rank vec_id score", [(0, 1, 1, 3.0)]),
        (deduplicated, "doc_id", [(1,)]),
    ],
)
def test_handles_null_and_duplicate_ids(spark, corpus, query, columns, expected):
    rows = query(spark, corpus).collect()
    assert to_multiset(
        [row[name] for name in columns.split()] for row in rows
    ) == to_multiset(expected)
