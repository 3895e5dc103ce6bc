"""Tests for the corpus pipeline, validating each stage's output against its input."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from rooktally.llm.decontamination import find_contamination
from rooktally.llm.queries import read_corpus_table
from tests.helpers import to_multiset, values
from tests.llm.awkward_corpus import read_rows
from tests.llm.test_repeats import reference_deduplicated_words
from tests.llm.test_simhash import reference_fingerprint, reference_duplicate_groups


def test_each_stage_transforms_previous_stage_output(spark, small_data, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda spark, df, data_dir: inputs.append(df) or stage(
            spark, df, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, small_data)
    assert all(df.dtypes == inputs[0].dtypes for df in inputs)
    raw, filtered, doc_deduped, span_deduped, clean = (
        dict(df.select("doc_id", "text").collect()) for df in inputs
    )

    labels = read_rows(small_data, "labels", "doc_id", "quality")
    assert filtered.items() < raw.items()
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)

    groups = reference_duplicate_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in filtered.items()}, 4
    )
    assert (
        doc_deduped
        == {doc_id: filtered[doc_id] for doc_id in groups.values()}
        != filtered
    )

    expected_words = {
        doc_id: words
        for doc_id, words in reference_deduplicated_words(doc_deduped, 13).items()
        if words
    }
    assert {
        doc_id: text.encode().split() for doc_id, text in span_deduped.items()
    } == expected_words
    assert (
        span_deduped != doc_deduped
        and inputs[3].where(F.length("text") != F.col("n_chars")).isEmpty()
    )

    contamination_df = find_contamination(
        inputs[3], read_corpus_table(spark, small_data, "benchmark")
    )
    assert to_multiset(clean.items()) == to_multiset(
        contamination_df.where("NOT contaminated").select("doc_id", "text")
    )
    assert set(values(packed_df)) == set(clean) != set(span_deduped)


def test_handles_edge_case_and_empty_corpora(spark, awkward_corpus, empty_corpus):
    packed_df = corpus_pipeline.run(spark, awkward_corpus)
    rows = (
        packed_df.groupBy("doc_id", "doc_tokens").agg(F.sum(F.length("ids"))).collect()
    )
    assert rows and all(
        4 * num_tokens == packed_bytes for _, num_tokens, packed_bytes in rows
    )
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
