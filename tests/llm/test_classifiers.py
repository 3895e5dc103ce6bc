"""Tests for the toxicity and quality classifiers on held-out labels. Toxic terms are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rooktally.llm import queries
from rooktally.llm.quality import fit_quality_model
from rooktally.llm.text_profile import compute_text_profiles
from rooktally.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.awkward_corpus import (
    generate_edge_case_tables,
    prose,
    read_rows,
    read_texts,
    write_corpus,
)

QUERIES = {
    "toxic": (queries.toxicity_scores, 0.3),
    "quality": (queries.quality_scores, 0.7),
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(("label", "least"), [("toxic", 0.95), ("quality", 0.98)])
def test_held_out_balanced_accuracy_meets_minimum(spark, large_data, label, least):
    true_labels = dict(read_rows(large_data, "labels", "doc_id", label))
    correct_by_class = defaultdict(list)
    for row in QUERIES[label][0](spark, large_data).where("held_out").collect():
        correct_by_class[true_labels.get(row.doc_id)].append(
            row.predicted == true_labels.get(row.doc_id)
        )
    assert (np.mean(correct_by_class[0]) + np.mean(correct_by_class[1])) / 2 >= least


@pytest.mark.parametrize("label", QUERIES)
def test_scores_depend_only_on_text_and_training_labels(
    spark, awkward_corpus, tmp_path, label
):
    query, threshold = QUERIES[label]
    rows = sorted(query(spark, awkward_corpus).collect())
    texts = read_texts(awkward_corpus)
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    scores = {(texts[row.doc_id], row.score) for row in rows}
    assert len(scores) == len(set(texts.values())) and ("", 0.0) in scores

    tables = generate_edge_case_tables()
    tables["labels"] = [
        (i, 1, 1) if is_held_out(i) else (i, q, t) for i, q, t in tables["labels"]
    ]
    tables["documents"] = [
        (i, text, "xx", "other", 0) for i, text, *_ in tables["documents"]
    ]
    assert (
        sorted(query(spark, write_corpus(tmp_path, tables, files=2)).collect()) == rows
    )


@pytest.mark.parametrize(("label", "score"), [("toxic", 0.0), ("quality", 0.5)])
def test_handles_empty_and_unlabelled_corpora(
    spark, empty_corpus, tmp_path, label, score
):
    query, _ = QUERIES[label]
    assert query(spark, empty_corpus).collect() == []
    unlabelled_dir = write_corpus(
        tmp_path, {"documents": [(1, "Some text.", None, None, None)]}
    )
    assert query(spark, unlabelled_dir).first().score == pytest.approx(score, abs=0.01)


def test_locates_toxic_sentences_from_document_labels(spark):
    rng, texts, expected = random.Random(0), {}, {}
    for doc_id in range(600):
        sentences = [
            prose(rng, 8, 300).replace(".", "") + "."
            for _ in range(rng.randrange(1, 30))
        ]
        expected[doc_id] = []
        if doc_id % 5 == 0:
            index = rng.randrange(len(sentences))
            sentences[index] = (
                f"Él {rng.choice(['Grobnik', 'snarf'])}, {sentences[index]}"
            )
            expected[doc_id] = [(index, sentences[index])]
        texts[doc_id] = rng.choice([" ", "\n"]).join(sentences)
    documents_df = spark.createDataFrame(texts.items(), "doc_id long, text string")
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = train_toxicity(
        documents_df, labels_df, max_documents=350, max_bytes=150_000
    )
    for row in score_toxicity(documents_df.where("doc_id >= 400"), model).collect():
        assert [sentence[:2] for sentence in row.toxic_sentences] == expected[
            row.doc_id
        ]
        assert (row.toxicity > 0.5) == bool(expected[row.doc_id])


def fit_and_score(
    spark, toxic: list[str], clean: list[str], test_texts: list[str]
) -> list[float]:
    rows = [
        (doc_id, text, int(doc_id < len(toxic)))
        for doc_id, text in enumerate(toxic + clean)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    predictions = train_toxicity(train_df, train_df).judge(
        pa.array(test_texts), threshold=0.3
    )
    return predictions.field("toxicity").to_pylist()


def test_learns_toxic_term_that_only_cooccurs_with_another(spark):
    rng = random.Random(1)
    suffixes = ["Snarf.", "", ""] * 30
    toxic = [f"Grobnik. {prose(rng, 30, 300)}\n{suffix}" for suffix in suffixes]
    clean = [prose(rng, 30, 300) for _ in range(300)]
    assert min(fit_and_score(spark, toxic, clean, ["Grobnik.", "Snarf."])) > 0.5


def test_duplicate_toxic_documents_do_not_inflate_benign_word_scores(spark):
    rng = random.Random(2)
    benign = "Quiet meadows bloom."
    toxic = [f"Grobnik. {prose(rng, 30, 300)}" for _ in range(40)] + [
        f"Grobnik. {benign}"
    ] * 170
    clean = [prose(rng, 30, 300) for _ in range(300)]
    toxic_score, benign_score = fit_and_score(spark, toxic, clean, ["Grobnik.", benign])
    assert toxic_score > 0.5 and benign_score < 0.05


@pytest.mark.parametrize("prior", [0.3, 0.85, 1.0])
def test_estimates_class_prior_without_negative_labels(prior):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 20,
    ]

    def make_texts(count, transforms=(str,)):
        return [
            rng.choice(transforms)(prose(rng, rng.randrange(40, 200)))
            for _ in range(count)
        ]

    unlabelled = make_texts(round(2000 * prior)) + make_texts(
        round(2000 * (1 - prior)), corruptions
    )
    model = fit_quality_model(
        compute_text_profiles(pa.array(make_texts(600))),
        compute_text_profiles(pa.array(unlabelled)),
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    pos_scores, neg_scores = (
        model.scores(pa.array(make_texts(300) + make_texts(300, corruptions)))
        .to_numpy()
        .reshape(2, -1)
    )
    assert np.mean(pos_scores >= 0.7) > 0.97
    assert prior == 1 or np.mean(neg_scores < 0.7) > 0.97
