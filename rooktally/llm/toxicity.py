"""Document- and sentence-level toxicity detection, trained on document labels only.

Uses multiple-instance learning with a noisy-OR (Viola, Platt and Zhang, 2005). A logistic model
gives each sentence a toxicity probability, and a document is clean only if all its sentences are,
so one insult counts as much in a long text as in a short one. The model's features (*cues*) are
ASCII-lowercased words and word prefixes. They are learned from data; there is no built-in lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.llm.arrays import find_run_offsets
from rooktally.llm.fitting import (
    minimize_with_adam,
    sample_candidates,
    sigmoid,
    softplus,
    join_texts,
)
from rooktally.llm.tasks import (
    map_batches,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
)
from rooktally.llm.words import ALPHANUMERIC, TokenizedTexts
from rooktally.sources.scratch import materialize

STEM_BYTE_LENGTHS = (4, 5, 6, 7)
# Adaptive lasso penalty (Zou, 2006) for the strongest cue, in nats. It scales inversely with a
# cue's evidence, so rare words that appear in toxic documents by chance get zero weight.
L1_PENALTY = 0.01
# Coefficient on half the squared weight. Spreads the weight across correlated cues.
L2_PENALTY = 0.003
# Fraction of a toxic document's sentences masked in each step. One toxic sentence is enough to
# explain the label, so without dropout the cues in the other sentences would never be learned.
DROPOUT_RATE = 0.2

_SENTENCE_TYPE = pa.struct(
    {"number": pa.int32(), "text": pa.string(), "score": pa.float64()}
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {"toxicity": pa.float64(), "toxic_sentences": pa.list_(_SENTENCE_TYPE)}
)
_CUE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["cue", "toxic", "clean", "documents"], pa.int64())
)
_FEATURE_BAG_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "sentences": pa.list_(pa.int32()),
        "cues": pa.list_(pa.int32()),
    }
)
_FILTER_BITS = 18


class Sentences:
    """Splits a batch of texts into sentences at newlines and at ``.!?`` followed by whitespace.

    Attributes:
        starts, ends: byte offsets of each sentence. Sentences with no words are dropped.
        owners: index of the text that each sentence belongs to.
        bounds: index of each text's first sentence, followed by the total sentence count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        content = np.frombuffer(words.content, np.uint8)
        is_terminator = (
            (content == ord(".")) | (content == ord("!")) | (content == ord("?"))
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_terminator[:-1] & (content[1:] <= ord(" ")) | (
            content[1:] == ord("\n")
        )
        is_boundary[words.text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_counts = np.diff(np.searchsorted(words.starts, boundaries))
        has_words = word_counts > 0
        self.starts = boundaries[:-1][has_words]
        self.ends = boundaries[1:][has_words]
        self.owners = np.searchsorted(words.text_bounds, self.starts, "right") - 1
        self.bounds = np.searchsorted(self.starts, words.text_bounds)
        self._of_word = np.repeat(np.arange(len(self.starts)), word_counts[has_words])

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and word prefix."""
        words = self.words
        sentence_indices = [self._of_word]
        hashes = [~words.hashes]
        lengths = words.ends - words.starts
        for length in STEM_BYTE_LENGTHS:
            word_indices = np.flatnonzero(lengths >= length)
            starts = words.starts[word_indices]
            sentence_indices.append(self._of_word[word_indices])
            hashes.append(words.byte_hashes(starts, starts + length))
        return np.concatenate(sentence_indices), np.concatenate(hashes).view(np.int64)


@dataclass(frozen=True, eq=False)
class CueVocabulary:
    """A model's vocabulary, stored as sorted cue hashes."""

    hashes: np.ndarray

    @cached_property
    def _filter(self) -> np.ndarray:
        return (
            np.bincount(self.hashes % (1 << _FILTER_BITS), minlength=1 << _FILTER_BITS)
            > 0
        )

    def find(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each occurrence of an in-vocabulary cue."""
        sentence_indices, hashes = sentences.cues()
        candidates = np.flatnonzero(self._filter[hashes & ((1 << _FILTER_BITS) - 1)])
        cue_indices = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[cue_indices] == hashes[candidates]
        return sentence_indices[candidates[is_match]], cue_indices[is_match]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Logistic model: a sentence's toxicity logit is ``bias`` plus the ``weights`` of its cues."""

    cues: CueVocabulary
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's toxicity score and its sentences scoring at least ``threshold``."""
        sentences = Sentences(texts)
        sentence_indices, cue_indices = self.cues.find(sentences)
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[cue_indices], len(sentences.starts)
        )
        scores = -np.expm1(-np.bincount(sentences.owners, softplus(logits), len(texts)))
        probs = sigmoid(logits)
        toxic_sentences = [[] for _ in scores]
        text_bytes = {}
        for sentence_idx in np.flatnonzero(probs >= threshold):
            text_idx = sentences.owners[sentence_idx]
            if text_idx not in text_bytes:
                text_bytes[text_idx] = texts[text_idx].as_py().encode()
            offset = sentences.words.text_bounds[text_idx]
            span = slice(
                sentences.starts[sentence_idx] - offset,
                sentences.ends[sentence_idx] - offset,
            )
            local_idx = sentence_idx - sentences.bounds[text_idx]
            toxic_sentences[text_idx].append(
                (local_idx, text_bytes[text_idx][span].strip(), probs[sentence_idx])
            )
        return pa.array(
            list(zip(np.abs(scores).tolist(), toxic_sentences)), _TOXICITY_RESULT_TYPE
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and the ``toxic_sentences`` at or above ``threshold``.

    Each sentence is a ``(number, text, score)`` struct, numbered from 0. Scores use the full text
    and nothing else, so identical texts score the same. Null or empty texts have no sentences and
    score 0. Existing columns with these two names are overwritten, and empty input returns no
    rows. Does not shuffle.
    """
    score_fn = partial(model.judge, threshold=threshold)
    return with_struct_fields(
        documents,
        make_text_udf(documents.sparkSession, score_fn, _TOXICITY_RESULT_TYPE)("text"),
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 << 20,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_documents`` and ``max_bytes`` of labelled text.

    Spark counts all cues in the sample and selects the ``max_cues`` most strongly associated with
    toxic documents. Only occurrences of those cues are collected to the driver for fitting. The
    sample is deduplicated by text and label. If it has no toxic documents, the model flags nothing.

    Args:
        labels: ``(doc_id, toxic)`` rows with values 0 or 1. Null labels are ignored, and a document
            with multiple labels is toxic if any of them is 1.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    candidates_df = sample_candidates(documents, doc_labels_df.dropna(), max_documents)
    sample_df, toxic_fraction = _deduplicate_sample(
        materialize(join_texts(candidates_df, documents)), max_bytes
    )

    counts_df = (
        map_batches(sample_df, _count_cues, _CUE_COUNT_SCHEMA)
        .groupBy("cue")
        .sum(*_CUE_COUNT_SCHEMA.names[1:])
    )
    scored_df = counts_df.toDF(*_CUE_COUNT_SCHEMA.names).withColumn(
        "lean", _toxic_log_likelihood_ratio(toxic_fraction)
    )
    top_cues = (
        scored_df.where("documents > 1 AND lean > 0")
        .orderBy(F.desc("lean"), "cue")
        .take(max_cues)
    )
    top_cues.sort(key=lambda row: row.cue)
    cues = CueVocabulary(np.array([row.cue for row in top_cues], np.int64))
    evidence = np.array([row.lean for row in top_cues])

    bag_udf = make_text_udf(
        documents.sparkSession, partial(_build_feature_bags, cues), _FEATURE_BAG_TYPE
    )
    bags = (
        sample_df.select("doc_id", "toxic", bag_udf("text").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_noisy_or(
        cues, evidence, bags["bag"].combine_chunks(), bags["toxic"].to_numpy()
    )


def fit_noisy_or(
    cues: CueVocabulary,
    evidence: np.ndarray,
    bags: pa.StructArray,
    is_toxic: np.ndarray,
) -> ToxicityModel:
    """Fit sparse, non-negative weights that maximize the penalized likelihood of the labels.

    Args:
        evidence: a positive score per cue, measuring its univariate association with toxic text.
    """
    sentence_counts, sentence_lists, cue_lists = bags.flatten()
    cue_indices = cue_lists.flatten().to_numpy().astype(np.intp)
    keys = sentence_lists.value_parent_indices().to_numpy().astype(np.int64) << 32
    keys, sentence_indices = np.unique(
        keys | sentence_lists.flatten().to_numpy(), return_inverse=True
    )
    doc_indices = keys >> 32
    # Sentences with no cues all have the same probability, so only their count is needed.
    no_cue_counts = sentence_counts.to_numpy() - np.bincount(
        doc_indices, minlength=len(bags)
    )
    l1_penalties = L1_PENALTY * evidence.max(initial=0) / evidence
    rng = np.random.default_rng(0)
    dropout_rates = DROPOUT_RATE * is_toxic[doc_indices]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, weights = params[0], params[1:]
        logits = bias + np.bincount(sentence_indices, weights[cue_indices], len(keys))
        keep_mask = rng.random(len(keys)) >= dropout_rates
        hazard = np.bincount(
            doc_indices, softplus(logits) * keep_mask, len(bags)
        ) + no_cue_counts * softplus(bias)
        grad_hazard = np.where(is_toxic, -1 / np.expm1(hazard.clip(1e-6, 50)), 1.0)
        grad_logits = grad_hazard[doc_indices] * sigmoid(logits) * keep_mask
        grad_bias = grad_logits.sum() + grad_hazard @ no_cue_counts * sigmoid(bias)
        grad_weights = (
            np.bincount(cue_indices, grad_logits[sentence_indices], len(weights))
            + L2_PENALTY * weights
        )
        return np.r_[grad_bias + L1_PENALTY, grad_weights + l1_penalties]

    zeros = np.zeros(len(cues.hashes))
    params = minimize_with_adam(
        compute_gradient,
        np.r_[-6.0, zeros],
        steps=500,
        rate=0.3,
        lowest=np.r_[-20.0, zeros],
    )
    is_active = params[1:] > 0
    return ToxicityModel(
        CueVocabulary(cues.hashes[is_active]), params[1:][is_active], float(params[0])
    )


def _deduplicate_sample(
    sample_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, float]:
    """Deduplicate a bounded sample, cap it at ``max_bytes``, and compute its toxic byte fraction.

    A heavily duplicated toxic text would otherwise make each of its words look like a cue.
    """
    rank = F.xxhash64("doc_id")
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    metadata_df = sample_df.withColumns(
        {"rank": rank, "bytes": num_bytes, "text": F.xxhash64("text")}
    )
    texts = (
        metadata_df.toArrow()
        .to_pandas()
        .sort_values("rank")
        .drop_duplicates(["text", "toxic"])
    )
    texts = texts[texts["bytes"].cumsum() <= max_bytes]
    selected_df = sample_df.sparkSession.createDataFrame(
        pa.table({"rank": texts["rank"].to_numpy()})
    )
    toxic_fraction = (texts["bytes"][texts["toxic"]].sum() + 1) / (
        texts["bytes"].sum() + 2
    )
    return sample_df.join(
        F.broadcast(selected_df), rank == F.col("rank"), "semi"
    ), float(toxic_fraction)


def _toxic_log_likelihood_ratio(toxic_fraction: float) -> Column:
    """Return a cue's log-likelihood ratio against the base rate, or null unless it skews toxic."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - toxic_fraction)), F.lit(0.0)
    )
    # Exclude weakly associated cues: they are common words with very many occurrences.
    skews_toxic = toxic_count * (1 - toxic_fraction) > 3 * clean_count * toxic_fraction
    return F.when(
        skews_toxic, toxic_count * F.log(toxic_rate / toxic_fraction) + clean_term
    )


def _count_cues(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield each cue's occurrences in toxic and clean texts, and its toxic document frequency."""
    for text_slice in iter_text_slices(batch["text"], 2 << 20):
        sentences = Sentences(batch["text"][text_slice])
        sentence_indices, hashes = sentences.cues()
        text_indices = sentences.owners[sentence_indices]
        order = np.lexsort((text_indices, hashes))
        pair_offsets = find_run_offsets(hashes[order], text_indices[order])
        first_indices = order[pair_offsets[:-1]]
        # Cap the term frequency so that one repetitive text cannot dominate a cue's counts.
        term_freqs = np.minimum(np.diff(pair_offsets), 3)
        is_toxic = (
            batch["toxic"][text_slice]
            .to_numpy(zero_copy_only=False)[text_indices[first_indices]]
            .astype(np.int64)
        )
        cue_starts = find_run_offsets(hashes[first_indices])[:-1]
        counts = (
            np.add.reduceat(n, cue_starts)
            for n in (term_freqs * is_toxic, term_freqs * (1 - is_toxic), is_toxic)
        )
        yield [hashes[first_indices][cue_starts], *counts]


def _build_feature_bags(cues: CueVocabulary, texts: pa.Array) -> pa.Array:
    """Return each text's sentence count and the sentence and cue index of each cue occurrence."""
    sentences = Sentences(texts)
    sentence_indices, cue_indices = cues.find(sentences)
    order = np.argsort(sentence_indices, kind="stable")
    sentence_indices, cue_indices = sentence_indices[order], cue_indices[order]
    offsets = np.int32(np.searchsorted(sentence_indices, sentences.bounds))
    local_indices = (
        sentence_indices - sentences.bounds[sentences.owners[sentence_indices]]
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, np.int32(values))
        for values in (local_indices, cue_indices)
    )
    return pa.StructArray.from_arrays(
        [np.diff(sentences.bounds), *list_arrays], fields=list(_FEATURE_BAG_TYPE)
    )
