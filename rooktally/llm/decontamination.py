"""Detect and remove benchmark contamination in training documents (Brown et al., 2020).

Text is tokenized into words of digits, letters and non-ASCII characters, with A to Z lowercased.
Each benchmark item is indexed by its n-grams of ``window`` words, or as a single n-gram if it is
shorter. The n-gram hashes are broadcast, so the documents are scanned without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.llm.tasks import make_text_udf, iter_text_slices, unpack_row_struct
from rooktally.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    merge_spans,
    remove_spans,
)
from rooktally.operators.ordering import RunningAggregate, with_running_totals
from rooktally.sources.scratch import materialize

_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


class NgramIndex:
    """Sorted hash index of benchmark n-grams, with the source text for verifying matches."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, window: int
    ) -> None:
        self._item_ids = item_ids
        self._texts = [
            _normalize_text(text.encode().lower()) for text in texts.to_pylist()
        ]
        normalized = pa.array(self._texts, pa.binary())
        ngram_groups = [
            group
            for chunk in iter_text_slices(normalized)
            for group in _hash_ngrams(
                TokenizedTexts(normalized[chunk]), window, chunk.start
            )
        ]
        self._lengths = sorted({length for length, _, _ in ngram_groups})
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *(hashes for _, hashes, _ in ngram_groups)]
        )
        locations = np.concatenate(
            [
                np.empty((0, 3), np.int32),
                *(locations for _, _, locations in ngram_groups),
            ]
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = locations[order]
        # A sparse bitmap of hash prefixes filters out most n-grams before the binary search.
        prefix_bits = max(20, len(hashes).bit_length() + 3)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def scan(self, texts: pa.Array, prior_results: pa.Array | None = None) -> pa.Array:
        """Return a ``_CONTAMINATION_TYPE`` struct per text, merged with its list of ``prior_results``."""
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        spans_by_text = defaultdict(list)
        item_ids_by_text = defaultdict(set)
        for first_word, length, locations in self._hash_hits(words):
            ngram = _normalize_text(
                words.content[
                    words.starts[first_word] : words.ends[first_word + length - 1]
                ]
            )
            verified_items = [
                item
                for item, start, end in locations
                if self._texts[item][start:end] == ngram
            ]
            if verified_items:
                text_idx = words.owners[first_word]
                start = first_word - words.bounds[text_idx]
                spans_by_text[text_idx].append((start, start + length))
                item_ids_by_text[text_idx].update(
                    self._item_ids[item] for item in verified_items
                )
        for text_idx, results in enumerate(
            () if prior_results is None else prior_results.to_pylist()
        ):
            for result in results or ():
                spans_by_text[text_idx] += [
                    (span["start"], span["end"]) for span in result["hit_spans"]
                ]
                item_ids_by_text[text_idx].update(result["item_ids"])

        rows = []
        for text_idx, word_count in enumerate(words.counts.tolist()):
            hit_spans, item_ids = merge_spans(spans_by_text[text_idx]), sorted(
                item_ids_by_text[text_idx] - {None}
            )
            rows.append(
                (
                    word_count,
                    sum(end - start for start, end in hit_spans),
                    hit_spans,
                    item_ids,
                )
            )
        return pa.array(rows, _CONTAMINATION_TYPE)

    def _hash_hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list]]:
        for length in self._lengths:
            first_words, hashes = words.ngrams(length)
            is_candidate = self._occupied[hashes >> self._shift]
            lows = np.searchsorted(self._hashes, hashes[is_candidate], "left")
            highs = np.searchsorted(self._hashes, hashes[is_candidate], "right")
            for first_word, low, high in np.c_[first_words[is_candidate], lows, highs][
                lows < highs
            ].tolist():
                yield first_word, length, self._places[low:high].tolist()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

    A word is a hit if it is part of a matching benchmark n-gram. A document is contaminated if it
    has any hits and they make up at least ``percent`` percent of its words. Spans are zero-based,
    end-exclusive ``(start, end)`` word offsets. Matching item ids are distinct, sorted strings.

    Null and empty texts have no words, in both inputs. Long texts are never truncated, and a word
    counts once even if duplicate items or n-grams match it. An item with a null id still matches
    but is omitted from ``item_ids``. An empty benchmark matches nothing. Each row is evaluated on
    its own text, regardless of its id.

    Args:
        benchmark: ``(item_id, text)`` rows.
        block_bytes: maximum size of benchmark text per broadcast, give or take one item. The
            documents are scanned once per block.
    """
    spark = documents.sparkSession

    def scan_block(block_df: DataFrame, *columns: str) -> Column:
        items = block_df.toArrow()
        index = NgramIndex(items["item_id"].to_pylist(), items["text"], window)
        broadcast_index = spark.sparkContext.broadcast(index)
        scan_udf = make_text_udf(
            spark,
            lambda *arrays: broadcast_index.value.scan(*arrays),
            _CONTAMINATION_TYPE,
        )
        return scan_udf(*columns).alias("added")

    *prior_blocks, last_block = _blocks(benchmark, block_bytes)
    keyed_df = documents.select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key")
    )
    input_cols = ["row.text"]
    if prior_blocks:
        result_dfs = [
            materialize(keyed_df.select("key", scan_block(block_df, *input_cols)))
            for block_df in prior_blocks
        ]
        hits_by_key = (
            reduce(DataFrame.union, result_dfs)
            .where("added.n_hit > 0")
            .distinct()
            .groupBy("key")
        )
        keyed_df = keyed_df.join(
            hits_by_key.agg(F.collect_list("added").alias("earlier")), "key", "left"
        )
        input_cols.append("earlier")
    scanned_df = keyed_df.select("row", scan_block(last_block, *input_cols))
    hit_count = F.col("n_hit")
    is_contaminated = (hit_count > 0) & (100 * hit_count >= percent * F.col("n_words"))
    return unpack_row_struct(scanned_df).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped_df = documents.select(F.struct("*").alias("document"), "doc_id", "text")
    annotated_df = find_contamination(wrapped_df, benchmark, **kwargs)
    return annotated_df.where(~F.col("contaminated")).select("document.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return all documents with the spans matched by :func:`find_contamination` removed from ``text``."""
    wrapped_df = documents.select(F.struct("*").alias("document"), "doc_id", "text")
    annotated_df = find_contamination(wrapped_df, benchmark, **kwargs)
    remove_spans_udf = make_text_udf(
        documents.sparkSession, _remove_hit_spans, pa.string()
    )
    cleaned_document = F.col("document").withField(
        "text", remove_spans_udf("text", "hit_spans")
    )
    return annotated_df.select(cleaned_document.alias("document")).select("document.*")


def _remove_hit_spans(texts: pa.Array, hit_spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    cleaned_texts = [
        remove_spans(words, text_idx, [(span["start"], span["end"]) for span in spans])
        for text_idx, spans in enumerate(hit_spans.to_pylist())
    ]
    return pa.array(
        cleaned_texts, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into as few blocks as their size allows, always returning at least one.

    Items are deduplicated first if they do not fit in a single block.
    """
    item_size = F.octet_length(F.concat_ws(" ", "item_id", "text")).alias("size")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), "text", item_size
    ).dropna(subset="text")
    if (items_df.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [items_df]
    aggregates = {"end": RunningAggregate("sum", "size")}
    cumulative_df, grand_totals = with_running_totals(
        items_df.distinct(), ["item_id", "text"], aggregates
    )
    offsets_df = materialize(
        cumulative_df.withColumn("start", F.col("end") - F.col("size"))
    )
    return [
        offsets_df.where(F.col("start").between(start, start + block_bytes - 1))
        for start in range(0, grand_totals["end"], block_bytes)
    ]


def _normalize_text(lowercase_text: bytes) -> bytes:
    return b" ".join(ALPHANUMERIC.findall(lowercase_text))


def _hash_ngrams(
    words: TokenizedTexts, window: int, item_offset: int
) -> Iterator[tuple]:
    """Yield ``(length, hashes, locations)`` per n-gram length.

    Each location is a row of item index, start byte and end byte.
    """
    ngram_lengths = np.minimum(words.counts, window)
    for length in set(ngram_lengths.tolist()) - {0}:
        first_words, hashes = words.ngrams(length)
        matches_length = ngram_lengths[words.owners[first_words]] == length
        first_words = first_words[matches_length]
        item_indices = words.owners[first_words]
        byte_spans = np.c_[
            words.starts[first_words], words.ends[first_words + length - 1]
        ]
        locations = np.c_[
            item_indices + item_offset,
            byte_spans - words.text_bounds[item_indices, None],
        ]
        yield length, hashes[matches_length], locations.astype(np.int32)
