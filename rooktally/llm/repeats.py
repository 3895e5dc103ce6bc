"""Deduplicate passages across documents using seed-and-extend matching.

Documents are joined on winnowed seeds. The words around each seed are fetched from the earlier
document, and the match is extended word by word in both directions until the first mismatch.

To keep the cost linear, a seed is extended only against its earliest occurrence. Two later documents
may still match around a seed where the earliest one differs. To avoid missing these duplicates,
windows around shared seeds that no extension covers are matched to each other by a 128-bit digest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.llm.seeds import WinnowingParams, find_seed_chains
from rooktally.llm.tasks import map_batches, make_text_udf, unpack_row_struct
from rooktally.llm.words import (
    SPANS_TYPE,
    Span,
    TokenizedTexts,
    merge_spans,
    remove_spans,
)
from rooktally.operators.skew import HotKeySampler, explode_salts, look_up
from rooktally.sources.scratch import materialize, releasing_shuffles

# Approximate number of excerpt requests served from one copy of a source text.
REQUESTS_PER_PIECE = 256
# Maximum excerpts per request. A document that needs more from one source makes several requests.
EXCERPTS_PER_REQUEST = 64

# The response to a request holds a start position and a line of words for each excerpt.
_EXCERPTS = pa.schema(
    {"doc_id": pa.int64(), "source_id": pa.int64()}
    | {"starts": pa.list_(pa.int32()), "lines": pa.binary()}
)
# Duplicate spans have a source_id; unmatched windows have a digest instead.
_FINDING = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    | {"source_id": pa.int64(), "digest": pa.binary()}
)
_REMOVAL = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPANS_TYPE,
    }
)
_OUTPUT_BYTES = 1 << 20


def remove_duplicate_spans(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a
    run of at least ``min_words`` words that also occurs in the input text of a document with a
    smaller id. Spans ``(start, end)`` are maximal, half-open, zero-based word ranges in the input.

    Among identical texts, the first is kept and the others have all their words removed, unless
    they are shorter than ``min_words``. Repetition within a single document is kept. Null and empty
    texts are unchanged, and long texts are searched in full. Rows with the same id are treated as
    one document and have the same spans removed. Rows with a null id are excluded from matching.
    """
    spans = F.collect_list(F.array("start", "end")).alias("spans")
    spans_by_doc = (
        find_duplicate_spans(documents, min_words).groupBy("doc_id").agg(spans)
    )
    rows = documents.select(F.struct("*").alias("row"), "doc_id")
    joined = rows.join(spans_by_doc, "doc_id", "left")
    remove_udf = make_text_udf(documents.sparkSession, _remove_spans, _REMOVAL)
    return unpack_row_struct(
        joined.select("row", remove_udf("row.text", "spans").alias("added"))
    )


def find_duplicate_spans(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Return ``(doc_id, start, end, source_id)`` for word spans that occur in an earlier document.

    A document's spans may overlap, and together they cover all of its duplicated text. The input is
    scanned several times, so materialize it if it is expensive to compute.
    """
    if min_words < 1:
        raise ValueError(f"a repeat has at least one word, not {min_words}")
    winnowing = WinnowingParams(min_words)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = texts.where(F.col("doc_id").isNotNull())
    with releasing_shuffles(documents.sparkSession):
        chains = materialize(
            _group_chains_by_source(find_seed_chains(texts, winnowing), winnowing)
        )
        excerpts = _fetch_source_excerpts(chains, texts)
        findings = materialize(_extend_seed_chains(chains, excerpts, texts, winnowing))

    unmatched_windows = findings.where(F.col("digest").isNotNull()).drop("source_id")
    doc_id_ranges = unmatched_windows.groupBy("digest").agg(
        F.min("doc_id"), F.max("doc_id")
    )
    shared_digests = doc_id_ranges.toDF("digest", "source_id", "last_id").where(
        "source_id < last_id"
    )
    digest_matches = look_up(unmatched_windows, "digest", shared_digests).where(
        "source_id < doc_id"
    )
    seed_matches = findings.where(F.col("source_id").isNotNull()).drop("digest")
    return seed_matches.union(digest_matches.select(*seed_matches.columns))


def _group_chains_by_source(chains: DataFrame, winnowing: WinnowingParams) -> DataFrame:
    """Aggregate chains into one ``(doc_id, source_id, positions, extents)`` row per document pair.

    A chain's extent ``(shift, start, end)`` covers every window that could contain one of its seeds.
    """
    start = F.greatest(
        F.array_min("positions") - winnowing.reach, -F.col("shift"), F.lit(0)
    )
    end = F.array_max("positions") + winnowing.window
    return chains.groupBy("doc_id", "source_id").agg(
        F.flatten(F.collect_list("positions")).alias("positions"),
        F.collect_list(F.array("shift", start, end)).alias("extents"),
    )


def _fetch_source_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the source document's words within the extent of each chain.

    A phrase that recurs within a document produces one chain per occurrence. These are batched into
    shared requests, so the row count scales with document pairs rather than phrase occurrences.
    """
    chunk_starts = F.sequence(F.lit(1), F.size("extents"), F.lit(EXCERPTS_PER_REQUEST))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("extents", start, EXCERPTS_PER_REQUEST)
    )
    chunked = chains.where(F.col("source_id").isNotNull()).withColumn(
        "extents", F.explode(chunks)
    )
    requests = chunked.select(
        "source_id", F.struct("doc_id", "extents").alias("request")
    )

    def extract_excerpts(
        source_id: int, source_requests: list[dict], text: bytes
    ) -> Iterator[tuple]:
        words = text.split()
        for request in source_requests:
            extents = request["extents"]
            lines = (
                b" ".join(words[start + shift : end + shift])
                for shift, start, end in extents
            )
            starts = [start for _, start, _ in extents]
            yield request["doc_id"], source_id, starts, b"\n".join(lines)

    return map_batches(
        deal_requests(requests, texts),
        partial(_flat_map_rows, extract_excerpts),
        _EXCERPTS,
    )


def deal_requests(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Group ``(source_id, request)`` rows into ``(source_id, requests, text)`` rows of bounded size.

    Hot sources are salted into several request lists. The salt is part of the join key, so the
    lists are spread across tasks, each with a copy of the text. All other sources are joined on id
    alone, using a shuffle of the texts that Spark reuses for seed extension.
    """
    requests = requests.withColumnRenamed("source_id", "doc_id")
    salt_count = F.ceil(F.count("*") / REQUESTS_PER_PIECE).alias("pieces")
    hot_sources = materialize(
        requests.groupBy("doc_id").agg(salt_count).where("pieces > 1")
    )
    sampler = HotKeySampler(requests)

    def group_and_join(
        request_rows: DataFrame, sources: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        grouped = request_rows.groupBy(join_keys).agg(
            F.collect_list("request").alias("requests")
        )
        return grouped.join(sources, join_keys).selectExpr(
            "doc_id AS source_id", "requests", "text"
        )

    cold, hot = (
        look_up(requests, "doc_id", hot_sources, how, sampler)
        for how in ("anti", "inner")
    )
    hot = hot.withColumn("piece", F.pmod(F.xxhash64("request"), "pieces"))
    salted_texts = texts.join(hot_sources, "doc_id").withColumn(
        "piece", explode_salts(F.col("pieces"))
    )
    return group_and_join(cold, texts, ["doc_id"]).union(
        group_and_join(hot, salted_texts, ["doc_id", "piece"])
    )


def _extend_seed_chains(
    chains: DataFrame, excerpts: DataFrame, texts: DataFrame, winnowing: WinnowingParams
) -> DataFrame:
    """Extend the seeds and return ``_FINDING`` rows for every document that has a shared seed."""
    excerpt_structs = excerpts.select(
        "doc_id", F.struct("source_id", "starts", "lines").alias("excerpt")
    )
    seeds_and_excerpts = (
        chains.select("doc_id", "positions")
        .unionByName(excerpt_structs, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("positions"))),
            F.collect_list("excerpt"),
        )
    )
    extend_batch = partial(_flat_map_rows, partial(_iter_document_matches, winnowing))
    return map_batches(seeds_and_excerpts.join(texts, "doc_id"), extend_batch, _FINDING)


def _iter_document_matches(
    winnowing: WinnowingParams,
    doc_id: int,
    seeds: list[int],
    excerpts: list[dict],
    text: bytes,
) -> Iterator[tuple]:
    words, window = text.split(), winnowing.window
    window_start_ranges = merge_spans(
        (max(seed - winnowing.reach, 0), seed + 1) for seed in seeds
    )
    is_unmatched = np.zeros(max(len(words) - window + 1, 0), bool)
    for start, end in window_start_ranges:
        is_unmatched[start:end] = True
    for excerpt in excerpts:
        for offset, line in zip(
            excerpt["starts"], excerpt["lines"].split(b"\n"), strict=True
        ):
            for start, end in extend_seeds(words, line.split(), offset, seeds):
                if end - start >= window:
                    is_unmatched[start : end - window + 1] = False
                    yield doc_id, start, end, excerpt["source_id"], None
    for start in np.flatnonzero(is_unmatched).tolist():
        digest = xxhash.xxh3_128_digest(b" ".join(words[start : start + window]))
        yield doc_id, start, start + window, None, digest


def extend_seeds(
    words: Sequence[bytes],
    source_words: Sequence[bytes],
    offset: int,
    seeds: Sequence[int],
) -> Iterator[Span]:
    """Yield maximal matches around the sorted ``seeds``, aligning ``source_words`` at ``offset``."""
    limit = min(len(words), offset + len(source_words))
    end = offset
    while (index := bisect_left(seeds, end)) < len(seeds) and seeds[index] < limit:
        start = end = seeds[index]
        while start > offset and words[start - 1] == source_words[start - 1 - offset]:
            start -= 1
        while end < limit and words[end] == source_words[end - offset]:
            end += 1
        yield start, end
        end += 1


def _flat_map_rows(produce, batch: pa.RecordBatch) -> Iterator[list]:
    """Flat-map ``produce`` over the rows, yielding batches of bounded size.

    The size estimate assumes that only the last value of an output row can be large.
    """
    buffer, buffered_bytes = [], 0
    for values in zip(*batch.columns):
        for row in produce(*(value.as_py() for value in values)):
            buffer.append(row)
            buffered_bytes += 32 + len(row[-1] or b"")
            if buffered_bytes >= _OUTPUT_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _rows_to_columns(rows: Iterable[tuple]) -> list[list]:
    return [list(column) for column in zip(*rows)]


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words, rows = TokenizedTexts(texts), []
    for i, (n_words, raw_spans) in enumerate(
        zip(words.counts.tolist(), repeats.to_pylist())
    ):
        spans = merge_spans(
            (start, min(end, n_words))
            for start, end in raw_spans or ()
            if start < n_words
        )
        cleaned_text = remove_spans(words, i, spans) if texts[i].is_valid else None
        rows.append(
            (cleaned_text, n_words, sum(end - start for start, end in spans), spans)
        )
    return pa.array(rows, _REMOVAL)
