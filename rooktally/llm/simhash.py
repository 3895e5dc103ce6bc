"""Detect and group near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.graphs.groups import connected_components
from rooktally.graphs.links import with_endpoint_values
from rooktally.llm.anchors import find_near_duplicate_edges
from rooktally.llm.arrays import lengths_to_offsets, owners
from rooktally.llm.tasks import make_text_udf
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import materialize

SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, with the 64-bit SimHash stored as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hashes of more than half of the shingles, counting duplicates. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint zero.
    """
    compute = partial(_simhash_batch, shingle_words)
    simhash_udf = make_text_udf(documents.sparkSession, compute, pa.int64())
    return documents.select("doc_id", simhash_udf("text").alias("fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Identical
    texts therefore share a component, as do all null and empty texts. Long texts are hashed in full
    and other columns are ignored. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    fingerprints = materialize(
        compute_fingerprints(documents.dropna(subset="doc_id"), shingle_words)
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, **options
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows, searching each fingerprint only once."""
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(
        find_near_duplicate_edges(representatives, max_distance, **options)
    )
    doc_edges = with_endpoint_values(
        edges, representatives.toDF("vertex", "id"), "id", "id"
    )
    components = connected_components(
        doc_edges.select("of_source", "of_target").toDF("source", "target")
    )
    component_ids = representatives.join(
        components, F.col("first_id") == F.col("vertex"), "left"
    ).select("fingerprint", F.coalesce("group", "first_id").alias("component_id"))
    return look_up(fingerprints, "fingerprint", component_ids)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Retained rows are unchanged. Duplicate rows are reduced to one, and rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    representative_ids = groups.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    # The join leaves the rows partitioned by id, so dropDuplicates needs no extra shuffle.
    deduplicated = documents.join(
        materialize(representative_ids), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return deduplicated.to(documents.schema)


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    hashes = [
        np.fromiter(_hash_shingles(text, shingle_words), np.uint64)
        for text in raw_texts
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Building a histogram per hash byte is eight times less work than counting individual bits.
    bin_offsets = owners(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1
    )
    return pa.array(majority_bits.view(np.int64).ravel())


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[int]:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
