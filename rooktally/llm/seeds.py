"""Match positions across documents by winnowing fingerprints (Schleimer et al., 2003).

A *window* is a run of words of the minimum duplicate length, and its *seed* is the n-gram in it with
the smallest hash. Identical windows have the same seed, and adjacent windows usually do, so a small
fraction of all n-grams is enough to find every duplicate span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooktally.llm.arrays import find_run_offsets
from rooktally.llm.tasks import map_batches, iter_text_slices
from rooktally.llm.words import TokenizedTexts, mix_hashes

# Seeds that occur more than this many times in one batch of documents are salted.
FREQUENT_SEED_THRESHOLD = 4

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "doc_id": pa.int64(),
        "position": pa.int32(),
        "leads": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WinnowingParams:
    """Winnowing parameters derived from the ``window`` size. All sizes are in words."""

    window: int

    @property
    def seed_words(self) -> int:
        """The seed length. Longer seeds give fewer false positives, but more of them are needed."""
        return max(self.window // 2, 1)

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past its seed on either side."""
        return self.window - self.seed_words

    def seeds(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each seed. Ties go to the window's leftmost n-gram."""
        ngram_starts, hashes = words.ngrams(self.seed_words)
        window_starts = np.flatnonzero(words.fits(self.window)[ngram_starts])
        is_seed = np.zeros(len(ngram_starts), bool)
        if len(window_starts):
            min_offsets = sliding_window_view(hashes, self.reach + 1).argmin(axis=1)
            is_seed[window_starts + min_offsets[window_starts]] = True
        return ngram_starts[is_seed], hashes[is_seed]


def find_seed_chains(texts: DataFrame, winnowing: WinnowingParams) -> DataFrame:
    """Return ``(doc_id, source_id, shift, positions)`` for the seeds shared between documents.

    Each occurrence of a seed is paired only with the earliest one. The seeds at ``positions`` are
    offset by ``shift`` words in the source. ``source_id`` and ``shift`` are null for seeds that
    recur but have no match in an earlier document.

    To limit skew, the occurrences of a seed that is frequent within a batch are salted into their
    own group. Only the earliest of them, the *leader*, is also emitted under the unsalted key, so no
    unsalted group receives more than a few rows per batch. The globally earliest occurrence is
    dropped unless its group contains a leader, whose followers may still need to match against it.
    """
    # Sort so that the batches are deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    occurrences = map_batches(
        sorted_texts, partial(_find_seed_occurrences, winnowing), _OCCURRENCE_SCHEMA
    )
    seed_window = Window.partitionBy("seed").orderBy("doc_id", "position")
    seed_window = seed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    paired = occurrences.select(
        *("doc_id", "position"),
        F.first("doc_id").over(seed_window).alias("source_id"),
        (F.first("position").over(seed_window) - F.col("position")).alias("shift"),
        F.max("leads").over(seed_window).alias("has_followers"),
    ).where("source_id < doc_id OR shift != 0 OR has_followers")
    has_earlier_source = F.col("source_id") < F.col("doc_id")
    source_cols = [
        F.when(has_earlier_source, F.col(name)).alias(name)
        for name in ("source_id", "shift")
    ]
    chains = paired.select("doc_id", "position", *source_cols).repartition("doc_id")
    positions = F.collect_list("position").alias("positions")
    return chains.groupBy("doc_id", "source_id", "shift").agg(positions)


def _find_seed_occurrences(
    winnowing: WinnowingParams, batch: pa.RecordBatch
) -> Iterator[list]:
    chunk_results = []
    for chunk in iter_text_slices(batch["text"]):
        words = TokenizedTexts(batch["text"][chunk])
        seed_starts, hashes = winnowing.seeds(words)
        text_indices = words.owners[seed_starts]
        positions = np.int32(seed_starts - words.bounds[text_indices])
        chunk_results.append(
            (hashes, batch["doc_id"][chunk].to_numpy()[text_indices], positions)
        )
    seeds, doc_ids, positions = map(np.concatenate, zip(*chunk_results))

    order = np.argsort(seeds, kind="stable")
    run_offsets = find_run_offsets(seeds[order])
    seed_counts = np.diff(run_offsets)
    is_frequent = seed_counts > FREQUENT_SEED_THRESHOLD
    leaders = order[run_offsets[:-1][is_frequent]]
    keys = seeds.view(np.int64)
    yield [
        keys[leaders],
        doc_ids[leaders],
        positions[leaders],
        np.ones(len(leaders), bool),
    ]

    salts = mix_hashes(doc_ids[leaders].view(np.uint64)) | 1
    seeds[order[np.repeat(is_frequent, seed_counts)]] ^= np.repeat(
        salts, seed_counts[is_frequent]
    )
    yield [keys, doc_ids, positions, np.zeros(len(keys), bool)]
