"""Pack documents into training sequences of several lengths (Yao et al., 2025).

Short documents do not need a long context window, where attention is more expensive. Window sizes
therefore form several *tiers*, and each training step holds similar-cost sequences from one tier.

Documents are hash-partitioned into bounded-size *pools*, each packed by a single task. This mixes
the corpus, requires one shuffle, and yields the same sequences regardless of input partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooktally.llm.tokens import TokenEncoder, encode_documents, widen_token_ids

_CHUNK_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "step_id": pa.int64(),
        "device": pa.int32(),
        "window": pa.int32(),
        "pieces": pa.list_(_CHUNK_TYPE),
        "ids": pa.binary(),
    }
)


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in a document. Chunks sort by length."""

    length: int
    doc_id: int
    start: int

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = DocumentChunk(
            self.length - length, self.doc_id, self.start + length
        )
        return self._replace(length=length), remainder


class TrainingStep(NamedTuple):
    """The sequences of one training step, in descending order of cost."""

    window: int
    sequences: Sequence[list[DocumentChunk]]


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    windows: Sequence[int] = (512, 1024, 2048),
    devices: int = 8,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``(sequence_id, step_id, device, window, pieces, ids)`` for each packed sequence.

    Every token belongs to exactly one chunk ``(doc_id, start, length, doc_tokens, offset)`` in
    ``pieces``, and ``ids`` stores the token ids as little-endian 32-bit integers. In each step, each
    of the ``devices`` receives as many tokens as the longest window holds. All sequences and steps
    are full except the last of each pool. Sequence and step ids are unique but not consecutive.

    A null or empty text encodes to just the end token, a very long text spans multiple sequences,
    and duplicate texts are each packed. Length ties are broken by ``doc_id``. Rows are deduplicated
    by ``doc_id``, and rows with a null ``doc_id`` are dropped. Empty input produces no sequences,
    and other columns are ignored.

    Args:
        windows: the context window sizes. Each must evenly divide the longest.
        pool_bytes: approximate bytes of text per pool. Should be enough to fill many steps.
    """
    if (
        not windows
        or min(windows) < 1
        or any(max(windows) % window for window in windows)
    ):
        raise ValueError(
            f"each window must be positive and divide the longest: {windows}"
        )
    documents = documents.where(F.col("doc_id").isNotNull())
    total_bytes = documents.agg(F.sum(F.octet_length("text")) + F.count("*")).first()[0]
    pool_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(math.ceil((total_bytes or 1) / pool_bytes))
    )
    itemsize = encoder.id_type.itemsize

    def pack_pool(key: tuple[pa.Scalar, ...], encoded: pa.Table) -> pa.Table:
        ids_by_doc = dict(
            sorted(zip(encoded["doc_id"].to_pylist(), encoded["ids"].to_pylist()))
        )
        chunks = [
            DocumentChunk(len(token_bytes) // itemsize, doc_id, 0)
            for doc_id, token_bytes in ids_by_doc.items()
        ]
        steps = plan_steps(chunks, windows, devices)
        rows = _iter_sequence_rows(
            steps, ids_by_doc, itemsize, devices, first_id=key[0].as_py() << 32
        )
        return pa.Table.from_pylist(list(rows), _SEQUENCE_SCHEMA)

    pools = (
        encode_documents(documents, encoder).withColumn("pool", pool_id).groupBy("pool")
    )
    return pools.applyInArrow(pack_pool, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode ``sequences`` into one row per chunk, with its fields and its slice of ``ids``."""
    chunk_token_ids = F.expr("substring(ids, 4 * offset + 1, 4 * length)")
    return (
        sequences.select("*", F.inline("pieces"))
        .drop("pieces")
        .withColumn("ids", chunk_token_ids)
    )


def plan_steps(
    chunks: Sequence[DocumentChunk], windows: Sequence[int], devices: int
) -> Iterator[TrainingStep]:
    """Pack one pool into training steps, tier by tier from the longest window to the shortest.

    Each chunk is assigned to the shortest window it fits in. A tier packs its own chunks first,
    then fills its unused capacity and its last step with chunks from shorter tiers.
    """
    tokens_per_step = devices * max(windows)
    pending = list(chunks)
    for window, next_window in pairwise([*sorted(set(windows), reverse=True), 0]):
        pending_tokens, sequences_per_step = (
            sum(chunk.length for chunk in pending),
            tokens_per_step // window,
        )
        pending = sorted(
            part for chunk in pending for part in _split_chunk(chunk, window)
        )
        tier_start = bisect_left(pending, (next_window + 1,))
        sequences, pending = (
            _pack_best_fit_decreasing(pending[tier_start:], window),
            pending[:tier_start],
        )

        num_full_steps = min(
            math.ceil(len(sequences) / sequences_per_step),
            pending_tokens // tokens_per_step,
        )
        num_sequences = (
            num_full_steps * sequences_per_step
            if next_window
            else math.ceil(pending_tokens / window)
        )
        num_retained = min(len(sequences), num_sequences, pending_tokens // window)
        pending = sorted(
            [
                *pending,
                *(chunk for surplus in sequences[num_retained:] for chunk in surplus),
            ]
        )
        sequences = sequences[:num_retained] + [
            [] for _ in range(num_sequences - num_retained)
        ]
        for sequence in sequences:
            _fill_sequence(sequence, window, pending)
        sequences.sort(
            key=lambda sequence: (_count_tokens(sequence), attention_cost(sequence))
        )
        yield from (
            TrainingStep(window, step)
            for step in batched(reversed(sequences), sequences_per_step)
        )


def attention_cost(sequence: Sequence[DocumentChunk]) -> int:
    """Return the number of attending token pairs when attention is masked to each chunk."""
    return sum(chunk.length**2 for chunk in sequence)


def _count_tokens(sequence: Sequence[DocumentChunk]) -> int:
    return sum(chunk.length for chunk in sequence)


def _split_chunk(chunk: DocumentChunk, window: int) -> Iterator[DocumentChunk]:
    while chunk.length > window:
        head, chunk = chunk.cut(window)
        yield head
    yield chunk


def _pack_best_fit_decreasing(
    sorted_chunks: Sequence[DocumentChunk], window: int
) -> list[list[DocumentChunk]]:
    """Bin-pack chunks given in ascending length order. Return the fullest sequences first."""
    sequences: list[list[DocumentChunk]] = []
    capacities: list[tuple[int, int]] = []
    for chunk in reversed(sorted_chunks):
        best_fit = bisect_left(capacities, (chunk.length,))
        if best_fit == len(capacities):
            capacities.append((window, len(sequences)))
            sequences.append([])
        capacity, sequence_index = capacities.pop(best_fit)
        sequences[sequence_index].append(chunk)
        insort(capacities, (capacity - chunk.length, sequence_index))
    return [sequences[sequence_index] for _, sequence_index in capacities]


def _fill_sequence(
    sequence: list[DocumentChunk], window: int, pending: list[DocumentChunk]
) -> None:
    """Move the longest pending chunks that fit into ``sequence``. Split one only if none fits."""
    capacity = window - _count_tokens(sequence)
    while capacity and pending:
        chunk = pending.pop(max(bisect_left(pending, (capacity + 1,)) - 1, 0))
        if chunk.length > capacity:
            chunk, remainder = chunk.cut(capacity)
            insort(pending, remainder)
        sequence.append(chunk)
        capacity -= chunk.length


def _iter_sequence_rows(
    steps: Iterator[TrainingStep],
    ids_by_doc: dict[int, bytes],
    itemsize: int,
    devices: int,
    first_id: int,
) -> Iterator[dict]:
    # Assign sequences in snake order to roughly balance each step's cost across devices.
    device_order = [*range(devices), *reversed(range(devices))]
    assignments = (
        (step_id, device_order[position % len(device_order)], step.window, sequence)
        for step_id, step in enumerate(steps, first_id)
        for position, sequence in enumerate(step.sequences)
    )
    for sequence_id, (*placement, sequence) in enumerate(assignments, first_id):
        offsets = accumulate((chunk.length for chunk in sequence), initial=0)
        chunks = [
            (doc_id, start, length, len(ids_by_doc[doc_id]) // itemsize, offset)
            for (length, doc_id, start), offset in zip(sequence, offsets)
        ]
        slices = (
            ids_by_doc[doc_id][start * itemsize : (start + length) * itemsize]
            for length, doc_id, start in sequence
        )
        token_bytes = widen_token_ids(b"".join(slices), itemsize)
        yield dict(
            zip(_SEQUENCE_SCHEMA.names, (sequence_id, *placement, chunks, token_bytes))
        )
