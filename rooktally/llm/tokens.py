"""Encode text as token ids using a pretrained ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooktally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from rooktally.llm.tasks import map_batches, iter_text_slices

ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})

# Size limits for the text in one cache lookup, the cached words, and one tokenizer call.
_SHARING_BYTES = 4 << 20
_CACHE_BYTES = 24 << 20
_CALL_BYTES = 8 << 10
# Cannot occur inside a word, because text is split between a letter and an ASCII non-letter.
_SEPARATOR = "a\x00"

# UTF-8 bytes that can only start a non-whitespace character.
_STARTS_VISIBLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
_IS_LETTER = np.isin(np.arange(256), np.r_[0x41:0x5B, 0x61:0x7B])
_IS_OTHER_ASCII = (np.arange(256) < 0x80) & ~_IS_LETTER


class TokenEncoder:
    """Encodes full texts and appends ``end_id`` to each. A null text encodes to just ``end_id``.

    No other special tokens are added, and special token strings in the input are treated as
    plain text.

    Attributes:
        id_type: little-endian unsigned dtype of the ids; 16-bit if all ids fit, otherwise 32-bit.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        max_id = max(end_id, *_tokenizer(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value per text."""
        chunks = self._word_by_word(texts) if self._by_word else self._whole(texts)
        terminated_chunks = (
            to_binary_array(
                np.insert(ids, offsets[1:], self._end_id),
                offsets + np.arange(len(offsets)),
            )
            for ids, offsets in chunks
        )
        return pa.concat_arrays(list(terminated_chunks)).cast(pa.binary())

    def encode_batch(self, documents: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        """Yield the ``ENCODED`` columns for each slice of the batch."""
        for text_slice in iter_text_slices(documents["text"], _SHARING_BYTES):
            yield [
                documents["doc_id"][text_slice],
                self.encode(documents["text"][text_slice]),
            ]
            # Spark keeps idle workers alive, along with any memory they have not released.
            pa.default_memory_pool().release_unused()

    def _whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text_slice in iter_text_slices(texts):
            ids, offsets = _encode_texts(
                _tokenizer(self._definition), texts[text_slice].fill_null("")
            )
            yield ids.astype(self.id_type), offsets

    def _word_by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split texts at guaranteed token boundaries and encode each distinct word once."""
        content, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & _STARTS_VISIBLE[content[1:]]
        is_boundary[1:-1] |= _IS_LETTER[content[:-1]] & _IS_OTHER_ASCII[content[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, text_offsets)

        ids, id_starts, id_counts = _get_word_cache(
            self._definition, self.id_type
        ).look_up(words.dictionary)
        for text_slice in iter_text_slices(texts):
            offsets = word_offsets[text_slice.start : text_slice.stop + 1]
            indices = words.indices[offsets[0] : offsets[-1]].to_numpy()
            counts = id_counts[indices]
            yield ids[concat_ranges(id_starts[indices], counts)], lengths_to_offsets(
                counts
            )[offsets - offsets[0]]


class _WordCache:
    """Per-process cache of token ids for recently seen words."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = _create_tokenizer(definition)
        self._tokenizer.add_tokens([_SEPARATOR])
        self._id_type = id_type
        self._forget()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id buffer and each word's offset and count. ``words`` must be distinct."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._learn(words.filter(is_miss))
        return (
            self._ids,
            lengths_to_offsets(self._counts)[cache_indices],
            self._counts[cache_indices],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._counts = np.empty(0, self._id_type), np.empty(0, np.int32)

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache ``words``, concatenating them to amortize the high per-text overhead."""
        ids, counts = [self._ids], [self._counts]
        for word_slice in iter_text_slices(words, _CALL_BYTES):
            joined = _SEPARATOR.encode().join(
                [*words[word_slice].to_numpy(zero_copy_only=False), b""]
            )
            token_ids, _ = _encode_texts(
                self._tokenizer, pa.array([joined], pa.string())
            )
            separator_indices = np.flatnonzero(
                token_ids == self._tokenizer.token_to_id(_SEPARATOR)
            )
            ids.append(np.delete(token_ids, separator_indices).astype(self._id_type))
            counts.append(np.diff(separator_indices, prepend=-1).astype(np.int32) - 1)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)


def encode_documents(documents: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Return ``(doc_id, ids)`` rows, where ``ids`` is a packed array of ``encoder.id_type``."""
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts_df, encoder.encode_batch, ENCODED)


def widen_token_ids(ids: bytes, width: int) -> bytes:
    """Convert little-endian token ids from ``width`` bytes to four bytes each."""
    return np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()


def _create_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


_tokenizer = lru_cache(maxsize=1)(_create_tokenizer)
_get_word_cache = lru_cache(maxsize=1)(_WordCache)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    id_lists = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        list(map(len, id_lists))
    )


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is splitting on the byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
    )
