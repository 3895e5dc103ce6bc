"""Vectorized word tokenization of text batches into byte offsets and hashes."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from rooktally.llm.arrays import flatten_bytes, owners

# Word patterns: anything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")

# A half-open range of word indices: [start, end).
Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

_HASH_BASE = 0x9E3779B97F4A7C15
_NUM_CACHED_POWERS = 1 << 19


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        content: the concatenated UTF-8 bytes of the texts, ASCII-lowercased if ``fold_case`` is set.
        starts, ends: byte offsets of each word in ``content``.
        text_bounds, bounds: byte offset and word offset of each text, followed by the totals.
    """

    def __init__(
        self, texts: pa.Array, word: re.Pattern = NON_SPACE, fold_case: bool = False
    ) -> None:
        content, self.text_bounds = flatten_bytes(texts)
        self.content = content.tobytes().lower() if fold_case else content.tobytes()
        is_word_byte = np.frombuffer(
            self.content.translate(_build_word_byte_table(word)), bool
        )
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Fast but weak, so compare the words to rule out collisions."""
        return self.byte_hashes(self.starts, self.ends)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each ``[start, end)`` byte range of ``content``."""
        return self._byte_ranges.hashes(starts, ends)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``length``-word n-gram within a single text."""
        start_indices = np.flatnonzero(self.fits(length))
        return start_indices, self._word_ranges.hashes(
            start_indices, start_indices + length
        )

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that can start a ``length``-word n-gram within their text."""
        return np.arange(len(self.starts)) + length <= self.bounds[1:][self.owners]

    @cached_property
    def _byte_ranges(self) -> _RangeHasher:
        return _RangeHasher(np.frombuffer(self.content, np.uint8))

    @cached_property
    def _word_ranges(self) -> _RangeHasher:
        return _RangeHasher(self.hashes)


class _RangeHasher:
    """Computes polynomial hashes of arbitrary ranges from prefix sums (Karp and Rabin, 1987)."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _compute_powers(
            max(len(values) + 1, _NUM_CACHED_POWERS)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


@lru_cache(maxsize=1)
def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@lru_cache
def _build_word_byte_table(word: re.Pattern) -> bytes:
    return bytes(bool(word.fullmatch(bytes([value]))) for value in range(256))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that each output bit depends on both high and low input bits."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> 29)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def remove_spans(words: TokenizedTexts, text_idx: int, spans: Iterable[Span]) -> bytes:
    """Return the text at ``text_idx`` with the words in ``spans`` removed.

    ``spans`` must be sorted and disjoint, as returned by :func:`merge_spans`. The separator between
    each span and the next word is also removed. Everything else is preserved.
    """
    starts = words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]]
    position, text_end = words.text_bounds[text_idx : text_idx + 2]
    segments = []
    for start, end in spans:
        segments.append(words.content[position : starts[start]])
        position = starts[end] if end < len(starts) else text_end
    return b"".join([*segments, words.content[position:text_end]])
