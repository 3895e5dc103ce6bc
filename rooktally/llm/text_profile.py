"""Surface-level text features that apply to any language with space-separated words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from rooktally.llm.arrays import lengths_to_offsets, owners
from rooktally.llm.words import TokenizedTexts

# Character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_dashes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
# Word classes, each measured as a fraction of the text's words.
WORD_CLASSES = ("short", "long", "without_letters", "stuttered", "in_repeated_phrase")
PROFILE_FEATURES = (*CHARACTER_CLASSES, *WORD_CLASSES)

SHORT_BYTES, LONG_BYTES, PHRASE_WORDS = 3, 16, 3

_BYTE_TO_CLASS = np.full(256, len(CHARACTER_CLASSES))
for _kind, _characters in enumerate(CHARACTER_CLASSES.values()):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind
_IS_LETTER = np.array([value >= 0x80 or chr(value).isalpha() for value in range(256)])


def compute_text_profiles(texts: pa.Array) -> np.ndarray:
    """Return one row of ``PROFILE_FEATURES`` in [0, 1] per text, or all NaN if it has no words."""
    words = TokenizedTexts(texts)
    word_counts = np.where(words.counts > 0, words.counts, np.nan)[:, None]
    byte_counts = np.where(words.counts > 0, np.diff(words.text_bounds), np.nan)[
        :, None
    ]
    return np.hstack(
        [
            _count_character_classes(words) / byte_counts,
            _count_word_classes(words) / word_counts,
        ]
    )


def _count_character_classes(words: TokenizedTexts) -> np.ndarray:
    n_texts = len(words.counts)
    n_classes = len(CHARACTER_CLASSES) + 1
    content = np.frombuffer(words.content, np.uint8)
    bin_ids = owners(words.text_bounds) * n_classes + _BYTE_TO_CLASS[content]
    return np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]


def _count_word_classes(words: TokenizedTexts) -> np.ndarray:
    content = np.frombuffer(words.content, np.uint8)
    lengths = words.ends - words.starts
    letter_prefix_sums = lengths_to_offsets(_IS_LETTER[content])
    has_letter = letter_prefix_sums[words.ends] > letter_prefix_sums[words.starts]
    adjacent_duplicates = np.flatnonzero(
        words.fits(2)[:-1] & (words.hashes[:-1] == words.hashes[1:])
    )

    # Pack the text index into the high bits so that one sort groups identical n-grams per text.
    ngram_starts, hashes = words.ngrams(PHRASE_WORDS)
    text_bits = len(words.counts).bit_length()
    ngram_keys = np.sort(
        np.uint64(words.owners[ngram_starts]) << (64 - text_bits) | hashes >> text_bits
    )
    duplicate_ngram_texts = np.int64(
        ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> (64 - text_bits)
    )

    selectors = (
        lengths <= SHORT_BYTES,
        lengths >= LONG_BYTES,
        ~has_letter,
        adjacent_duplicates,
    )
    text_indices = [
        *(words.owners[selector] for selector in selectors),
        duplicate_ngram_texts,
    ]
    return np.column_stack(
        [np.bincount(indices, minlength=len(words.counts)) for indices in text_indices]
    )
