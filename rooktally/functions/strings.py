"""String tokenization, trimming, truncation and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loaded strings are truncated to this many characters.
STRING_WIDTH = 128

# Words are delimited by space, tab, LF, CR or form feed, but not by any other whitespace.
_WORD_PATTERN = r"[^ \t\n\r\f]+"

# The space and all control characters below it (U+0000 to U+0020).
_TRIM_CHARS = "".join(map(chr, range(0x21)))

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_PADDED_INTEGER_PATTERN = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"


def words(text: Column) -> Column:
    """Tokenize ``text`` into an array of words, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def trim_blanks(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends of ``text``."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def clip(text: Column, width: int = STRING_WIDTH) -> Column:
    """Truncate ``text`` to its first ``width`` code points."""
    return F.substring(text, 1, width)


def strict_integer(
    text: Column, data_type: str = "int", padded: bool = False
) -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``; null if invalid or out of range.

    With ``padded``, leading and trailing characters up to U+0020 are allowed.
    """
    return F.when(
        text.rlike(_PADDED_INTEGER_PATTERN if padded else _INTEGER_PATTERN),
        text.try_cast(data_type),
    )
