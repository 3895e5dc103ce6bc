"""Parse PGN move text, such as ``1. e4 h6 2. Nf3! $2 {a note} b5 {White gives up} 0-1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment extends to the next closing brace, or to the end of the text if it is truncated.
_COMMENT_PATTERN = r"\{[^}]*+\}?"

# A token that starts with a letter, excluding trailing check and move-quality marks.
_PLY_PATTERN = r"[A-Za-z](?<![^ \t\n\r].)[^ \t\n\r]*(?<![+#!?])"

# A comment followed only by the result and whitespace.
_CLOSING_COMMENT_PATTERN = r"\{([^{}]*+)\}[0-9/* \t\r\n-]*+\z"


def plies(moves: Column) -> Column:
    """Extract the half-moves as an array, stripping trailing ``+#!?`` marks.

    Comments, move numbers, annotation glyphs and the result are excluded. Legality is not checked.
    """
    return F.regexp_extract_all(
        F.regexp_replace(moves, _COMMENT_PATTERN, " "), F.lit(_PLY_PATTERN), 0
    )


def closing_comment(moves: Column) -> Column:
    """Extract the final comment, which describes how the game ended, or null if there is none."""
    return F.get(F.regexp_extract_all(moves, F.lit(_CLOSING_COMMENT_PATTERN), 1), 0)
