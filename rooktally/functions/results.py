"""Map game results to the winning side and to per-player outcomes."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE, BLACK, DRAW = "White", "Black", "Draw"

# The result prefix for each outcome, in the order of the outcome report.
RESULT_PREFIXES = {BLACK: "0", WHITE: "1-", DRAW: "1/"}

UnfinishedPolicy = Literal["skip", "draw"]


def outcome(result: Column, unfinished: UnfinishedPolicy = "skip") -> Column:
    """Classify ``result`` as ``White``, ``Black`` or ``Draw`` based on its prefix.

    Any other result, such as ``*``, maps to null, or to ``Draw`` with ``unfinished="draw"``. A null
    result always maps to null.
    """
    if unfinished not in ("skip", "draw"):
        raise ValueError(f"unfinished must be 'skip' or 'draw', not {unfinished!r}")
    prefixes = (
        RESULT_PREFIXES if unfinished == "skip" else {**RESULT_PREFIXES, DRAW: ""}
    )
    return F.coalesce(
        *[
            F.when(result.startswith(prefix), label)
            for label, prefix in prefixes.items()
        ]
    )


def outcome_for_color(color: Column, game_outcome: Column) -> Column:
    """Return ``win``, ``lose`` or ``draw`` for ``color``, or null if ``game_outcome`` is null."""
    return (
        F.when(game_outcome == color, "win")
        .when(game_outcome == DRAW, "draw")
        .when(game_outcome.isNotNull(), "lose")
    )


def outcome_count_aggs(game_outcome: Column) -> list[Column]:
    """Build the ``white_wins``, ``black_wins`` and ``draws`` aggregate expressions."""
    aliases = {WHITE: "white_wins", BLACK: "black_wins", DRAW: "draws"}
    return [
        F.count_if(game_outcome == label).alias(name) for label, name in aliases.items()
    ]
