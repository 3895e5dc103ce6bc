"""The three reports on raw archives: outcomes, per-player rates and game lengths.

Each has a count aggregation, which also supports streaming, a step that converts counts to shares,
and an output line formatter. The reports differ in what they count. Outcomes and lengths read
individual lines, so they include malformed games, and ignore unfinished ones. Player rates need a
complete record and treat unfinished games as draws. No report deduplicates games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.chess.sides import get_player_results
from rooktally.columns import select_with_pushdown_barrier
from rooktally.functions import pgn
from rooktally.functions.ratios import format_percent, format_ratio
from rooktally.functions.results import RESULT_PREFIXES, UnfinishedPolicy, outcome
from rooktally.functions.strings import strict_integer
from rooktally.operators.aggregates import count_by, count_categories
from rooktally.operators.ordering import rank_by_count
from rooktally.sources.scratch import checkpoint

# The only tags that the reports read.
REPORT_TAGS = ("White", "Black", "Result", "PlyCount")

PLAYER_OUTCOMES = ("win", "lose", "draw")


def checkpoint_report_lines(records: DataFrame) -> DataFrame:
    """Reduce each ``record`` to the tag lines that the reports read, and checkpoint the result.

    This lets several reports share a single scan of the archives.
    """
    return checkpoint(
        records.select(
            pgn.extract_tag_lines(F.col("record"), REPORT_TAGS).alias("record")
        )
    )


def count_outcomes(
    texts: DataFrame, column: str = "record", unfinished: UnfinishedPolicy = "skip"
) -> DataFrame:
    """Count the Result lines in any text column, returning one ``(Black, White, Draw)`` row."""
    results = texts.select(
        F.explode(pgn.extract_raw_tag_values(F.col(column), "Result")).alias("result")
    )
    outcomes = results.select(outcome(F.col("result"), unfinished).alias("outcome"))
    return count_categories(
        outcomes, [], "outcome", {label: label for label in RESULT_PREFIXES}
    )


def outcome_summary(counts: DataFrame) -> DataFrame:
    """``(position, outcome, games, share, share_text)``: three rows, or none without any game."""
    outcome_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("outcome"),
            F.col(label).alias("games"),
        )
        for position, label in enumerate(RESULT_PREFIXES, start=1)
    ]
    games, total = F.col("games"), F.col("total")
    return (
        counts.withColumn("total", sum(map(F.col, RESULT_PREFIXES)))
        .where(total > 0)
        .select(F.inline(F.array(*outcome_structs)), "total")
        .withColumns({"share": games / total, "share_text": format_ratio(games, total)})
        .drop("total")
    )


def outcome_line() -> Column:
    """Format an :func:`outcome_summary` row as ``outcome<TAB>games share``."""
    return F.concat_ws("\t", "outcome", F.concat_ws(" ", "games", "share_text"))


def parse_player_results(
    records: DataFrame, unfinished: UnfinishedPolicy = "draw"
) -> DataFrame:
    """Return ``(player, color, outcome)`` per side of each ``record`` with names and a result."""
    record = F.col("record")
    tag_cols = [
        pgn.tag(record, name).alias(name.lower())
        for name in ("White", "Black", "Result")
    ]
    results = get_player_results(
        select_with_pushdown_barrier(records, *tag_cols), unfinished
    )
    return results.select("player", "color", "outcome")


def count_player_outcomes(
    records: DataFrame, unfinished: UnfinishedPolicy = "draw"
) -> DataFrame:
    """Count outcomes per player and color, returning ``(player, color, win, lose, draw)``."""
    outcome_columns = {name: name for name in PLAYER_OUTCOMES}
    results = parse_player_results(records, unfinished)
    return count_categories(results, ["player", "color"], "outcome", outcome_columns)


def player_rates(counts: DataFrame) -> DataFrame:
    """Convert counts to ``(player, color, games, win_rate, lose_rate, draw_rate, rates_text)``."""
    games = F.col("games")
    formatted_rates = [format_ratio(F.col(name), games) for name in PLAYER_OUTCOMES]
    return counts.withColumn("games", sum(map(F.col, PLAYER_OUTCOMES))).select(
        "player",
        "color",
        "games",
        *[(F.col(name) / games).alias(f"{name}_rate") for name in PLAYER_OUTCOMES],
        F.concat_ws(" ", *formatted_rates).alias("rates_text"),
    )


def player_line() -> Column:
    """Format a :func:`player_rates` row as space-separated player, color and the three rates."""
    return F.concat_ws(" ", "player", "color", "rates_text")


def count_lengths(texts: DataFrame, column: str = "record") -> DataFrame:
    """``(ply_count, games)`` for the PlyCount lines with an integer, in a column of any text."""
    raw_values = texts.select(
        F.explode(pgn.extract_tag_values(F.col(column), "PlyCount")).alias("value")
    )
    lengths = select_with_pushdown_barrier(
        raw_values, strict_integer(F.col("value")).alias("ply_count")
    ).dropna()
    return count_by(lengths, ["ply_count"], "games")


def length_distribution(counts: DataFrame) -> DataFrame:
    """``(position, ply_count, games, percent, percent_text)``, the most frequent length first."""
    return rank_by_count(counts, "games", tie="ply_count").select(
        F.col("position").cast("int"),
        "ply_count",
        "games",
        "percent",
        format_percent(F.col("games"), F.col("total")).alias("percent_text"),
    )


def length_line() -> Column:
    """A row of :func:`length_distribution` as length, tab, percentage."""
    return F.concat_ws("\t", "ply_count", "percent_text")
