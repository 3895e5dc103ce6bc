"""Streaming versions of the word count, report and load jobs.

They share aggregation logic with the batch jobs and reach the same final state regardless of input
order or batching. No watermark is set, because arbitrarily late rows must still be counted.
State is one row per word, player, game length or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rooktally.chess import outcomes, reports
from rooktally.chess.sides import get_rating_observations
from rooktally.operators.changes import get_latest_per_key
from rooktally.operators.words import count_words
from rooktally.sources.archives import split_records
from rooktally.sources.delimited import DelimitedLines, split_lines
from rooktally.sources.tables import StoredTable
from rooktally.streaming.sinks import (
    SinkConfig,
    StreamingTable,
    start_upsert_sink,
    start_report_sink,
)


def start_word_count(lines: DataFrame, destination: SinkConfig) -> StreamingTable:
    """Start a query that maintains ``(word, occurrences)`` from a stream with a ``line`` column."""
    return start_upsert_sink(count_words(lines), ["word"], destination)


def start_outcome_summary(
    deliveries: DataFrame, destination: SinkConfig
) -> StreamingTable:
    """Start a query that refreshes the outcome report from a stream of archive deliveries."""
    counts = reports.count_outcomes(deliveries, "content")
    return start_report_sink(counts, reports.outcome_summary, destination)


def start_length_distribution(
    deliveries: DataFrame, destination: SinkConfig
) -> StreamingTable:
    """Start a query that refreshes the game length report from a stream of archive deliveries."""
    counts = reports.count_lengths(deliveries, "content")
    return start_report_sink(counts, reports.length_distribution, destination)


def start_player_rates(
    deliveries: DataFrame, destination: SinkConfig
) -> StreamingTable:
    """Start a query that upserts outcome rates per player and color from archive deliveries."""
    rates = reports.player_rates(
        reports.count_player_outcomes(split_records(deliveries))
    )
    return start_upsert_sink(rates, ["player", "color"], destination)


def start_daily_outcomes(games: DataFrame, destination: SinkConfig) -> StreamingTable:
    """Start a query that upserts daily outcome counts. Late games update the day of play's row."""
    return start_upsert_sink(
        outcomes.summarize_by_day(games), ["played_on"], destination
    )


def start_latest_ratings(games: DataFrame, destination: SinkConfig) -> StreamingTable:
    """Start a query that upserts each player's latest rating. Older games never overwrite it."""
    latest = get_latest_per_key(
        get_rating_observations(games), ["player"], ["played_at", "game_no", "elo"]
    )
    return start_upsert_sink(latest, ["player"], destination)


def start_load(
    lines: DataFrame, schema: StructType, destination: SinkConfig
) -> StreamingTable:
    """Stream each comma-separated ``line`` into the table or its quarantine exactly once."""
    table = StoredTable(lines.sparkSession, destination.folder, schema=schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(DelimitedLines(split_lines(batch_df), schema).judged(), batch_id)

    return StreamingTable(destination.start(lines, "append", write_batch), table.read)
