"""Queries that run each streaming job over a full table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.plans import loading, reports, words
from rooktally.plans import sql_parts as sql
from rooktally.sources.delimited import build_schema
from rooktally.sources.scratch import make_scratch_path
from rooktally.streaming import jobs
from rooktally.streaming.arrivals import stream_table
from rooktally.streaming.sinks import SinkConfig


def _create_scratch_sink_config(spark: SparkSession) -> SinkConfig:
    return SinkConfig(make_scratch_path(spark, "stream"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words incrementally over a stream of text lines."""
    lines = stream_table(spark, data_dir, "text_lines")
    return jobs.start_word_count(lines, _create_scratch_sink_config(spark)).result()


STREAM_WORD_COUNT_SQL = words.WORD_COUNT_SQL


def stream_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Black wins, White wins and draws incrementally over a stream of archives."""
    deliveries = stream_table(spark, data_dir, "pgn_files")
    report = jobs.start_outcome_summary(
        deliveries, _create_scratch_sink_config(spark)
    ).result()
    return report.select("outcome", "games", "share")


STREAM_OUTCOME_SUMMARY_SQL = (
    f"SELECT outcome, games, share FROM ({reports.OUTCOME_SUMMARY_SQL})"
)


def stream_player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by player and color incrementally over a stream of archives."""
    deliveries = stream_table(spark, data_dir, "pgn_files")
    return (
        jobs.start_player_rates(deliveries, _create_scratch_sink_config(spark))
        .result()
        .drop("rates_text")
    )


STREAM_PLAYER_RATES_SQL = (
    f"SELECT * EXCLUDE (rates_text) FROM ({reports.PLAYER_RATES_SQL})"
)


def stream_game_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranked game length distribution incrementally over a stream of archives."""
    deliveries = stream_table(spark, data_dir, "pgn_files")
    report = jobs.start_length_distribution(
        deliveries, _create_scratch_sink_config(spark)
    ).result()
    return report.drop("percent_text")


STREAM_GAME_LENGTH_DISTRIBUTION_SQL = f"""
SELECT * EXCLUDE (percent_text) FROM ({reports.GAME_LENGTH_DISTRIBUTION_SQL})
"""


def stream_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed lines to a table of four integer columns with exactly-once semantics."""
    lines = stream_table(spark, data_dir, "int_lines")
    return jobs.start_load(
        lines, build_schema(4), _create_scratch_sink_config(spark)
    ).result()


STREAM_BULK_LOAD_SQL = loading.BULK_LOAD_INTS_SQL


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by game date incrementally, handling late and out-of-order games."""
    games = stream_table(spark, data_dir, "games")
    return jobs.start_daily_outcomes(games, _create_scratch_sink_config(spark)).result()


STREAM_DAILY_OUTCOMES_SQL = f"""
SELECT played_at::DATE AS played_on, {sql.OUTCOME_COUNTS}, count(*) - count(outcome) AS unfinished,
    count(*) FILTER (loaded_at > played_at + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT *, {sql.OUTCOME} AS outcome FROM games WHERE played_at IS NOT NULL) GROUP BY ALL
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's latest rating by event time, handling out-of-order games."""
    games = stream_table(spark, data_dir, "games")
    return jobs.start_latest_ratings(games, _create_scratch_sink_config(spark)).result()


STREAM_LATEST_RATINGS_SQL = f"""
WITH {sql.SIDES_CTE}
SELECT player, elo, played_at, game_no FROM sides
WHERE player IS NOT NULL AND elo IS NOT NULL AND played_at IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY player ORDER BY played_at DESC, game_no DESC, elo DESC)
"""
