"""Test that streams reach the same final state regardless of batching, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rooktally.cli import main
from rooktally.operators.words import count_words
from rooktally.plans import reports, streams
from rooktally.plans.loading import LOAD_REJECTS_SQL
from rooktally.sources.dataset import get_table_path
from rooktally.sources.delimited import build_schema
from rooktally.sources.tables import StoredTable
from rooktally.streaming import jobs
from rooktally.streaming.arrivals import stream_table
from rooktally.streaming.sinks import SinkConfig, start_upsert_sink
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_pgn_game,
    write_files,
    read_output_text,
)

NUM_PARTS = 3


class FailingSinkConfig(SinkConfig):
    """Fail after a micro-batch is written but before Spark commits it, forcing a replay."""

    def start(self, df, output_mode, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("stopped on purpose")

        return super().start(df, output_mode, write_and_fail)


def write_input_part(data_dir: str, table: str, part: int, landing_dir: Path) -> None:
    """Write one part of a table as an input file. Parts interleave, so rows arrive out of order."""
    arrow_table = pq.read_table(get_table_path(data_dir, table))
    table_dir = Path(get_table_path(str(landing_dir), table))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(list(range(part, len(arrow_table), NUM_PARTS))),
        table_dir / f"{part}.parquet",
    )


def start_load(lines, destination):
    return jobs.start_load(lines, build_schema(4), destination)


@pytest.mark.parametrize(
    ("start", "table", "expected"),
    [
        (jobs.start_word_count, "text_lines", streams.STREAM_WORD_COUNT_SQL),
        (jobs.start_outcome_summary, "pgn_files", reports.OUTCOME_SUMMARY_SQL),
        (jobs.start_player_rates, "pgn_files", reports.PLAYER_RATES_SQL),
        (
            jobs.start_length_distribution,
            "pgn_files",
            reports.GAME_LENGTH_DISTRIBUTION_SQL,
        ),
        (jobs.start_daily_outcomes, "games", streams.STREAM_DAILY_OUTCOMES_SQL),
        (jobs.start_latest_ratings, "games", streams.STREAM_LATEST_RATINGS_SQL),
        (start_load, "int_lines", streams.STREAM_BULK_LOAD_SQL),
    ],
    ids=["words", "outcomes", "rates", "lengths", "days", "ratings", "load"],
)
def test_stream_output_is_exactly_once_after_restart(
    spark, awkward_data, tmp_path, start, table, expected
):
    output_dir = str(tmp_path / "out")

    def process_part(part, destination):
        write_input_part(awkward_data, table, part, tmp_path)
        return start(stream_table(spark, str(tmp_path), table), destination).result()

    assert process_part(0, SinkConfig(output_dir)).count() > 0
    with pytest.raises(Exception, match="stopped on purpose"):
        process_part(1, FailingSinkConfig(output_dir))
    assert_matches_sql(process_part(2, SinkConfig(output_dir)), expected, awkward_data)
    if start is start_load:
        rejected_df = StoredTable(spark, output_dir).quarantine.read().drop("place")
        assert_matches_sql(rejected_df, LOAD_REJECTS_SQL, awkward_data)


def test_active_stream_compacts_superseded_rows(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("rooktally.streaming.arrivals.FILES_PER_BATCH", 1)
    monkeypatch.setattr("rooktally.sources.tables.PARTS_PER_MERGE", 2)
    destination = SinkConfig(str(tmp_path / "out"), interval="100 milliseconds")
    counts_df = count_words(stream_table(spark, str(tmp_path), "text_lines"))
    for part in range(NUM_PARTS):
        write_input_part(awkward_data, "text_lines", part, tmp_path)
    stream = start_upsert_sink(counts_df, ["word"], destination)
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
        assert_matches_sql(stream.read(), streams.STREAM_WORD_COUNT_SQL, awkward_data)
        stored_df = spark.read.parquet(
            *StoredTable(spark, destination.folder).read().inputFiles()
        )
        assert stored_df.count() <= 2 * stream.read().count()
    finally:
        stream.query.stop()


def test_cli_streams_parquet_files(spark, awkward_data, tmp_path):
    for part in range(NUM_PARTS):
        write_input_part(awkward_data, "games", part, tmp_path)
    paths = [get_table_path(str(tmp_path), "games"), str(tmp_path / "out")]
    assert main(["stream", "daily-outcomes", *paths]) == 1
    assert main(["stream", "daily-outcomes", *paths, "--input-format", "parquet"]) == 0
    daily_outcomes_df = StoredTable(spark, paths[1]).read()
    assert_matches_sql(
        daily_outcomes_df, streams.STREAM_DAILY_OUTCOMES_SQL, awkward_data
    )


def test_cli_streams_pgn_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "out"))
    for result in ("1-0", "0-1"):
        input_dir = write_files(
            tmp_path / "in", {f"{result}.pgn": make_pgn_game("a", "b", result) * 2}
        )
        assert main(["stream", "player-rates", input_dir, table.folder]) == 0
    rates_df = table.read().select("player", "games", "rates_text")
    assert to_multiset(rates_df) == to_multiset(
        [("a", 4, "0.5 0.5 0"), ("b", 4, "0.5 0.5 0")]
    )


def test_export_contains_only_latest_row_per_key(spark, tmp_path):
    for file_name, text in (("first", "hello there"), ("second", "hello")):
        input_dir = write_files(tmp_path / "in", {file_name: text})
        assert main(["stream", "word-count", input_dir, str(tmp_path / "counts")]) == 0
    assert main(["export", str(tmp_path / "counts"), str(tmp_path / "out")]) == 0
    assert sorted(read_output_text(tmp_path / "out").splitlines()) == [
        "hello 2",
        "there 1",
    ]


def test_cli_loads_text_files_incrementally(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "out"))
    for file_name in ("first.txt", "second.txt"):
        input_dir = write_files(tmp_path / "in", {file_name: "1,a\nb,2\n"})
        assert (
            main(["stream-load", input_dir, table.folder, "2", "--types", "int,string"])
            == 0
        )
    assert to_multiset(table.read()) == {(1, "a"): 2}
    rejected_df = table.quarantine.read().select("file_name", "line")
    assert to_multiset(rejected_df) == to_multiset(
        [("first.txt", "b,2"), ("second.txt", "b,2")]
    )
