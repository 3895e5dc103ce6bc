"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from rooktally.columns import get_field
from rooktally.commands import run_command
from rooktally.jobs import archives, loading, player_counts, reports, roster, staging
from rooktally.jobs.word_count import write_word_counts
from rooktally.operators import changes
from rooktally.operators.relational import Predicate
from rooktally.plans.directory import get_all_queries
from rooktally.sources.archives import read_deliveries, read_numbered_records
from rooktally.sources.dataset import SCHEMAS
from rooktally.sources.delimited import build_schema
from rooktally.sources.folders import replacing, require_disjoint_folders
from rooktally.sources.tables import StoredTable
from rooktally.streaming import jobs as streams
from rooktally.streaming.arrivals import stream_archives, stream_lines, stream_parquet
from rooktally.streaming.sinks import SinkConfig


def word_count(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Count every word in a folder of text files."""
    write_word_counts(spark, input_folder, output_folder)


def outcome_summary(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Report the number of Black wins, White wins and draws in the archives."""
    reports.write_report(spark, reports.OUTCOME_SUMMARY, input_folder, output_folder)


def player_rates(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Report how often each player wins, loses and draws with each color."""
    reports.write_report(spark, reports.PLAYER_RATES, input_folder, output_folder)


def game_lengths(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Report the percentage of archived games at each length."""
    reports.write_report(spark, reports.GAME_LENGTHS, input_folder, output_folder)


def all_reports(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Write all three archive reports, or resume an interrupted run."""
    reports.write_all_reports(spark, input_folder, output_folder)


def load(
    spark: SparkSession,
    input_folder: str,
    table: str,
    column_count: int,
    types: str | None = None,
    names: str | None = None,
) -> None:
    """Load comma-separated text into a table. Types and names are comma-separated lists."""
    target_table = StoredTable(spark, table)
    loading.load_table(
        input_folder,
        target_table,
        column_count,
        _split_comma_list(types),
        _split_comma_list(names),
    )


def register(spark: SparkSession, source: str, table: str) -> None:
    """Register a Parquet file or folder as a mutable table. The source is never modified."""
    require_disjoint_folders(spark, source, table)
    StoredTable(spark, table).adopt(source)


def export(
    spark: SparkSession, table: str, output_folder: str, separator: str = " "
) -> None:
    """Export a stored or plain Parquet table as text, one line per row."""
    require_disjoint_folders(spark, table, output_folder)
    loading.export_rows(StoredTable(spark, table).read(), output_folder, separator)


def insert(spark: SparkSession, source_table: str, table: str) -> None:
    """Append the rows of one table to another that has the same column types."""
    changes.insert(StoredTable(spark, table), StoredTable(spark, source_table).read())


def delete(spark: SparkSession, table: str, column: str, op: str, value: str) -> None:
    """Delete the rows of a table that match a predicate using =, >, >=, <, <= or like."""
    target_table = StoredTable(spark, table)
    is_integer = isinstance(
        get_field(target_table.read(), column).dataType, IntegralType
    )
    changes.delete_where(
        target_table, Predicate(column, op, int(value) if is_integer else value)
    )


def delete_query(
    spark: SparkSession, table: str, statement: str, using: str | None = None
) -> None:
    """Delete the rows of `target` that a SQL query returns. Pass other tables as a=FOLDER,b=FOLDER."""
    for name, _, folder in (
        table_spec.partition("=") for table_spec in _split_comma_list(using) or []
    ):
        StoredTable(spark, folder).read().createOrReplaceTempView(name)

    def select_rows_to_delete(df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView("target")
        return spark.sql(statement)

    changes.delete_by_query(StoredTable(spark, table), select_rows_to_delete)


def stage(spark: SparkSession, input_folder: str, store_folder: str) -> None:
    """Stage archive files in the input store, skipping file names that already exist."""
    staging.stage_folder(spark, input_folder, store_folder)


def parse_games(spark: SparkSession, input_folder: str, table: str) -> None:
    """Parse archive files into a typed table of games."""
    require_disjoint_folders(spark, input_folder, table)
    archives.store_games(
        read_numbered_records(spark, input_folder), StoredTable(spark, table)
    )


def validate_games(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Split archive files into valid and invalid records."""
    require_disjoint_folders(spark, input_folder, output_folder)
    archives.validate_records(read_numbered_records(spark, input_folder), output_folder)


def extract_games(
    spark: SparkSession, input_folder: str, output_folder: str, min_elo: int = 1600
) -> None:
    """Extract the games between strong human players from archive files."""
    require_disjoint_folders(spark, input_folder, output_folder)
    records = read_numbered_records(spark, input_folder).select("record")
    archives.extract_strong_games(records, output_folder, min_elo)


def write_archives(spark: SparkSession, table: str, output_folder: str) -> None:
    """Write a table of games as text archives, one for each month."""
    require_disjoint_folders(spark, table, output_folder)
    archives.write_monthly_archives(StoredTable(spark, table).read(), output_folder)


def merge_games(spark: SparkSession, input_folder: str, table: str) -> None:
    """Upsert archive files into a table of games. Redelivered games replace their existing rows."""
    archives.merge_games(
        read_numbered_records(spark, input_folder), StoredTable(spark, table)
    )


def upsert_players(spark: SparkSession, roster_lines: str, table: str) -> None:
    """Upsert a Parquet table of numbered roster lines into a table of players."""
    lines = spark.read.schema(SCHEMAS["roster_lines"]).parquet(roster_lines)
    roster.upsert_roster(lines, StoredTable(spark, table))


def refresh_counts(spark: SparkSession, input_folder: str, counts_folder: str) -> None:
    """Incrementally update the players' result counts from unprocessed archive files."""
    require_disjoint_folders(spark, input_folder, counts_folder)
    files = read_deliveries(spark, input_folder)
    records = read_numbered_records(spark, input_folder).join(files, "file_id", "semi")
    player_counts.refresh_player_counts(files, records, counts_folder)


# Stream name -> (start function, schema name for Parquet input, reader for raw text).
_STREAMS = {
    "word-count": (streams.start_word_count, "text_lines", stream_lines),
    "outcome-summary": (streams.start_outcome_summary, "pgn_files", stream_archives),
    "player-rates": (streams.start_player_rates, "pgn_files", stream_archives),
    "game-lengths": (streams.start_length_distribution, "pgn_files", stream_archives),
    "daily-outcomes": (streams.start_daily_outcomes, "games", None),
    "latest-ratings": (streams.start_latest_ratings, "games", None),
}


def stream(
    spark: SparkSession,
    name: str,
    input_folder: str,
    table: str,
    input_format: str = "text",
    interval: str | None = None,
) -> None:
    """Update a table from a stream of text or Parquet files. With no interval, stop when done."""
    start_stream, schema_name, read_text = _get_choice(_STREAMS, name)
    readers = {"parquet": partial(stream_parquet, table=schema_name)}
    if read_text:
        readers["text"] = read_text
    stream_df = _get_choice(readers, input_format)(spark, input_folder)
    require_disjoint_folders(spark, input_folder, table)
    start_stream(stream_df, SinkConfig(table, interval)).query.awaitTermination()


def stream_load(
    spark: SparkSession,
    input_folder: str,
    table: str,
    column_count: int,
    types: str | None = None,
    names: str | None = None,
    interval: str | None = None,
) -> None:
    """Append a stream of comma-separated text to a table. With no interval, stop when done."""
    schema = build_schema(
        column_count, _split_comma_list(types), _split_comma_list(names)
    )
    require_disjoint_folders(spark, input_folder, table)
    lines = stream_lines(spark, input_folder)
    streams.start_load(
        lines, schema, SinkConfig(table, interval)
    ).query.awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a dataset folder, and show the result or write it as Parquet."""
    run_query = _get_choice(get_all_queries(), name)
    if output is None:
        run_query(spark, data_dir).show(truncate=60)
        return
    require_disjoint_folders(spark, data_dir, output)
    with replacing(spark, output) as path:
        run_query(spark, data_dir).write.parquet(path)


_COMMANDS: tuple[Callable[..., None], ...] = (
    word_count,
    outcome_summary,
    player_rates,
    game_lengths,
    all_reports,
    load,
    register,
    export,
    insert,
    delete,
    delete_query,
    stage,
    parse_games,
    validate_games,
    extract_games,
    write_archives,
    merge_games,
    upsert_players,
    refresh_counts,
    stream,
    stream_load,
    query,
)


def _split_comma_list(text: str | None) -> list[str] | None:
    return None if text is None else text.split(",")


def _get_choice[Choice](choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


def _format_help_summary(functions: Mapping[str, Callable]) -> str:
    """Build help text that lists each name with the first line of its function's docstring."""
    lines = [
        f"  {name}: {func.__doc__.splitlines()[0]}" for name, func in functions.items()
    ]
    return "\n".join(["names:", *lines]).replace("``", "")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    epilogs = {
        query: _format_help_summary(get_all_queries()),
        stream: _format_help_summary(
            {name: start_stream for name, (start_stream, *_) in _STREAMS.items()}
        ),
    }
    return run_command("rooktally", __doc__, _COMMANDS, arguments, epilogs)
