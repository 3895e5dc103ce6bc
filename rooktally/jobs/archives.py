"""Jobs that convert archives to game tables or filtered archives, and tables back to archives.

Input records are numbered and come from files or deliveries (see :mod:`rooktally.sources.archives`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.chess.records import (
    format_game_record,
    parse_games,
    filter_strong_human_games,
    with_validation_errors,
)
from rooktally.columns import select_with_pushdown_barrier
from rooktally.functions.pgn import tag
from rooktally.functions.strings import strict_integer
from rooktally.jobs.loading import quarantine
from rooktally.operators.changes import get_latest_per_key, merge
from rooktally.sources.archives import read_records, write_records
from rooktally.sources.folders import replacing
from rooktally.sources.scratch import materialize
from rooktally.sources.tables import StoredTable


def store_games(records: DataFrame, table: StoredTable) -> int:
    """Overwrite ``table`` with the parsed games, including all tags, and return the row count."""
    return table.replace(parse_games(records.select("file_id", "record_no", "record")))


class ValidationResult(NamedTuple):
    """Records with their ``problems``, split into valid (``sound``) and invalid (``faulty``)."""

    sound: DataFrame
    faulty: DataFrame


def validate_records(records: DataFrame, output_folder: str) -> ValidationResult:
    """Write each record to the subfolder ``verdict=sound`` or to the quarantine ``verdict=faulty``.

    Both are written in one pass and replace earlier output together.
    """
    spark = records.sparkSession
    verdict = F.when(F.size("problems") == 0, "sound").otherwise("faulty")
    validated_df = with_validation_errors(records).withColumn("verdict", verdict)
    with replacing(spark, output_folder) as path:
        validated_df.write.partitionBy("verdict").parquet(path)
    written_df = spark.read.schema(validated_df.schema).parquet(output_folder)
    partitions = (
        written_df.where(F.col("verdict") == name).drop("verdict")
        for name in ValidationResult._fields
    )
    return ValidationResult(*partitions)


def extract_strong_games(
    records: DataFrame, output_folder: str, min_elo: int = 1600
) -> DataFrame:
    """Write games between strong human players as archive files, with a blank line after each game.

    Returns the rows of ``records`` that passed the filter.
    """
    strong_games = materialize(filter_strong_human_games(records, min_elo))
    write_records(strong_games, output_folder)
    return strong_games


def write_monthly_archives(games: DataFrame, output_folder: str) -> DataFrame:
    """Write games as archive files, partitioned into ``archive=yyyy-MM`` or ``archive=undated``.

    Each task writes its own games without a shuffle, so a high-volume month causes no skew. Returns
    ``(archive, game_no, record)`` as written.
    """
    month = F.substring_index(F.col("played_at").cast("string"), "-", 2)
    archive = F.coalesce(month, F.lit("undated")).alias("archive")
    write_records(
        games.select(archive, format_game_record().alias("record")),
        output_folder,
        ["archive"],
    )
    written_df = read_records(games.sparkSession, output_folder)
    partition_value = F.regexp_extract(
        "_metadata.file_path", r"archive=([^/]*)/[^/]*\z", 1
    ).alias("archive")
    # The movetext is the single line that follows the blank line.
    record = F.regexp_extract("record", r"\A(?:[^\n]++\n)*+\n[^\n]*+", 0).alias(
        "record"
    )
    game_no = tag(F.col("record"), "GameNo").cast("bigint").alias("game_no")
    return written_df.select(partition_value, game_no, record)


def merge_games(records: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert the games in ``records`` into ``table``, keyed by game number.

    The latest record for each game number, ordered by arrival time, file ID and position in the
    file, replaces all existing rows with that number. Records without a valid game number go to the
    table's quarantine. Returns ``(game_no, merge_action)`` for each game number that was
    ``updated`` or ``inserted``.
    """
    order_columns = ["arrived_at", "file_id", "record_no"]
    game_no = strict_integer(tag(F.col("record"), "GameNo"), "bigint").alias("game_no")
    numbered_df = select_with_pushdown_barrier(
        records, *order_columns, "record", game_no
    )
    # Give each record without a game number a unique key, so that a single deduplication pass
    # yields both valid and rejected records.
    is_rejected = F.col("game_no").isNull()
    surrogate_key = F.when(is_rejected, F.struct(*order_columns))
    keyed_df = numbered_df.withColumns({"refused": is_rejected, "place": surrogate_key})
    # The result is partitioned by "refused". Making it the first key avoids an extra sort.
    latest_df = get_latest_per_key(
        keyed_df, ["refused", "game_no", "place"], order_columns
    )
    latest_df = latest_df.withColumn(
        "refusal", F.when(is_rejected, F.struct(*order_columns, "record"))
    )
    games = parse_games(latest_df, keep_untagged=True).withColumn(
        "loaded_at", F.col("arrived_at")
    )
    table_columns = table.read().columns
    parsed_df = materialize(
        games.select(*table_columns, "refusal", "refused"), partition_by=["refused"]
    )
    quarantine(table, parsed_df.where("refused").select("refusal.*"))

    changes = parsed_df.where("NOT refused").select(*table_columns)
    updated_keys = merge(table, changes, "game_no").withColumn(
        "merge_action", F.lit("updated")
    )
    return (
        changes.select("game_no")
        .join(updated_keys, "game_no", "left")
        .fillna("inserted")
    )
