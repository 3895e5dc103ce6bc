"""Per-player result counts, stored as text and updated incrementally from new archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.chess.reports import parse_player_results
from rooktally.sources.folders import VersionLog
from rooktally.sources.text import format_count_line, read_counts

_KEY_COLUMNS = ("player", "color", "outcome")


def refresh_player_counts(
    files: DataFrame, records: DataFrame, folder: str
) -> DataFrame:
    """Add the ``records`` of newly arrived ``files`` to the counts in ``folder``.

    Each refresh commits a version with two datasets: ``counts``, with lines of ``player color
    outcome``, a tab and the count; and ``files``, with the ``file_id`` and ``size_bytes`` of every
    processed file. Both are committed atomically, so a resubmitted file is never counted twice. If
    a processed file is resubmitted with a different size, ``ValueError`` is raised and nothing
    changes.

    Returns ``(player, color, outcome, games)`` as written.
    """
    spark = files.sparkSession
    version_log = VersionLog(spark, folder)
    manifest = files.select("file_id", "size_bytes")
    if latest_commit := version_log.latest():
        previous_path = f"{folder}/{latest_commit['path']}"
        processed_files = spark.read.schema(manifest.schema).parquet(
            f"{previous_path}/files"
        )
        _validate_file_sizes_unchanged(files, processed_files)
        new_records = records.join(processed_files, "file_id", "anti")
        partial_counts = _to_unit_counts(new_records).unionByName(
            _read_version(spark, previous_path)
        )
        manifest = manifest.union(processed_files).distinct()
    else:
        partial_counts = _to_unit_counts(records)

    counts = partial_counts.groupBy(*_KEY_COLUMNS).agg(F.sum("games").alias("games"))
    lines = counts.select(
        format_count_line(F.concat_ws(" ", *_KEY_COLUMNS), F.col("games"))
    )
    version_path = version_log.new_subfolder()
    lines.write.text(f"{folder}/{version_path}/counts")
    manifest.write.parquet(f"{folder}/{version_path}/files")
    version_log.commit({"path": version_path})
    return _read_version(spark, f"{folder}/{version_path}")


def _validate_file_sizes_unchanged(
    files: DataFrame, processed_files: DataFrame
) -> None:
    resubmitted_files = files.join(
        processed_files.withColumnRenamed("size_bytes", "counted_bytes"), "file_id"
    )
    changed_files = resubmitted_files.where(
        F.col("size_bytes") != F.col("counted_bytes")
    )
    changed_count, example_name = changed_files.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if changed_count:
        raise ValueError(
            f"{changed_count} counted files have changed in size, such as {example_name!r}"
        )


def _to_unit_counts(records: DataFrame) -> DataFrame:
    return parse_player_results(records).withColumn("games", F.lit(1))


def _read_version(spark: SparkSession, path: str) -> DataFrame:
    # Player names may contain spaces, so split the key from the right.
    key_fields = [
        F.regexp_extract("key", r"(?s)\A(.*) (\w+) (\w+)\z", group_index).alias(name)
        for group_index, name in enumerate(_KEY_COLUMNS, start=1)
    ]
    return read_counts(spark, f"{path}/counts").select(
        *key_fields, F.col("count").alias("games")
    )
