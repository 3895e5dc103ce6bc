"""Streaming file sources for landing folders. Files must be added atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rooktally.sources.archives import RECORD_DELIMITER, restore_records
from rooktally.sources.dataset import SCHEMAS, get_table_path

# Cap the micro-batch size so that little work is lost if a query stops while processing a backlog.
FILES_PER_BATCH = 1000


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text files in ``folder`` as ``(file_name, line)`` rows."""
    return (
        _create_stream_reader(spark)
        .text(folder)
        .select("_metadata.file_name", F.col("value").alias("line"))
    )


def stream_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archive files in ``folder`` as a ``content`` column with one row per record."""
    fragments = _create_stream_reader(spark).text(folder, lineSep=RECORD_DELIMITER)
    return restore_records(fragments).select(F.col("record").alias("content"))


def stream_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of ``table``."""
    return _create_stream_reader(spark).schema(SCHEMAS[table]).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the files of ``table`` from the dataset in ``data_dir``."""
    # The file source requires a directory unless given a glob, which can also match a single file.
    return stream_parquet(spark, get_table_path(data_dir, f"{{{table}}}"), table)
