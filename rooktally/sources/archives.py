"""Read and write Portable Game Notation (PGN) archives as one record per game.

A record starts at every ``[Event `` that follows LF. Any text before an archive's first delimiter
is also a record. Records never span archives.

Archives are read from files or *deliveries*: ``(file_id, file_name, arrived_at, content)`` rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooktally.functions.pgn import RECORD_START
from rooktally.sources.folders import qualify_path, replacing
from rooktally.sources.scratch import materialize
from rooktally.sources.text import BYTE_ORDER_MARK

RECORD_DELIMITER = "\n" + RECORD_START

_DELIVERY_COLUMNS = ("file_id", "file_name", "arrived_at", "size_bytes")
# Extensions that Spark decompresses on read. File size does not reflect text length for these.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def split_records(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery's ``content`` into ``record`` rows with a 1-based ``record_no``.

    The split is lossless: concatenating the records reproduces the content. Null or empty content
    yields no records. Also supports streaming DataFrames.
    """
    other_columns = [name for name in deliveries.columns if name != "content"]
    # Split on a literal and restore it afterwards to avoid a regex lookaround at every position.
    fragments = F.split("content", rf"\Q{RECORD_DELIMITER}\E").alias("pieces")
    exploded = (
        deliveries.where(F.col("content") != "")
        .select(*other_columns, fragments)
        .select(*other_columns, F.size("pieces"), F.posexplode_outer("pieces"))
        .toDF(*other_columns, "count", "index", "piece")
    )
    return exploded.select(
        *other_columns, *_build_record_columns(F.col("index") + 1, F.col("count"))
    )


def read_numbered_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read numbered records from archive files of any size.

    The output matches :func:`split_records` applied to :func:`read_deliveries`, but large files are
    read in parallel blocks. The first pass counts the records and bytes in each block. The second
    uses those counts to number the records and restore what Spark's reader drops: a leading byte
    order mark (BOM), or a trailing record containing only the start marker. A file containing only
    a BOM is treated as empty.
    """
    fragments = spark.read.text(input_dir, lineSep=RECORD_DELIMITER).select(
        *_build_delivery_columns(spark, input_dir),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("piece"),
    )
    block_stats = fragments.groupBy("file_id", "file_name", "size_bytes", "block").agg(
        F.count("*").alias("records"),
        F.max("row_id").alias("last_id"),
        F.sum(F.octet_length("piece") + len(RECORD_DELIMITER)).alias("bytes"),
    )
    file_window = Window.partitionBy("file_id")
    dropped_bytes = (
        F.col("size_bytes") + len(RECORD_DELIMITER) - F.sum("bytes").over(file_window)
    )
    dropped_bytes = F.when(
        F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN), 0
    ).otherwise(dropped_bytes)
    block_metadata = block_stats.select(
        *("file_id", "block"),
        (F.sum("records").over(file_window.orderBy("block")) - F.col("last_id")).alias(
            "offset"
        ),
        F.sum("records").over(file_window).alias("count"),
        (dropped_bytes % len(RECORD_DELIMITER) == len(BYTE_ORDER_MARK.encode())).alias(
            "has_mark"
        ),
        (dropped_bytes >= len(RECORD_DELIMITER)).alias("has_bare_end"),
    )

    record_no = F.col("row_id") + F.col("offset")
    record_count = F.col("count")
    has_trailing_delimiter = F.col("has_bare_end")
    bom = F.when(F.col("has_mark") & (record_no == 1), BYTE_ORDER_MARK).otherwise("")
    row_fragments = F.array(F.concat(bom, "piece"))
    all_fragments = F.when(
        has_trailing_delimiter & (record_no == record_count),
        F.array_append(row_fragments, ""),
    ).otherwise(row_fragments)
    restored = fragments.join(materialize(block_metadata), ["file_id", "block"]).select(
        *_DELIVERY_COLUMNS,
        record_no.alias("number"),
        (record_count + has_trailing_delimiter.cast("int")).alias("count"),
        F.posexplode(all_fragments).alias("extra", "piece"),
    )
    return restored.select(
        *_DELIVERY_COLUMNS,
        *_build_record_columns(F.col("number") + F.col("extra"), record_count),
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archive files of any size in a single pass, using :func:`restore_records`."""
    return restore_records(spark.read.text(input_dir, lineSep=RECORD_DELIMITER))


def restore_records(fragments: DataFrame) -> DataFrame:
    """Rebuild a ``record`` from each ``value`` of a batch or streaming text reader.

    The reader strips the start marker from every record except a file's first, and does not flag
    that record. It is identified as the first row of the block at offset 0, so ``fragments`` must
    come directly from the reader. Only one integer per row is sent to Python to detect it. The LF
    before the next record is not restored.
    """

    @F.pandas_udf("boolean")
    def is_first_record(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        previous_hash = 0
        for file_hashes in batches:
            yield (file_hashes != file_hashes.shift(fill_value=previous_hash)) & (
                file_hashes != 0
            )
            previous_hash = file_hashes.iloc[-1]

    in_first_block = F.col("_metadata.file_block_start") == 0
    file_hash = F.when(
        in_first_block, F.xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    prefix = F.when(is_first_record.asNondeterministic()(file_hash), "").otherwise(
        RECORD_START
    )
    return fragments.withColumn("value", F.concat(prefix, "value")).withColumnRenamed(
        "value", "record"
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in ``input_dir`` as one delivery with ``size_bytes``, for whole-file jobs.

    ``file_name`` is the relative path, ``file_id`` is a hash of that name, and ``arrived_at`` is
    the modification time. Files are opened only if their content is used. Like all Spark readers,
    this skips empty files.
    """
    files = spark.read.format("binaryFile").load(input_dir)
    return files.select(
        *_build_delivery_columns(spark, input_dir), F.col("content").cast("string")
    )


def write_records(
    records: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write each ``record`` followed by two newlines, overwriting ``output_dir``."""
    text_df = records.select(*partition_by, F.concat("record", F.lit("\n")))
    with replacing(records.sparkSession, output_dir) as path:
        text_df.write.partitionBy(*partition_by).text(path)


def _build_delivery_columns(spark: SparkSession, input_dir: str) -> list[Column]:
    """Build the ``_DELIVERY_COLUMNS``. Their values are stable if the whole directory is moved."""
    # For a glob pattern, the base directory is the path segments before the first wildcard.
    base_dir = re.sub(r"[^/]*[*?{\[].*", "", qualify_path(spark, input_dir))
    prefix_pattern = rf"\A(?:[^/]+/+){{0,{len(re.findall('[^/]+', base_dir))}}}"
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    arrived_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    columns = (
        F.xxhash64(file_name),
        file_name,
        arrived_at,
        F.col("_metadata.file_size"),
    )
    return [column.alias(alias) for column, alias in zip(columns, _DELIVERY_COLUMNS)]


def _build_record_columns(record_no: Column, record_count: Column) -> list[Column]:
    """Build ``record_no`` and ``record``, restoring the delimiter around the ``piece`` column."""
    record = F.concat(
        F.when(record_no > 1, RECORD_START).otherwise(""),
        F.col("piece"),
        F.when(record_no < record_count, "\n").otherwise(""),
    )
    return [record_no.alias("record_no"), record.alias("record")]
