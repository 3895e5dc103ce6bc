"""Jobs that stage archive files in a folder that the report jobs can read directly."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooktally.sources.archives import read_deliveries
from rooktally.sources.folders import to_arrow_uri, require_disjoint_folders
from rooktally.sources.scratch import checkpoint, materialize

_STORED_FILE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("file_id", "long")
    .add("size_bytes", "long")
    .add("skipped", "long")
)

# Used to detect file names that file systems reject or interpret as paths.
_MAX_NAME_BYTES = 255
_INVALID_FILE_NAME_PATTERN = re.compile(r"\A\.{0,2}\Z|[/\x00]")


def stage_deliveries(deliveries: DataFrame, staging_folder: str) -> DataFrame:
    """Write the earliest delivery of each file name to ``staging_folder``, unless the file exists.

    Deliveries are ordered by ``arrived_at`` and ``file_id``. Those with null content are failed
    transfers and are ignored. Executors write each file under a temporary name and rename it once
    complete, so an interrupted run is safe to retry. An invalid file name, such as ``../up``, is
    replaced by its hash followed by its percent-encoded suffix. Valid names are unchanged.

    Returns ``(file_name, file_id, size_bytes, skipped)`` for each delivered file name, describing
    the staged delivery and the number of skipped ones. ``file_id`` is null if the file already
    existed with different content.
    """
    valid_deliveries = deliveries.where(F.col("content").isNotNull())
    earliest_deliveries = materialize(
        valid_deliveries.groupBy("file_name").agg(
            F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("file_id"),
            F.count("*").alias("deliveries"),
        )
    )
    deduplicated_df = valid_deliveries.select(
        "file_id", F.col("content").cast("binary")
    ).join(earliest_deliveries, "file_id")
    write_batches = _make_file_writer(
        to_arrow_uri(deliveries.sparkSession, staging_folder)
    )
    return checkpoint(deduplicated_df.mapInArrow(write_batches, _STORED_FILE_SCHEMA))


def stage_folder(
    spark: SparkSession, input_folder: str, staging_folder: str
) -> DataFrame:
    """Run :func:`stage_deliveries` on the files in ``input_folder``, including empty files."""
    require_disjoint_folders(spark, input_folder, staging_folder)
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(spark, input_folder))
    file_infos = filesystem.get_file_info(fs.FileSelector(path))
    empty_file_names = [
        info.base_name
        for info in file_infos
        if info.size == 0 and info.base_name[0] not in "._"
    ]
    empty_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(empty_file_names, pa.string())})
    )
    empty_files = empty_files.withColumns(
        {"file_id": F.xxhash64("file_name"), "content": F.lit("")}
    )
    deliveries = read_deliveries(spark, input_folder).unionByName(
        empty_files, allowMissingColumns=True
    )
    return stage_deliveries(deliveries, staging_folder)


def _make_file_writer(
    staging_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that writes deliveries to files.

    The function is self-contained, so executors only need ``pyarrow``.
    """
    schema = to_arrow_schema(_STORED_FILE_SCHEMA)

    def sanitize_file_name(name: str) -> str:
        encoded = name.encode()
        if len(encoded) <= _MAX_NAME_BYTES and not _INVALID_FILE_NAME_PATTERN.search(
            name
        ):
            return name
        return f"{hashlib.sha256(encoded).hexdigest()}-{quote(name, safe='')[-100:]}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = fs.FileSystem.from_uri(staging_uri)
        filesystem.create_dir(folder)

        def write_delivery(delivery: dict) -> dict:
            path = f"{folder}/{sanitize_file_name(delivery['file_name'])}"
            content = delivery["content"]
            size = filesystem.get_file_info(path).size
            is_staged = size in (None, len(content))
            if size is None:
                temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    size = stream.write(content)
                filesystem.move(temp_path, path)
            elif is_staged:
                # A previous run or a failed attempt of this task may have written this delivery.
                with filesystem.open_input_file(path) as stream:
                    is_staged = stream.read() == content
            return {
                "file_name": delivery["file_name"],
                "file_id": delivery["file_id"] if is_staged else None,
                "size_bytes": size,
                "skipped": delivery["deliveries"] - is_staged,
            }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [write_delivery(row) for row in batch.to_pylist()], schema
            )

    return write_batches
