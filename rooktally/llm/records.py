"""Store token ids as length-delimited binary records, with an offset index for random access.

A record folder contains pairs of record and index files, and a Parquet ``manifest`` listing them.
File names, and the records in each file, are ordered by ``doc_id``. Numbers are little-endian.

``NAME.records``, for each document
    uint64 length, uint32 checksum of the length, the payload, uint32 checksum of the payload.
    The payload is the int64 ``doc_id`` followed by the token ids, each of the width given by the
    manifest's ``id_bytes``.
``NAME.index``, for each document
    int64 ``doc_id``, int64 record offset, int64 record size.

Checksums are zlib CRC-32 values, *masked* by a rotation and an addition, because a plain CRC is poor
at detecting errors in data that contains CRCs. The folder must be accessible through ``pyarrow.fs``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooktally.llm.arrays import lengths_to_offsets
from rooktally.llm.tasks import iter_bounded_slices, map_batches, prepare_executors
from rooktally.llm.tokens import TokenEncoder, widen_token_ids
from rooktally.operators.ordering import (
    RunningAggregate,
    partition_by_slice,
    with_running_totals,
)
from rooktally.operators.sizing import get_shuffle_partitions
from rooktally.sources.folders import to_arrow_uri, replacing
from rooktally.sources.scratch import materialize

# Checksum mask: rotate right by this many bits, then add the constant.
_MASK_ROTATION, _MASK_ADDEND = 15, 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOC_ID = struct.Struct("<q")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_RECORD_OVERHEAD_BYTES = _HEADER_BYTES + _DOC_ID.size + _CHECKSUM.size
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i8")])
_BUFFER_BYTES = 4 << 20

_FILE_SUMMARY_SCHEMA = pa.schema(
    {"name": pa.string(), "records": pa.int64(), "tokens": pa.int64()}
)
_POSITION_FIELDS = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
_INDEX_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "name": pa.string(), "offset": pa.int64(), "size": pa.int64()}
)
_RECORD_SCHEMA = pa.schema({**_POSITION_FIELDS, "ids": pa.binary()})


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data``, packed into four bytes."""
    crc = zlib.crc32(data)
    rotated = crc >> _MASK_ROTATION | crc << (32 - _MASK_ROTATION)
    return _CHECKSUM.pack((rotated + _MASK_ADDEND) & 0xFFFFFFFF)


def encode_record(payload: bytes) -> bytes:
    """Serialize ``payload`` as a record with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Return a record's payload. Raises ``ValueError`` if the record is corrupt or truncated."""
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise ValueError("a record does not match its length or its checksums")
    return payload


def write_records(
    documents: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    file_bytes: int = 128 << 20,
) -> None:
    """Tokenize the documents and write them to ``folder``, in files of up to about ``file_bytes``.

    The folder becomes visible only once it is complete, and task retries are idempotent. A null or
    empty text produces a record with only the end token, long texts are never split, and duplicate
    texts and rows are preserved. Rows with a null id are dropped. Empty input produces a folder
    that reads as an empty DataFrame. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_executors(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    sorted_texts = partition_by_slice(texts, ["doc_id"]).sortWithinPartitions(
        "doc_id", "text"
    )
    with replacing(spark, folder) as target:
        write = partial(
            _write_partition, to_arrow_uri(spark, target), encoder, file_bytes
        )
        summaries = materialize(
            sorted_texts.mapInArrow(write, from_arrow_schema(_FILE_SUMMARY_SCHEMA))
        )
        totals = with_running_totals(
            summaries, ["name"], {"end": RunningAggregate("sum", "tokens")}
        ).rows
        start = (F.col("end") - F.col("tokens")).alias("start")
        id_bytes = F.lit(encoder.id_type.itemsize).alias("id_bytes")
        totals.select(*_FILE_SUMMARY_SCHEMA.names, start, id_bytes).write.parquet(
            f"{target}/manifest"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, name, offset, size)`` without reading the record files.

    ``start`` is the total token count of all preceding documents.
    """
    uri = to_arrow_uri(spark, folder)

    def read_entries(manifest_batch: pa.RecordBatch) -> Iterator[list]:
        store, path = fs.FileSystem.from_uri(uri)
        for file in manifest_batch.to_pylist():
            with store.open_input_file(f"{path}/{file['name']}.index") as stream:
                index = np.frombuffer(
                    stream.read(), _INDEX_ENTRY_DTYPE, file["records"]
                )
            token_counts = (index["size"] - _RECORD_OVERHEAD_BYTES) // file["id_bytes"]
            starts = file["start"] + lengths_to_offsets(token_counts)[:-1]
            names = pa.repeat(file["name"], len(index))
            yield [
                index["doc_id"],
                starts,
                token_counts,
                names,
                index["offset"],
                index["size"],
            ]

    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark)), read_entries, _INDEX_SCHEMA
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for rows of :func:`read_index`, preserving order.

    Token ids are little-endian 32-bit integers. Only the requested records are read, and each is
    validated. A corrupt record fails the job.
    """
    uri = to_arrow_uri(entries.sparkSession, folder)

    def fetch_batch(batch: pa.RecordBatch) -> Iterator[list]:
        store, path = fs.FileSystem.from_uri(uri)
        for chunk in iter_bounded_slices(batch["size"].to_numpy(), _BUFFER_BYTES):
            chunk_entries = batch[chunk].to_pandas()
            ids = [b""] * len(chunk_entries)
            for name, file_entries in chunk_entries.sort_values("offset").groupby(
                "name"
            ):
                with store.open_input_file(f"{path}/{name}.records") as stream:
                    for entry in file_entries.itertuples():
                        raw_ids = _extract_token_ids(
                            entry.doc_id, stream.read_at(entry.size, entry.offset)
                        )
                        ids[entry.Index] = widen_token_ids(
                            raw_ids, len(raw_ids) // entry.n_tokens
                        )
            yield [*batch[chunk].select(list(_POSITION_FIELDS)).columns, ids]

    return map_batches(
        entries.select(*_INDEX_SCHEMA.names), fetch_batch, _RECORD_SCHEMA
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records, in stored order or a seeded random order. Only the index is shuffled."""
    sort_keys = [F.col("start")]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "start"))
    # Index entries are small but their records are large, so AQE must not coalesce the partitions.
    entries = read_index(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    return fetch_records(entries.sortWithinPartitions(*sort_keys), folder)


def _extract_token_ids(doc_id: int, record: bytes) -> bytes:
    payload = decode_record(record)
    if not payload.startswith(_DOC_ID.pack(doc_id)):
        raise ValueError(
            f"the index entry of document {doc_id} leads to another record"
        )
    return payload[_DOC_ID.size :]


def _write_partition(
    uri: str, encoder: TokenEncoder, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path)
    encoded_docs = chain.from_iterable(
        zip(doc_ids.to_pylist(), ids.to_pylist())
        for batch in batches
        for doc_ids, ids in encoder.encode_batch(batch)
    )
    for file_number, first_doc in zip(count(), encoded_docs):
        name = f"part-{TaskContext.get().partitionId():08d}-{file_number:06d}"
        index = []
        offset = 0
        with _open_atomic_output(store, path, f"{name}.records") as stream:
            for doc_id, ids in chain([first_doc], encoded_docs):
                size = stream.write(encode_record(_DOC_ID.pack(doc_id) + ids))
                index.append((doc_id, offset, size))
                offset += size
                if offset >= file_bytes:
                    break
        with _open_atomic_output(store, path, f"{name}.index") as stream:
            stream.write(np.array(index, _INDEX_ENTRY_DTYPE).tobytes())
        n_tokens = (
            offset - _RECORD_OVERHEAD_BYTES * len(index)
        ) // encoder.id_type.itemsize
        yield pa.record_batch(
            [[name], [len(index)], [n_tokens]], schema=_FILE_SUMMARY_SCHEMA
        )


@contextmanager
def _open_atomic_output(
    store: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is renamed to ``name`` once the write succeeds."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    store.move(temp_path, f"{folder}/{name}")
