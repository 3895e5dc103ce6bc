"""Folder utilities for any file system that Spark can write to.

This module never deletes data. Output is staged in a new folder and then committed, so an
interrupted job never corrupts the previous result and readers never see partial output.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves the same way on every node."""
    return locate(spark, path)[1].toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a ``pyarrow.fs`` URI, for tasks that open files directly."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder``: none if it is missing, or its own name for a file."""
    file_system, hadoop_path = locate(spark, folder)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Like :func:`list_child_names`, but exclude the hidden entries that Spark readers ignore."""
    return (
        name
        for name in list_child_names(spark, folder)
        if not name.startswith((".", "_"))
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_bytes(spark, path, b"")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = locate(spark, source)
    if not file_system.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def require_disjoint_folders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Raise ``ValueError`` if the input and output folders are equal or one contains the other."""
    outer, inner = sorted(
        qualify_path(spark, folder).rstrip("/") + "/"
        for folder in (input_folder, output_folder)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"the output {output_folder} overlaps the input {input_folder}"
        )


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    Previous output is backed up to a hidden sibling folder with the suffix ``.replaced``. Raises
    ``FileExistsError`` if ``folder`` exists and is neither committed output nor an empty folder.
    """
    folder = qualify_path(spark, folder)
    if not exists(spark, f"{folder}/{_COMMIT_MARKER}") and any(
        list_child_names(spark, folder)
    ):
        raise FileExistsError(f"{folder} holds something other than earlier output")
    parent, name = posixpath.split(folder)
    hidden_prefix = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
    yield f"{hidden_prefix}.partial"
    touch(spark, f"{hidden_prefix}.partial/{_COMMIT_MARKER}")
    if exists(spark, folder):
        _rename(spark, folder, f"{hidden_prefix}.replaced")
    _rename(spark, f"{hidden_prefix}.partial", folder)


class VersionLog:
    """A commit log for a folder, with one small JSON metadata file per version.

    Intended for state that cannot easily be recomputed. A version is committed by renaming its
    metadata file to the next version number, so a current version is always available. The latest
    version is found by binary search, without listing the folder. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known = 0

    def count(self) -> int:
        """Return the number of committed versions."""
        stride = 1
        while not self._is_free(self._known + stride):
            self._known, stride = self._known + stride, 2 * stride
        candidates = range(self._known + 1, self._known + stride)
        self._known += bisect_left(candidates, True, key=self._is_free)
        return self._known

    def latest(self) -> dict | None:
        """Return the latest version's metadata, or ``None`` if nothing has been committed."""
        version = self.count()
        return (
            json.loads(read_bytes(self._spark, self._note(version)))
            if version
            else None
        )

    def new_subfolder(self) -> str:
        """Return a unique relative data path for the next version, hidden from plain readers."""
        return f"_data/v{self.count() + 1:010d}-{uuid.uuid4().hex}"

    def commit(self, metadata: dict) -> None:
        """Commit ``metadata`` as the next version."""
        staging_path = f"{self._folder}/_versions/.{uuid.uuid4().hex}.partial"
        write_bytes(self._spark, staging_path, json.dumps(metadata).encode())
        _rename(self._spark, staging_path, self._note(self.count() + 1))

    def _note(self, number: int) -> str:
        return f"{self._folder}/_versions/{number:010d}.json"

    def _is_free(self, number: int) -> bool:
        return not exists(self._spark, self._note(number))
