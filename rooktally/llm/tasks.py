"""Helpers for running this package's NumPy code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import rooktally
from rooktally.sources.folders import write_bytes
from rooktally.sources.scratch import make_scratch_path

# Processing a slice uses tens of times its size in memory, and is fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 8_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "rooktally-tasks.zip"
_ship_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to the executors, and limit the Arrow batch size unless already configured.

    With Spark's default limit, a batch of texts can use several times 64 MB of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and ship the package once. If it runs from an archive, it has already been shipped."""
    package_dir = Path(rooktally.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{make_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, without splitting any text."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice, returning one value per text.

    The first column must hold the texts. Any other columns are sliced at the same boundaries.
    """
    prepare_executors(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = (
            [column[chunk] for column in columns]
            for chunk in iter_text_slices(columns[0])
        )
        return pa.chunked_array(
            list(starmap(func, slices)), return_type
        ).combine_chunks()

    return F.arrow_udf(apply_to_slices, from_arrow_type(return_type))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[list]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over the Arrow batches of ``df``. It yields batches as lists of columns."""
    prepare_executors(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(columns, schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once."""
    return unpack_row_struct(
        df.select(F.struct("*").alias("row"), struct_col.alias("added"))
    )


def unpack_row_struct(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct into columns, overwriting or appending the fields of ``added``.

    Operators nest their input in ``row`` to avoid name collisions with their intermediate columns.
    ``added`` is evaluated once, even if the result is later filtered on its fields.
    """
    merged = F.col("row")
    for name in df.schema["added"].dataType.names:
        merged = merged.withField(name, F.col("added")[name])
    evaluated_once = df.select("row", F.explode(F.array("added")).alias("added"))
    return evaluated_once.select(merged.alias("row")).select("row.*")
