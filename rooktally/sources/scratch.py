"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rooktally.sources.folders import locate

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, a temporary folder of one machine
    would be out of the others' reach.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def _create_temp_folder() -> str:
    """Create a local temporary directory that is deleted at process exit, and return its URI."""
    folder = tempfile.mkdtemp(prefix="rooktally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def make_unique_name(purpose: str) -> str:
    """Return a directory or table name that is unique across runs, prefixed with ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in shared scratch storage."""
    return f"{_get_scratch_root(spark)}/{make_unique_name(purpose)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving partitioning and row order."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back. Row order is not preserved.

    This has slightly more setup overhead than a checkpoint, but the output is compressed, supports
    column pruning, and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return _stored_in(make_scratch_path(rows.sparkSession, "rows"), rows, partition_by)


def _stored_in(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class IterationCheckpointer:
    """Stores the intermediate results of an iterative job and cleans up superseded ones."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as in :func:`checkpoint` and track the result for cleanup."""
        stored_df = checkpoint(rows)
        folder = (
            stored_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self._made.append((stored_df, folder))
        return stored_df

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as in :func:`materialize` and track the result for cleanup."""
        folder = make_scratch_path(rows.sparkSession, "step")
        stored_df = _stored_in(folder, rows)
        self._made.append((stored_df, folder))
        return stored_df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all results stored by this instance except ``retained_dfs``."""
        tracked_results, self._made = self._made, []
        for stored_df, folder in tracked_results:
            if any(stored_df is df for df in retained_dfs):
                self._made.append((stored_df, folder))
            else:
                file_system, path = locate(stored_df.sparkSession, folder)
                file_system.delete(path, True)


def store_with_metrics[Stored](
    store: Callable[[DataFrame], Stored], rows: DataFrame, /, **metrics: Column
) -> tuple[Stored, dict[str, Any]]:
    """Call ``store`` on ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes.

    Otherwise the files remain until their query plan is garbage collected, so a sequence of large
    queries needs enough disk space for their combined shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
