"""Size checks for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20
MAX_LOOP_BROADCAST_BYTES = 128 << 10

# A Parquet row group is read by a single task. These are the minimum input size that justifies a
# separate task, and the input size at which a task is guaranteed to get a row group.
_MIN_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 64 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for scans, an overestimate otherwise."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def under_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def choose_iterative_join_hint(df: DataFrame) -> str | None:
    """Return the shuffle join hint for a DataFrame joined in every iteration, or ``None`` if tiny.

    Every broadcast passes through the driver. Spark's threshold is meant for a one-off broadcast,
    and would let a loop send its entire state through the driver on each iteration.
    """
    is_tiny = estimate_size_bytes(df) <= MAX_LOOP_BROADCAST_BYTES
    return None if is_tiny and under_broadcast_threshold(df) else "merge"


def is_broadcastable(
    rows: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Return whether ``rows`` is measured to be small enough to broadcast.

    The optimizer's estimate rejects large inputs without a scan. It cannot confirm that an input is
    small, because compressed files may expand a thousandfold, so the remaining inputs are counted
    and measured as JSON.
    """
    if estimate_size_bytes(rows) > max_bytes:
        return False
    row_count, size_bytes = rows.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return row_count <= max_rows and (size_bytes or 0) <= max_bytes


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has too few row groups to use all cores.

    Use before expensive per-row work, such as parsing. Large inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    target_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    scan_parallelism = max(len(rows.inputFiles()), size_bytes // _ROW_GROUP_BYTES, 1)
    return (
        rows.repartition(target_partitions)
        if target_partitions >= 2 * scan_parallelism
        else rows
    )
