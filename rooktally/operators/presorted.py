"""Bucketed, sorted tables that can be joined repeatedly without a shuffle.

Rows are bucketed and sorted by join key. A single task reads an entire bucket, so rows with hot
keys are stored in a separate partition that is read in parallel as plain Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.operators.sizing import get_shuffle_partitions
from rooktally.operators.skew import find_hot_keys, compute_salt

_IS_HOT_COLUMN = "is_hot_key"


@dataclass(frozen=True)
class PresortedTable:
    """A catalog table written to ``folder`` by :func:`store_presorted`."""

    spark: SparkSession
    name: str
    folder: str

    def ordinary_rows(self) -> DataFrame:
        """Return the rows with non-hot keys, already partitioned by key."""
        return (
            self.spark.table(self.name)
            .where(F.col(_IS_HOT_COLUMN) == 0)
            .drop(_IS_HOT_COLUMN)
        )

    def hot_rows(self) -> DataFrame:
        """Return the rows with hot keys, read as plain Parquet to bypass bucketing."""
        df = self.spark.read.schema(self.spark.table(self.name).schema).parquet(
            self.folder
        )
        return df.where(F.col(_IS_HOT_COLUMN) == 1).drop(_IS_HOT_COLUMN)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.ordinary_rows().union(self.hot_rows())


def store_presorted(
    tables: Mapping[str, DataFrame],
    key: str,
    base_path: str,
    num_buckets: int | None = None,
) -> list[PresortedTable]:
    """Save ``tables`` under the given names, bucketed by ``key`` and sorted ascending per file.

    A key that is hot in any table is treated as hot in all of them, so equal keys always end up in
    corresponding partitions.
    """
    spark = next(iter(tables.values())).sparkSession
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    salt_counts = [find_hot_keys(df, key).piece_count(key) for df in tables.values()]
    is_hot = F.greatest(F.lit(1), *salt_counts) > 1

    saved_tables = []
    for name, df in tables.items():
        # Send each bucket's non-hot rows to a single task so they are written as one file.
        partition_id = F.when(is_hot, compute_salt(df, num_buckets)).otherwise(
            F.pmod(F.hash(key), F.lit(num_buckets))
        )
        table = PresortedTable(spark, name, f"{base_path}/{name}")
        (
            df.withColumns({_IS_HOT_COLUMN: is_hot.cast("int"), "_task": partition_id})
            .repartitionById(num_buckets, "_task")
            .drop("_task")
            .write.partitionBy(_IS_HOT_COLUMN)
            .bucketBy(num_buckets, key)
            .sortBy(key)
            .saveAsTable(name, format="parquet", path=table.folder)
        )
        saved_tables.append(table)
    return saved_tables


def combine_by_key(
    left: PresortedTable,
    right: PresortedTable,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``combine``, any join or aggregation on the key, to tables that were stored together.

    It runs once on the non-hot keys, which need no shuffle, and once on the hot keys. The two
    results are unioned.
    """
    non_hot_df = combine(left.ordinary_rows(), right.ordinary_rows())
    return non_hot_df.union(combine(left.hot_rows(), right.hot_rows()))
