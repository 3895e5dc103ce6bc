"""Register tables in the session catalog and scan them with an optional alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooktally.columns import prefix_columns


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType | str
) -> None:
    """Create or replace the temporary view ``name`` over the Parquet data at ``path``."""
    spark.read.schema(schema).parquet(path).createOrReplaceTempView(name)


def scan(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a registered table. With an alias ``p``, the column ``x`` becomes ``p_x``."""
    if not spark.catalog.tableExists(name):
        raise LookupError(f"no table is registered as {name!r}")
    df = spark.table(name)
    return prefix_columns(df, alias) if alias else df
