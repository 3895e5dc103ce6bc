"""Totals and shares of counts.

A window would move an entire group, or the entire table, into one task. Instead, totals are
aggregated separately and joined back. This references the input twice, so pass either a
materialized DataFrame or the result of a grouped count, whose shuffle Spark can reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_share_of_total(
    df: DataFrame, count_col: str, output_col: str = "share"
) -> DataFrame:
    """Add each row's ``count_col`` as a fraction of the grand total."""
    return df.withColumn(
        output_col, F.try_divide(count_col, df.agg(F.sum(count_col)).scalar())
    )


def with_group_total(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    output_col: str,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``count_col`` over each row's group. Null keys form their own group.

    If ``df`` is a subset, such as the top rows per group, pass the full dataset to sum as
    ``whole``. The totals are attached with a join, so AQE can split skewed groups.
    """
    join_keys = [f"_group_{i}" for i in range(len(group_cols))]
    totals_df = (
        (df if whole is None else whole)
        .groupBy(*group_cols)
        .agg(F.sum(count_col))
        .toDF(*join_keys, output_col)
    )
    conditions = [
        F.col(column).eqNullSafe(F.col(key))
        for column, key in zip(group_cols, join_keys)
    ]
    return df.join(totals_df, conditions).drop(*join_keys)


def with_share_of_group(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    output_col: str = "share",
    whole: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``count_col`` as a fraction of the total from :func:`with_group_total`."""
    totals_df = with_group_total(df, group_cols, count_col, output_col, whole)
    return totals_df.withColumn(output_col, F.try_divide(count_col, output_col))
