"""Test helpers for order-insensitive result comparison and query plan inspection."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.graphs import links
from rooktally.operators import inequality, skew

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame) -> list:
    """Collect the values of the first column, in row order."""
    return [row[0] for row in df.collect()]


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = values(df.groupBy(F.spark_partition_id()).count().select("count"))
    return max(sizes) / sum(sizes)


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the dataset in DuckDB and return its rows."""
    with open_dataset(data_dir) as connection:
        return connection.sql(statement).fetchall()


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files, preserving their line endings, and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_output_text(output_dir: Path | str) -> str:
    """Concatenate the text of a job's part files in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    )


def make_pgn_game(
    white: str, black: str, result: str, plies: int | str = 40, **tags: str
) -> str:
    """Build a synthetic game in Portable Game Notation."""
    tags = {"Event": "Club night", "White": white, "Black": black, **tags}
    tags |= {"PlyCount": plies, "Result": result}
    header = "".join(f'[{name} "{value}"]\n' for name, value in tags.items())
    return f"{header}\n1. e4 e5 {{White gives up}} {result}\n\n"


def _to_sorted_tuples(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the schema and rows of ``statement`` run in DuckDB."""
    with open_dataset(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive execution may not have finalized yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def run_and_get_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan."""
    df.collect()
    return get_executed_plan(df)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def treated_as_large(spark: SparkSession):
    """Force large-input code paths on small data: many partitions, no broadcast, salted keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(skew, "MIN_PIECE_ROWS", 5)
        patch.setattr(skew, "SAMPLE_FRACTION", 0.5)
        patch.setattr(inequality, "CELL_PAIRS", 50)
        patch.setattr(links, "LINKS_PER_TASK", 20)
        yield
