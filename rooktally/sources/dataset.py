"""Dataset schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line string"
_TUPLES_SCHEMA = "c0 bigint, c1 int, c2 int, c3 int"
_RANGE_TABLE_SCHEMA = "row_id bigint, k bigint, v int"

SCHEMAS = {
    "pgn_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content string",
    "games": (
        "game_no bigint, event string, white string, black string, white_elo int, black_elo int, "
        "white_is_comp string, black_is_comp string, time_control string, "
        "played_at timestamp_ntz, eco string, ply_count int, result string, moves string, "
        "loaded_at timestamp_ntz"
    ),
    "players": (
        "handle string, country string, rating int, status string, joined_at timestamp_ntz, "
        "about string"
    ),
    "text_lines": _LINES_SCHEMA,
    "int_lines": _LINES_SCHEMA,
    "roster_lines": _LINES_SCHEMA,
    "tuples_a": _TUPLES_SCHEMA,
    "tuples_b": _TUPLES_SCHEMA,
    "tuples_low": _RANGE_TABLE_SCHEMA,
    "tuples_high": _RANGE_TABLE_SCHEMA,
    "openings": "eco string, family string, opening_name string, plies string",
    "rating_bands": "band_id bigint, band_name string, min_elo int",
    "search_terms": "term_id bigint, term string",
    "watch_terms": "term_id bigint, term string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in the dataset directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
