"""Job that upserts profile updates into the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rooktally.jobs.loading import quarantine
from rooktally.operators.changes import get_latest_per_key, upsert
from rooktally.sources.delimited import DelimitedLines, build_schema, split_lines
from rooktally.sources.tables import StoredTable

ROSTER_COLUMN_NAMES = ("handle", "country", "rating", "about")
ROSTER_COLUMN_TYPES = ("string", "string", "int", "string")
ROSTER_SCHEMA = build_schema(
    len(ROSTER_COLUMN_NAMES), ROSTER_COLUMN_TYPES, ROSTER_COLUMN_NAMES
)


def upsert_roster(lines: DataFrame, players: StoredTable) -> None:
    """Upsert ``handle,country,rating,about`` lines into the ``players`` table, keyed by handle.

    ``lines`` has the columns ``line_id`` and ``line``. Only the latest valid line for each handle
    is applied, and new handles are inserted. Invalid lines, including those with an empty handle,
    go to the table's quarantine.
    """
    parsed = DelimitedLines(split_lines(lines), ROSTER_SCHEMA, required=("handle",))
    quarantine(players, parsed.rejected())
    order_columns = ["line_id", "place"]
    updates = get_latest_per_key(
        parsed.accepted(*order_columns), ["handle"], order_columns
    ).drop(*order_columns)
    upsert(players, updates, "handle")
