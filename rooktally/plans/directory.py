"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooktally.plans import (
    aggregates,
    archives,
    changes,
    joins,
    loading,
    models,
    moves,
    networks,
    outcomes,
    players,
    relational,
    reports,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    *(relational, aggregates, joins, loading, changes, words),
    *(reports, archives, outcomes, players, moves, networks, models, streams),
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the ``<QUERY>_SQL`` statement for ``query``, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
