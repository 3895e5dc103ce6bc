"""Linear combinations of columns, for applying fitted coefficients inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
