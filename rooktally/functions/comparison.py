"""The six comparison operators used in filter predicates and join conditions."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
OPERATORS = (*_COMPARISON_OPERATORS, "like")

_COMPARABLE_TYPE_GROUPS = (
    NumericType,
    StringType,
    (DateType, TimestampType, TimestampNTZType),
)


def resolve_operator(left_type: DataType, op: str, right_type: DataType) -> str:
    """Validate ``op`` for the operand types, resolving ``like`` to ``=`` for non-string types.

    Raises:
        ValueError: the operator is unknown.
        TypeError: the types are incompatible, such as a string and a number. Spark would
            implicitly cast one side and silently change the semantics.
    """
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}; use one of {', '.join(OPERATORS)}")
    is_comparable = any(
        isinstance(left_type, group) and isinstance(right_type, group)
        for group in _COMPARABLE_TYPE_GROUPS
    )
    if left_type != right_type and not is_comparable:
        raise TypeError(
            f"cannot compare {left_type.simpleString()} with {right_type.simpleString()}"
        )
    return "=" if op == "like" and not isinstance(left_type, StringType) else op


def compare(left: Column, op: str, right: Column) -> Column:
    """Apply an operator from :func:`resolve_operator`. ``like`` is a substring match, no wildcards."""
    return (
        left.contains(right) if op == "like" else _COMPARISON_OPERATORS[op](left, right)
    )
