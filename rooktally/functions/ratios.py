"""Integer division for means, and ratio formatting for the text reports.

Reports divide in 32-bit floats and round half-even to at most four decimals, so that 1/32 is
``0.0312`` and 1/160 is ``0.0063``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PLACES = 4


def truncating_divide(total: Column, count: Column) -> Column:
    """Divide the integers ``total / count``, truncating toward zero. Return null if count is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def format_ratio(numerator: Column, denominator: Column) -> Column:
    """Format ``numerator / denominator`` as a decimal string, such as ``0``, ``1`` or ``0.4``."""
    return _format_decimal(_float_divide(numerator, denominator))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format ``numerator / denominator`` as a percentage, such as ``40%`` or ``3.125%``."""
    percent = _float_divide(numerator, denominator) * F.lit(100).cast("float")
    return F.concat(_format_decimal(percent), F.lit("%"))


def _float_divide(numerator: Column, denominator: Column) -> Column:
    # Spark divides in double precision. Casting back to float gives the single-precision quotient.
    return (numerator.cast("float") / denominator.cast("float")).cast("float")


def _format_decimal(value: Column) -> Column:
    # A float times 10,000 is exact as a double, so scaling neither creates nor hides rounding ties.
    scaled = F.rint(value.cast("double") * 10**_DECIMAL_PLACES)
    fixed_point = (
        (scaled / 10**_DECIMAL_PLACES)
        .cast(f"decimal(18, {_DECIMAL_PLACES})")
        .cast("string")
    )
    return F.rtrim(F.rtrim(fixed_point, F.lit("0")), F.lit("."))
