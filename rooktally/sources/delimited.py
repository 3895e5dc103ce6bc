"""Parse headerless, unquoted comma-separated text against a declared schema.

Spark's CSV reader is too permissive for these loads and does not report why it rejects a line, so
fields are split and validated with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rooktally.columns import select_with_pushdown_barrier
from rooktally.functions.strings import clip, strict_integer, trim_blanks
from rooktally.sources.tables import REFUSAL

_SPARK_TYPES = {"int": IntegerType(), "string": StringType()}


def build_schema(
    column_count: int,
    types: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> StructType:
    """Build the schema for a load. Columns default to integers named ``c0``, ``c1`` and so on.

    ``types`` specifies ``int`` or ``string`` (case-insensitive) for each column.
    """
    if column_count < 1:
        raise ValueError("a table needs at least one column")
    types = (
        ["int"] * column_count if types is None else [dtype.lower() for dtype in types]
    )
    names = [f"c{i}" for i in range(column_count)] if names is None else names
    if len(types) != column_count or len(names) != column_count:
        raise ValueError(
            f"expected a type and a name for each of the {column_count} columns"
        )
    if unknown_types := [dtype for dtype in types if dtype not in _SPARK_TYPES]:
        raise ValueError(f"unknown column types {unknown_types}; use int or string")
    return StructType(
        [StructField(name, _SPARK_TYPES[dtype]) for name, dtype in zip(names, types)]
    )


def split_lines(df: DataFrame) -> DataFrame:
    """Split each ``line`` value into rows on LF or CR, with the 0-based position in ``place``."""
    other_columns = [name for name in df.columns if name != "line"]
    return df.select(
        *other_columns, F.posexplode(F.split("line", "[\r\n]")).alias("place", "line")
    )


@dataclass(frozen=True)
class DelimitedLines:
    """Parse and validate non-empty ``line`` values, accepting or rejecting each as a whole.

    Fields are trimmed of characters up to U+0020. Integers must be an optional sign followed by
    ASCII digits and fit in 32 bits. Strings are truncated to the maximum stored length. An empty
    string field is parsed as the empty string and rejected only in ``required`` columns.
    """

    lines: DataFrame
    schema: StructType
    required: Sequence[str] = ()

    def accepted(self, *source_columns: str) -> DataFrame:
        """Return the valid rows, with any ``source_columns`` followed by the typed columns."""
        parsed_df = self._parse(source_columns)
        complete_df = parsed_df.where(F.col("_field_count") == len(self.schema))
        valid_df = complete_df.dropna(subset=self._value_names).drop("_field_count")
        return valid_df.toDF(*source_columns, *self.schema.names)

    def rejected(self) -> DataFrame:
        """Return the rejected lines with all source columns, plus ``reason`` and ``bad_field``.

        ``reason`` is ``field_count``, which takes precedence, ``bad_int`` or ``empty_field``. For
        the last two, ``bad_field`` is the 0-based index of the first invalid field.
        """
        error = self._fault()
        rejected_df = self._parse(self.lines.columns).where(error["reason"].isNotNull())
        return rejected_df.select(
            *self.lines.columns, *[error[name].alias(name) for name in error]
        )

    def judged(self) -> DataFrame:
        """Return each line's typed columns and ``REFUSAL``: its :meth:`rejected` row, or null."""
        error = self._fault()
        rejection = F.struct(
            *self.lines.columns, *[error[name].alias(name) for name in error]
        )
        columns = [*self._value_names, F.when(error["reason"].isNotNull(), rejection)]
        return (
            self._parse(self.lines.columns)
            .select(*columns)
            .toDF(*self.schema.names, REFUSAL)
        )

    def _fault(self) -> dict[str, Column]:
        count_mismatch = F.col("_field_count") != len(self.schema)
        first_invalid_index = F.coalesce(
            *[
                F.when(F.col(name).isNull(), i)
                for i, name in enumerate(self._value_names)
            ]
        )
        reasons = [
            "empty_field" if _is_string_field(field) else "bad_int"
            for field in self.schema
        ]
        return {
            "reason": F.when(count_mismatch, "field_count").otherwise(
                F.get(F.lit(reasons), first_invalid_index)
            ),
            "bad_field": F.when(~count_mismatch, first_invalid_index),
        }

    @property
    def _value_names(self) -> list[str]:
        return [f"_value_{i}" for i in range(len(self.schema))]

    def _parse(self, source_columns: Sequence[str]) -> DataFrame:
        """Return ``source_columns``, the field count and values (null if missing or invalid)."""
        values = [
            self._value(field, F.get("_fields", i)).alias(name)
            for i, (field, name) in enumerate(zip(self.schema, self._value_names))
        ]
        split_df = self.lines.where(F.col("line") != "").withColumn(
            "_fields", F.split("line", ",")
        )
        return select_with_pushdown_barrier(
            split_df, *source_columns, F.size("_fields").alias("_field_count"), *values
        )

    def _value(self, field: StructField, raw_value: Column) -> Column:
        if not _is_string_field(field):
            return strict_integer(raw_value, padded=True)
        value = clip(trim_blanks(raw_value))
        return F.nullif(value, F.lit("")) if field.name in self.required else value


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
