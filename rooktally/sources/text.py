"""Text file I/O for plain lines, delimited rows and key-count pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rooktally.columns import get_column
from rooktally.sources.folders import replacing

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, folder: str, skip_empty: bool = False) -> DataFrame:
    """Read the text files in ``folder`` as ``(file_name, line)`` rows.

    Lines end with LF, CR or CRLF. Large files are split across multiple tasks.
    """
    lines = spark.read.text(folder).select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    return lines.where(F.col("line") != "") if skip_empty else lines


def write_lines(rows: DataFrame, line: Column, folder: str) -> None:
    """Write ``line`` for each row as text, in row order, replacing the output in ``folder``."""
    with replacing(rows.sparkSession, folder) as staging_path:
        rows.select(line).write.text(staging_path)


def format_row(
    rows: DataFrame, separator: str = " ", null_text: str = "null"
) -> Column:
    """Join a row's values without quoting or trailing separator. See :func:`require_single_line`."""
    values = []
    for field in rows.schema:
        text = get_column(rows, field.name).cast("string")
        values.append(
            text
            if isinstance(field.dataType, NumericType)
            else require_single_line(text)
        )
    return F.array_join(F.array(*values), separator, null_replacement=null_text)


def require_single_line(text: Column) -> Column:
    """Return ``text``, failing the job if it has LF or CR, which would read back as two lines."""
    message = F.concat(
        F.lit("a value with a line end cannot be written as text: "), text
    )
    return F.when(
        text.contains("\n") | text.contains("\r"), F.raise_error(message)
    ).otherwise(text)


def escape_leading_bom(text: Column) -> Column:
    """Prepend a newline to text that starts with U+FEFF, so that it reads back unchanged.

    At the start of a file, readers would interpret that character as a byte order mark.
    """
    return F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)


def format_count_line(key: Column, count: Column) -> Column:
    """Format a tab-separated key and count. The key may contain tabs but not line breaks."""
    return F.concat_ws(
        "\t", escape_leading_bom(require_single_line(key)), count.cast("string")
    )


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the :func:`format_count_line` output in ``folder`` into ``(key, count)`` rows."""
    line = F.col("line")
    digits = F.substring_index(line, "\t", -1)
    key = F.left(line, F.length(line) - F.length(digits) - 1)
    lines = read_lines(spark, folder, skip_empty=True)
    return lines.select(key.alias("key"), digits.cast("bigint").alias("count"))
