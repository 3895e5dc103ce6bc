"""Job that counts the words in a folder of text files and writes the counts as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.operators.words import count_words
from rooktally.sources.folders import require_disjoint_folders
from rooktally.sources.text import (
    format_count_line,
    read_counts,
    read_lines,
    write_lines,
)


def write_word_counts(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write each distinct word in the input files and its count as a tab-separated line.

    Overwrites any previous output. Returns ``(word, occurrences)`` as written.
    """
    require_disjoint_folders(spark, input_folder, output_folder)
    counts = count_words(read_lines(spark, input_folder))
    write_lines(
        counts, format_count_line(F.col("word"), F.col("occurrences")), output_folder
    )
    return read_counts(spark, output_folder).toDF("word", "occurrences")
