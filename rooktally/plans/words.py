"""Tokenization and word frequency queries on ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooktally.operators import words
from rooktally.operators.sizing import spread
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into one row per word, with the word's position in the line."""
    return words.split_words(_read_text_lines(spark, data_dir), keep=["line_id"])


TOKENIZE_SQL = r"""
SELECT line_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM text_lines)
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(_read_text_lines(spark, data_dir))


WORD_COUNT_SQL = f"WITH {sql.WORDS_CTE} SELECT word, count(*) AS occurrences FROM words GROUP BY word"


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with each word's percentage of total occurrences."""
    return words.rank_words(_read_text_lines(spark, data_dir))


WORD_FREQUENCY_RANKING_SQL = f"""
SELECT row_number() OVER ranking AS position, word, occurrences,
    100 * occurrences / sum(occurrences) OVER () AS percent,
    100 * sum(occurrences) OVER ranking / sum(occurrences) OVER () AS cumulative_percent
FROM ({WORD_COUNT_SQL})
WINDOW ranking AS (ORDER BY occurrences DESC, word)
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file, with their share of its word count."""
    return words.top_words(_read_text_lines(spark, data_dir), per="file_name", count=10)


TOP_WORDS_PER_FILE_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT file_name, word,
    row_number() OVER (PARTITION BY file_name ORDER BY occurrences DESC, word)::INT AS position,
    occurrences, occurrences / sum(occurrences) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, word, count(*) AS occurrences FROM words GROUP BY ALL)
QUALIFY position <= 10
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words at a 0.1% support threshold, with approximate counts."""
    return words.frequent_words(
        _read_text_lines(spark, data_dir), support=1 / 1000, error=1 / 4000
    )
