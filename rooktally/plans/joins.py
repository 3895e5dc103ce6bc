"""Equality, inequality and substring join queries, covering join strategies and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.columns import prefix_columns
from rooktally.operators.inequality import summarize_matches
from rooktally.operators.join_size import count_matches, estimate_matches
from rooktally.operators.joins import join
from rooktally.operators.ordering import RunningAggregate
from rooktally.operators.presorted import combine_by_key, store_presorted
from rooktally.operators.relational import union_with_label
from rooktally.operators.sizing import spread
from rooktally.operators.skew import look_up
from rooktally.operators.words import split_words
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table
from rooktally.sources.scratch import materialize, make_scratch_path, make_unique_name


def _read_tuple_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tuples_a"), read_table(
        spark, data_dir, "tuples_b"
    )


def _join_tuple_tables(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    left, right = _read_tuple_tables(spark, data_dir)
    return join(
        prefix_columns(left, "a"), prefix_columns(right, "b"), 0, "=", 0, strategy
    )


def join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ``tuples_a`` and ``tuples_b`` on ``c0``."""
    return _join_tuple_tables(spark, data_dir, "auto")


JOIN_EQUI_SQL = """
SELECT * FROM tuples_a a(a_c0, a_c1, a_c2, a_c3) JOIN tuples_b b(b_c0, b_c1, b_c2, b_c3)
ON a_c0 = b_c0
"""


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`join_equi` as a sort-merge join."""
    return _join_tuple_tables(spark, data_dir, "merge")


JOIN_SORT_MERGE_SQL = JOIN_EQUI_SQL


def join_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`join_equi` as a shuffle hash join."""
    return _join_tuple_tables(spark, data_dir, "hash")


JOIN_HASH_SQL = JOIN_EQUI_SQL


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player to every rating band whose minimum rating they meet."""
    players = read_table(spark, data_dir, "players").select("handle", "rating")
    return join(
        players, read_table(spark, data_dir, "rating_bands"), "rating", ">=", "min_elo"
    )


JOIN_THETA_SQL = """
SELECT handle, rating, rating_bands.* FROM players JOIN rating_bands ON rating >= min_elo
"""


def _join_higher_rating_bands(
    spark: SparkSession, data_dir: str, strategy: str
) -> DataFrame:
    games = read_table(spark, data_dir, "games").select("game_no", "white_elo")
    bands = read_table(spark, data_dir, "rating_bands")
    return join(games, bands, "white_elo", "<", "min_elo", strategy)


def join_nested_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to the rating bands above White's rating with a broadcast nested loop join."""
    return _join_higher_rating_bands(spark, data_dir, "broadcast")


JOIN_NESTED_LOOP_SQL = """
SELECT game_no, white_elo, rating_bands.* FROM games JOIN rating_bands ON white_elo < min_elo
"""


def join_block_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`join_nested_loop` as a block nested loop join, intended for two large tables."""
    return _join_higher_rating_bands(spark, data_dir, "block")


JOIN_BLOCK_LOOP_SQL = JOIN_NESTED_LOOP_SQL


def join_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ``tuples_low`` row to every ``tuples_high`` row with a smaller key."""
    low, high = (
        read_table(spark, data_dir, f"tuples_{name}") for name in ("low", "high")
    )
    return join(
        prefix_columns(low, "low"),
        prefix_columns(high, "high"),
        "low_k",
        ">",
        "high_k",
        "block",
    )


JOIN_RANGE_OVERLAP_SQL = """
SELECT * FROM tuples_low low(low_row_id, low_k, low_v)
JOIN tuples_high high(high_row_id, high_k, high_v) ON low_k > high_k
"""


def join_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each text line to every search term it contains."""
    lines = spread(read_table(spark, data_dir, "text_lines")).select("line_id", "line")
    matches = join(
        lines, read_table(spark, data_dir, "search_terms"), "line", "like", "term"
    )
    return matches.select("line_id", "term_id", "term")


JOIN_CONTAINS_SQL = """
SELECT line_id, term_id, term FROM text_lines JOIN search_terms ON contains(line, term)
"""


def join_contains_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct word to every other word it contains. Both sides can be large."""
    lines = spread(read_table(spark, data_dir, "text_lines"))
    vocabulary = materialize(split_words(lines).select("word").distinct())
    pairs = join(vocabulary, vocabulary.toDF("part"), "word", "like", "part", "block")
    return pairs.where(F.col("word") != F.col("part"))


JOIN_CONTAINS_LARGE_SQL = f"""
WITH {sql.WORDS_CTE}, vocabulary AS (SELECT DISTINCT word FROM words)
SELECT word, part FROM vocabulary JOIN vocabulary parts(part) ON contains(word, part)
WHERE word <> part
"""


def join_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each text line to every watch term it contains. The term list scales with the text."""
    lines = spread(read_table(spark, data_dir, "text_lines")).select("line_id", "line")
    matches = join(
        lines,
        read_table(spark, data_dir, "watch_terms"),
        "line",
        "like",
        "term",
        "block",
    )
    return matches.select("line_id", "term_id", "term")


JOIN_WATCH_TERMS_SQL = """
SELECT line_id, term_id, term FROM text_lines JOIN watch_terms ON contains(line, term)
"""


def join_small_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to its opening family and name."""
    games = read_table(spark, data_dir, "games").select("game_no", "result", "eco")
    return join(
        games, read_table(spark, data_dir, "openings"), "eco", "=", "eco"
    ).select("game_no", "result", "eco", "family", "opening_name")


JOIN_SMALL_LOOKUP_SQL = """
SELECT game_no, result, eco, family, opening_name FROM games JOIN openings USING (eco)
"""


def join_string_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to its White player's profile."""
    games = read_table(spark, data_dir, "games").select("game_no", "white", "white_elo")
    profiles = read_table(spark, data_dir, "players").select(
        "handle", "country", "rating"
    )
    return join(games, profiles, "white", "=", "handle")


JOIN_STRING_KEYS_SQL = """
SELECT game_no, white, white_elo, handle, country, rating FROM games JOIN players ON white = handle
"""


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to both players' countries and its opening family."""
    game_columns = ["game_no", "white", "black", "result"]
    games = read_table(spark, data_dir, "games").select(*game_columns, "eco")
    countries = read_table(spark, data_dir, "players").select("handle", "country")
    families = read_table(spark, data_dir, "openings").select("eco", "family")
    joined = look_up(games, "eco", families)
    for color in ("white", "black"):
        joined = look_up(
            joined, color, prefix_columns(countries, color), sample_from=games
        )
    return joined.select(*game_columns, "white_country", "black_country", "family")


JOIN_CHAIN_SQL = """
SELECT game_no, white, black, result, w.country AS white_country, b.country AS black_country, family
FROM games JOIN players w ON white = w.handle JOIN players b ON black = b.handle
JOIN openings USING (eco)
"""


def join_theta_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``tuples_a`` row, aggregate all ``tuples_b`` rows with a smaller ``c3``."""
    left, right = _read_tuple_tables(spark, data_dir)
    aggregates = {
        f"{function}_b_c2": RunningAggregate(function, "c2")
        for function in ("sum", "min", "max")
    }
    probe_rows = prefix_columns(left.select("c0", "c3"), "a")
    return summarize_matches(probe_rows, right, "a_c3", ">", "c3", aggregates)


JOIN_THETA_LARGE_SQL = """
WITH up_to AS (
    SELECT DISTINCT c3, count(*) OVER w AS matches, sum(c2) OVER w::BIGINT AS sum_b_c2,
        min(c2) OVER w AS min_b_c2, max(c2) OVER w AS max_b_c2
    FROM tuples_b WINDOW w AS (ORDER BY c3))
SELECT a.c0 AS a_c0, a.c3 AS a_c3, matches, sum_b_c2, min_b_c2, max_b_c2
FROM tuples_a a ASOF JOIN up_to ON a.c3 > up_to.c3
"""


def join_presorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both tables sorted by join key, then count and sum the joined rows for each key."""
    tables = {
        make_unique_name("tuples_by_c0"): df
        for df in _read_tuple_tables(spark, data_dir)
    }
    left, right = store_presorted(tables, "c0", make_scratch_path(spark, "presorted"))
    return combine_by_key(left, right, _aggregate_pair_totals)


def _aggregate_pair_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute per-key join totals, pre-aggregating each side to avoid materializing the pairs."""
    left, right = (
        df.groupBy("c0").agg(
            F.count("*").alias(f"{prefix}_rows"), F.sum("c2").alias(f"{prefix}_sum")
        )
        for prefix, df in (("a", left), ("b", right))
    )
    return left.join(right.hint("merge"), "c0").select(
        "c0",
        (F.col("a_rows") * F.col("b_rows")).alias("pairs"),
        (F.col("a_sum") * F.col("b_rows")).alias("sum_a_c2"),
        (F.col("b_sum") * F.col("a_rows")).alias("sum_b_c2"),
    )


JOIN_PRESORTED_SQL = """
SELECT c0, count(*) AS pairs, sum(a.c2)::BIGINT AS sum_a_c2, sum(b.c2)::BIGINT AS sum_b_c2
FROM tuples_a a JOIN tuples_b b USING (c0) GROUP BY c0
"""


def join_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching and candidate row pairs for each comparison operator on ``c0`` and ``c1``."""
    left, right = _read_tuple_tables(spark, data_dir)
    counts = {key: count_matches(left, right, key, key) for key in ("c0", "c1")}
    return union_with_label(counts, "join_column").withColumns(
        {name: F.col(name).cast("bigint") for name in ("matches", "candidate_pairs")}
    )


JOIN_MATCH_COUNT_SQL = " UNION ALL ".join(f"""
SELECT '{key}' AS join_column, '{op}' AS op, count(*) AS matches,
    (SELECT count(*) FROM tuples_a) * (SELECT count(*) FROM tuples_b) AS candidate_pairs
FROM tuples_a a JOIN tuples_b b ON a.{key} {op} b.{key}
""" for key in ("c0", "c1") for op in ("=", ">", ">=", "<", "<="))


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of an equi-join on each of ``c0``, ``c1`` and ``c2``."""
    left, right = _read_tuple_tables(spark, data_dir)
    input_row_count = left.union(right).count()
    join_keys = ("c0", "c1", "c2")
    estimates = {
        key: estimate_matches(left, right, key, key, input_row_count)
        for key in join_keys
    }
    approx_matches = F.col("approx_matches").cast("bigint")
    return union_with_label(estimates, "join_column").select(
        "join_column", approx_matches
    )
