"""Aggregation, count and share queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.functions.ratios import format_percent, format_ratio
from rooktally.operators.aggregates import aggregate, count_by, count_categories
from rooktally.operators.shares import (
    with_group_total,
    with_share_of_group,
    with_share_of_total,
)
from rooktally.plans import sql_parts as sql
from rooktally.sources.dataset import read_table


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum ``c2`` for each ``c0`` in ``tuples_a``."""
    return aggregate(read_table(spark, data_dir, "tuples_a"), "c2", "min", by=["c0"])


AGG_MIN_SQL = "SELECT c0, min(c2) AS min_c2 FROM tuples_a GROUP BY c0"


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's peak rating as White."""
    return aggregate(
        read_table(spark, data_dir, "games"), "white_elo", "max", by=["white"]
    )


AGG_MAX_SQL = "SELECT white, max(white_elo) AS max_white_elo FROM games GROUP BY white"


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of ``c3`` for each ``c1`` in ``tuples_a``."""
    return aggregate(read_table(spark, data_dir, "tuples_a"), "c3", "sum", by=["c1"])


AGG_SUM_SQL = "SELECT c1, sum(c3)::BIGINT AS sum_c3 FROM tuples_a GROUP BY c1"


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer mean of ``c3`` for each ``c0`` in ``tuples_a``."""
    return aggregate(read_table(spark, data_dir, "tuples_a"), "c3", "avg", by=["c0"])


AGG_AVG_SQL = (
    "SELECT c0, (sum(c3) // count(c3))::INT AS avg_c3 FROM tuples_a GROUP BY c0"
)


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all games and games with a non-null ``ply_count`` for each time control."""
    games = read_table(spark, data_dir, "games")
    return aggregate(games, "ply_count", "count", by=["time_control"], count_rows=True)


AGG_COUNT_SQL = """
SELECT time_control, count(*) AS row_count, count(ply_count) AS count_ply_count
FROM games GROUP BY time_control
"""


def agg_string_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players with a non-null ``about`` field for each country."""
    return aggregate(
        read_table(spark, data_dir, "players"), "about", "count", by=["country"]
    )


AGG_STRING_COUNT_SQL = (
    "SELECT country, count(about) AS count_about FROM players GROUP BY country"
)


def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global min, max, sum, average and count of ``c3`` in ``tuples_a``."""
    df = read_table(spark, data_dir, "tuples_a")
    return aggregate(df, "c3", "min", "max", "sum", "avg", "count")


AGG_GLOBAL_SQL = """
SELECT min(c3) AS min_c3, max(c3) AS max_c3, sum(c3)::BIGINT AS sum_c3,
    (sum(c3) // nullif(count(c3), 0))::INT AS avg_c3, count(c3) AS count_c3
FROM tuples_a
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by White player and result."""
    return count_by(read_table(spark, data_dir, "games"), ["white", "result"], "games")


COUNT_BY_KEY_SQL = (
    "SELECT white, result, count(*) AS games FROM games GROUP BY white, result"
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, idle and closed accounts by country, with one column per status."""
    columns = {status: status for status in ("active", "idle", "closed")}
    return count_categories(
        read_table(spark, data_dir, "players"), ["country"], "status", columns
    )


CATEGORY_COUNTS_SQL = """
SELECT country, count(*) FILTER (status = 'active') AS active,
    count(*) FILTER (status = 'idle') AS idle, count(*) FILTER (status = 'closed') AS closed
FROM players GROUP BY country
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each White player's share of all games."""
    counts = count_by(read_table(spark, data_dir, "games"), ["white"], "games")
    return with_share_of_total(counts, "games")


SHARE_OF_TOTAL_SQL = """
SELECT white, count(*) AS games, count(*) / sum(count(*)) OVER () AS share FROM games GROUP BY white
"""


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's share of a White player's games."""
    return with_share_of_group(count_by_key(spark, data_dir), ["white"], "games")


SHARE_WITHIN_GROUP_SQL = f"""
SELECT *, games / sum(games) OVER (PARTITION BY white) AS share FROM ({COUNT_BY_KEY_SQL})
"""


def format_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each result's share of a White player's games as a report ratio and percentage."""
    totals = with_group_total(
        count_by_key(spark, data_dir), ["white"], "games", "total"
    )
    games, total = F.col("games"), F.col("total")
    return totals.withColumns(
        {
            "share_text": format_ratio(games, total),
            "percent_text": format_percent(games, total),
        }
    )


FORMAT_RATIOS_SQL = f"""
SELECT *, {sql.format_ratio_expr("games", "total")} AS share_text,
    {sql.format_ratio_expr("games", "total", 100)} || '%' AS percent_text
FROM (SELECT *, sum(games) OVER (PARTITION BY white)::BIGINT AS total FROM ({COUNT_BY_KEY_SQL}))
"""
