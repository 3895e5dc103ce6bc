"""Insert, delete and merge queries. Each modifies a fresh table copy, never the source dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.jobs.archives import merge_games
from rooktally.jobs.loading import export_rows
from rooktally.jobs.roster import upsert_roster
from rooktally.operators import changes
from rooktally.operators.relational import Predicate, union_with_label, where
from rooktally.operators.sizing import spread
from rooktally.operators.skew import look_up
from rooktally.plans import sql_parts as sql
from rooktally.plans.loading import ROSTER_ROWS
from rooktally.sources.archives import split_records
from rooktally.sources.catalog import scan
from rooktally.sources.dataset import read_table, get_table_path
from rooktally.sources.scratch import make_scratch_path
from rooktally.sources.tables import StoredTable


def _create_table_copy(
    spark: SparkSession, data_dir: str, source: str, name: str
) -> StoredTable:
    table = StoredTable.in_scratch(spark, name)
    table.replace(read_table(spark, data_dir, source))
    return table


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ``tuples_b`` rows with ``c2 >= 0`` to ``tuples_a`` and return summary metrics."""
    table = _create_table_copy(spark, data_dir, "tuples_a", "extended_tuples")
    new_rows = where(read_table(spark, data_dir, "tuples_b"), Predicate("c2", ">=", 0))
    inserted_count = changes.insert(table, new_rows)
    return scan(spark, table.name).agg(
        F.lit(inserted_count).cast("bigint").alias("inserted"),
        F.count("*").alias("rows_after"),
        _total("c2").alias("sum_c2"),
        _total("c3").alias("sum_c3"),
    )


INSERT_ROWS_SQL = """
SELECT count(*) FILTER (is_new) AS inserted, count(*) AS rows_after,
    coalesce(sum(c2), 0)::BIGINT AS sum_c2, coalesce(sum(c3), 0)::BIGINT AS sum_c3
FROM (SELECT *, false AS is_new FROM tuples_a UNION ALL SELECT *, true FROM tuples_b WHERE c2 >= 0)
"""


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete games with fewer than ten plies and return summary metrics."""
    table = _create_table_copy(spark, data_dir, "games", "longer_games")
    deleted_count = changes.delete_where(table, Predicate("ply_count", "<", 10))
    return scan(spark, table.name).agg(
        F.lit(deleted_count).cast("bigint").alias("deleted"),
        F.count("*").alias("rows_after"),
        F.count_if(F.col("ply_count").isNull()).alias("null_plies"),
        _total("ply_count").alias("sum_plies"),
    )


DELETE_ROWS_SQL = """
SELECT count(*) FILTER (ply_count < 10) AS deleted, count(*) - deleted AS rows_after,
    count(*) - count(ply_count) AS null_plies,
    coalesce(sum(ply_count) FILTER (ply_count >= 10), 0)::BIGINT AS sum_plies
FROM games
"""


def delete_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete games involving a closed account and return the remaining games."""
    table = _create_table_copy(spark, data_dir, "games", "open_account_games")
    closed_accounts = where(
        read_table(spark, data_dir, "players"), Predicate("status", "=", "closed")
    )
    changes.delete_matching(table, ["white", "black"], closed_accounts.select("handle"))
    return scan(spark, table.name).select(
        "game_no", "white", "black", "result", "loaded_at"
    )


DELETE_JOINED_ROWS_SQL = """
WITH closed AS (SELECT handle FROM players WHERE status = 'closed')
SELECT game_no, white, black, result, loaded_at
FROM games ANTI JOIN closed w ON white = w.handle ANTI JOIN closed b ON black = b.handle
"""


def delete_query_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete games under 50 plies involving a closed account and return the remaining games."""
    table = _create_table_copy(spark, data_dir, "games", "pruned_games")
    closed_accounts = where(
        read_table(spark, data_dir, "players"), Predicate("status", "=", "closed")
    )

    def find_games_to_delete(games: DataFrame) -> DataFrame:
        short_games = where(games, Predicate("ply_count", "<", 50))
        return changes.find_matching_rows(
            short_games, ["white", "black"], closed_accounts.select("handle")
        )

    changes.delete_by_query(table, find_games_to_delete)
    output_columns = ("game_no", "white", "black", "ply_count", "result", "loaded_at")
    return scan(spark, table.name).select(*output_columns)


DELETE_QUERY_ROWS_SQL = """
WITH closed AS (SELECT handle FROM players WHERE status = 'closed')
SELECT game_no, white, black, ply_count, result, loaded_at FROM games
WHERE (ply_count < 50 AND (white IN (FROM closed) OR black IN (FROM closed))) IS NOT true
"""


def change_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``tuples_a`` before and after inserting a saved query result and deleting rows."""
    target_table = StoredTable.in_scratch(spark, "own_tuples").adopt(
        get_table_path(data_dir, "tuples_a")
    )
    before = export_rows(
        scan(spark, target_table.name), make_scratch_path(spark, "dump")
    )

    output_dir = make_scratch_path(spark, "query_output")
    where(
        read_table(spark, data_dir, "tuples_b"), Predicate("c1", "<", 25)
    ).write.parquet(output_dir)
    source_table = StoredTable.in_scratch(spark, "saved_tuples").adopt(output_dir)
    changes.insert(target_table, scan(spark, source_table.name))
    changes.delete_where(target_table, Predicate("c2", "<", 0))
    after = export_rows(
        scan(spark, target_table.name), make_scratch_path(spark, "dump")
    )
    return union_with_label({"before": before, "after": after}, "stage").select(
        "stage", "line"
    )


CHANGE_EXISTING_TABLE_SQL = """
SELECT stage, concat_ws(' ', c0, c1, c2, c3) AS line FROM (
    SELECT 'before' AS stage, * FROM tuples_a
    UNION ALL SELECT 'after', * FROM tuples_a WHERE c2 >= 0
    UNION ALL SELECT 'after', * FROM tuples_b WHERE c2 >= 0 AND c1 < 25)
"""


def merge_archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archives into ``games``, labeling rows ``kept``, ``updated`` or ``inserted``."""
    table = _create_table_copy(spark, data_dir, "games", "merged_games")
    before = table.read()
    actions = merge_games(
        split_records(spread(read_table(spark, data_dir, "pgn_files"))), table
    )
    games = scan(spark, table.name).select("game_no", "white", "black", "result")
    # A merge never adds duplicates of a game_no, so pre-merge rows are enough to detect hot keys.
    labeled_games = look_up(games, "game_no", actions, "left", sample_from=before)
    return labeled_games.fillna("kept", "merge_action")


MERGE_ARCHIVE_GAMES_SQL = f"""
WITH {sql.TAGGED_RECORDS_CTE},
delivered AS (
    SELECT * FROM (SELECT *, {sql.parse_integer_expr("tags['GameNo']", "BIGINT")} AS game_no FROM tagged)
    WHERE game_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_no ORDER BY arrived_at DESC, file_id DESC, record_no DESC))
SELECT game_no, white, black, result, 'kept' AS merge_action
FROM games ANTI JOIN delivered USING (game_no)
UNION ALL
SELECT game_no, tags['White'], tags['Black'], tags['Result'],
    if(game_no IN (SELECT game_no FROM games), 'updated', 'inserted')
FROM delivered
"""


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the roster's profile updates into ``players`` and return the updated table."""
    table = _create_table_copy(spark, data_dir, "players", "updated_players")
    upsert_roster(spread(read_table(spark, data_dir, "roster_lines")), table)
    return scan(spark, table.name)


UPSERT_PLAYERS_SQL = f"""
WITH {ROSTER_ROWS},
updates AS (
    SELECT * FROM roster WHERE handle <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY handle ORDER BY line_id DESC, place DESC))
SELECT handle, coalesce(u.country, p.country) AS country, coalesce(u.rating, p.rating) AS rating,
    status, joined_at, coalesce(u.about, p.about) AS about
FROM players p FULL JOIN updates u USING (handle)
"""
