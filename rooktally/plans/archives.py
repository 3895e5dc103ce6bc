"""Queries that stage, split, parse and validate the raw archives in ``pgn_files``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.chess import records
from rooktally.jobs import archives, player_counts
from rooktally.jobs.staging import stage_deliveries
from rooktally.operators.sizing import spread
from rooktally.plans import sql_parts as sql
from rooktally.sources.archives import split_records
from rooktally.sources.dataset import read_table
from rooktally.sources.scratch import make_scratch_path
from rooktally.sources.tables import StoredTable

# The initial player count refresh processes files delivered before this date.
_FIRST_REFRESH = date(2024, 3, 1)


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "pgn_files"))


def stage_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries in a new input store and list the staged files."""
    deliveries = read_table(spark, data_dir, "pgn_files")
    return stage_deliveries(deliveries, make_scratch_path(spark, "store"))


STAGE_ARCHIVE_FILES_SQL = """
SELECT file_name, file_id, strlen(content) AS size_bytes,
    count(*) OVER (PARTITION BY file_name) - 1 AS skipped
FROM pgn_files WHERE content IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id)
"""


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each archive into complete multi-line records, numbered within their file."""
    return split_records(_load_deliveries(spark, data_dir).select("file_id", "content"))


READ_RECORDS_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT file_id, record_no, record FROM records"
)


def parse_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archives into a typed games table and return its main columns."""
    table = StoredTable.in_scratch(spark, "parsed_games")
    archives.store_games(read_records(spark, data_dir), table)
    return table.read().select(
        "file_id",
        "game_no",
        "white",
        "black",
        "result",
        "eco",
        "white_elo",
        "black_elo",
        "ply_count",
        "played_on",
        "tag_count",
    )


PARSE_GAMES_SQL = rf"""
WITH {sql.TAGGED_RECORDS_CTE}
SELECT file_id, {sql.parse_integer_expr("tags['GameNo']", "BIGINT")} AS game_no, tags['White'] AS white,
    tags['Black'] AS black, tags['Result'] AS result, tags['ECO'] AS eco,
    {sql.parse_integer_expr("tags['WhiteElo']")} AS white_elo, {sql.parse_integer_expr("tags['BlackElo']")} AS black_elo,
    {sql.parse_integer_expr("tags['PlyCount']")} AS ply_count,
    if(regexp_full_match(tags['Date'], '\d\d\d\d\.\d\d\.\d\d') AND tags['Date'] NOT LIKE '0000%',
        try_strptime(tags['Date'], '%Y.%m.%d')::DATE, NULL) AS played_on,
    cardinality(tags)::INT AS tag_count
FROM tagged WHERE tags IS NOT NULL
"""


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error for each quarantined record."""
    output_dir = make_scratch_path(spark, "validated")
    invalid_records = archives.validate_records(
        read_records(spark, data_dir), output_dir
    ).faulty
    return invalid_records.select(
        "file_id", "record_no", F.explode("problems").alias("problem")
    )


VALIDATE_GAMES_SQL = f"""
WITH {sql.TAGGED_RECORDS_CTE}
SELECT file_id, record_no, 'missing_player' AS problem
FROM tagged WHERE tags['White'] IS NULL OR tags['Black'] IS NULL
UNION
SELECT file_id, record_no, 'bad_result'
FROM tagged WHERE coalesce(tags['Result'], '') NOT IN ('1-0', '0-1', '1/2-1/2', '*')
UNION
SELECT file_id, record_no, 'bad_ply_count'
FROM tagged WHERE NOT regexp_full_match(coalesce(tags['PlyCount'], ''), '[0-9]{{1,9}}')
UNION
SELECT file_id, record_no, 'repeated_tag'
FROM tag_lines WHERE name IN ('White', 'Black', 'Result', 'PlyCount')
GROUP BY file_id, record_no, name HAVING count(*) > 1
"""


def extract_archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract games between humans rated at least 1600 to a new archive and return its records."""
    output_dir = make_scratch_path(spark, "extract")
    all_records = read_records(spark, data_dir).drop("record_no")
    return archives.extract_strong_games(all_records, output_dir, min_elo=1600)


EXTRACT_ARCHIVE_GAMES_SQL = f"""
WITH {sql.TAGGED_RECORDS_CTE}
SELECT file_id, rtrim(record, chr(10) || chr(13)) AS record FROM tagged
WHERE starts_with(record, '[Event ')
    AND {sql.parse_integer_expr("tags['WhiteElo']")} >= 1600 AND {sql.parse_integer_expr("tags['BlackElo']")} >= 1600
    AND tags['WhiteIsComp'] IS DISTINCT FROM 'Yes' AND tags['BlackIsComp'] IS DISTINCT FROM 'Yes'
"""


def write_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored games to one text archive per month and read them back."""
    games = spread(read_table(spark, data_dir, "games"))
    return archives.write_monthly_archives(games, make_scratch_path(spark, "monthly"))


WRITE_MONTHLY_ARCHIVES_SQL = """
WITH tagged AS (
    SELECT *, [
        ('Event', coalesce(event, '?')), ('GameNo', game_no::VARCHAR), ('White', white),
        ('Black', black), ('WhiteElo', white_elo::VARCHAR), ('BlackElo', black_elo::VARCHAR),
        ('WhiteIsComp', white_is_comp), ('BlackIsComp', black_is_comp),
        ('TimeControl', time_control), ('Date', strftime(played_at, '%Y.%m.%d')),
        ('Time', strftime(played_at, '%H:%M:%S')), ('ECO', eco), ('PlyCount', ply_count::VARCHAR),
        ('Result', result)] AS tags, chr(10) || chr(13) AS line_ends
    FROM games)
SELECT coalesce(strftime(played_at, '%Y-%m'), 'undated') AS archive, game_no, concat(
    array_to_string([
        '[' || tag[1] || ' "' || translate(tag[2], line_ends, '  ') || '"]' || chr(10)
        FOR tag IN tags IF tag[2] IS NOT NULL], ''),
    chr(10), if(starts_with(moves, '['), ' ', ''), translate(moves, line_ends, '  ')) AS record
FROM tagged
"""


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag in the archives by frequency, cardinality and most common value."""
    return records.profile_tags(read_records(spark, data_dir))


TAG_PROFILE_SQL = f"""
WITH {sql.TAGGED_RECORDS_CTE}
SELECT name AS tag_name, sum(uses)::BIGINT AS records,
    sum(uses) / (SELECT count(tags) FROM tagged) AS share, count(*) AS distinct_values,
    first(value ORDER BY uses DESC, value) AS top_value
FROM (SELECT name, value, count(*) AS uses FROM first_tags GROUP BY ALL) GROUP BY name
"""


def refresh_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's result counts after an initial and then an incremental refresh."""
    deliveries = _load_deliveries(spark, data_dir).withColumn(
        "size_bytes", F.octet_length("content")
    )
    output_dir = make_scratch_path(spark, "player_counts")
    is_initial_batch = F.col("arrived_at") < F.lit(_FIRST_REFRESH)
    before, after = (
        player_counts.refresh_player_counts(batch, split_records(batch), output_dir)
        for batch in (
            deliveries.where(is_initial_batch),
            deliveries.where(~is_initial_batch),
        )
    )
    join_keys = ["player", "color", "outcome"]
    return (
        before.withColumnRenamed("games", "games_before")
        .join(after, join_keys, "right")
        .fillna(0)
    )


REFRESH_PLAYER_COUNTS_SQL = f"""
WITH {sql.ARCHIVED_RESULTS_CTE}
SELECT player, color, outcome, count(*) FILTER (arrived_at < '{_FIRST_REFRESH}') AS games_before,
    count(*) AS games
FROM archived_results GROUP BY ALL
"""
