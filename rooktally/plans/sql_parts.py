"""CTEs and expressions shared by the SQL queries."""

from __future__ import annotations

OUTCOME = """CASE WHEN result LIKE '1-%' THEN 'White' WHEN result LIKE '0%' THEN 'Black'
    WHEN result LIKE '1/%' THEN 'Draw' END"""

OUTCOME_COUNTS = """count(*) FILTER (outcome = 'White') AS white_wins,
    count(*) FILTER (outcome = 'Black') AS black_wins,
    count(*) FILTER (outcome = 'Draw') AS draws"""

FINISHED_GAMES_CTE = f"""finished AS (
    SELECT * FROM (SELECT *, {OUTCOME} AS outcome FROM games) WHERE outcome IS NOT NULL)"""

SIDES_CTE = f"""sides AS (
    SELECT *, 'White' AS color, white AS player, white_elo AS elo, {OUTCOME} AS outcome FROM games
    UNION ALL
    SELECT *, 'Black', black, black_elo, {OUTCOME} FROM games)"""

VICTORIES_CTE = """victories AS (
    SELECT white AS winner, black AS loser FROM games WHERE white <> black AND result LIKE '1-%'
    UNION ALL
    SELECT black, white FROM games WHERE white <> black AND result LIKE '0%')"""

WORDS_CTE = r"""words AS (
    SELECT * FROM (
        SELECT file_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]')) AS word
        FROM text_lines)
    WHERE word <> '')"""

PLIES = r"""[rtrim(token, '+#!?')
    FOR token IN regexp_split_to_array(regexp_replace(moves, '\{[^}]*\}?', ' ', 'g'), '[ \t\n\r]')
    IF regexp_matches(token, '^[A-Za-z]')]"""

ARCHIVE_LINES_CTE = r"""archive_lines AS (
    SELECT unnest(regexp_split_to_array(content, '[\r\n]')) AS line FROM pgn_files)"""

RECORDS_CTE = """records AS (
    SELECT file_id, arrived_at, n::INT AS record_no,
        if(n > 1, '[Event ', '') || piece || if(n < pieces, chr(10), '') AS record
    FROM (
        SELECT file_id, arrived_at, len(parts) AS pieces, unnest(parts) AS piece,
            generate_subscripts(parts, 1) AS n
        FROM (SELECT *, string_split(content, chr(10) || '[Event ') AS parts
              FROM pgn_files WHERE content <> '')))"""

# Parse tag lines and map each tag to its first value per record. Untagged records get a null map.
TAGGED_RECORDS_CTE = rf"""{RECORDS_CTE},
tag_lines AS (
    SELECT file_id, record_no, place, regexp_extract(line, '^\[(\w+) "(.*)"\]', 1) AS name,
        regexp_extract(line, '^\[(\w+) "(.*)"\]', 2) AS value
    FROM (
        SELECT file_id, record_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT *, regexp_split_to_array(record, '[\r\n]') AS lines FROM records))
    WHERE regexp_matches(line, '^\[\w+ ".*"\]')),
first_tags AS (
    SELECT file_id, record_no, name, arg_min(value, place) AS value FROM tag_lines GROUP BY ALL),
tagged AS (
    SELECT * FROM records LEFT JOIN (
        SELECT file_id, record_no, map_from_entries(list((name, value))) AS tags
        FROM first_tags GROUP BY ALL) USING (file_id, record_no))"""

ARCHIVED_RESULTS_CTE = f"""{TAGGED_RECORDS_CTE},
archived_results AS (
    SELECT arrived_at, tags[color] AS player, color,
        CASE WHEN starts_with(tags['Result'], win) THEN 'win'
            WHEN starts_with(tags['Result'], loss) THEN 'lose' ELSE 'draw' END AS outcome
    FROM tagged, (VALUES ('White', '1-', '0'), ('Black', '0', '1-')) colors(color, win, loss)
    WHERE tags['White'] IS NOT NULL AND tags['Black'] IS NOT NULL AND tags['Result'] IS NOT NULL)"""


def parse_integer_expr(expr: str, data_type: str = "INT") -> str:
    """Build SQL to parse an optional sign and ASCII digits, or null if invalid or out of range."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def trim_expr(expr: str) -> str:
    """Build SQL to strip leading and trailing characters up to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def format_ratio_expr(numerator: str, denominator: str, factor: int = 1) -> str:
    """Build SQL to compute a ratio in 32-bit floats and format it with at most four decimals."""
    ratio = f"(({numerator})::FLOAT / ({denominator})::FLOAT * {factor}::FLOAT)::DOUBLE"
    return f"rtrim(rtrim(printf('%.4f', {ratio}), '0'), '.')"


def delimited_lines_cte(table: str) -> str:
    """Build the ``delimited`` CTE, which splits each non-empty line into trimmed ``fields``."""
    return rf"""delimited AS (
    SELECT *, [{trim_expr("field")} FOR field IN string_split(line, ',')] AS fields
    FROM (
        SELECT line_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT line_id, file_name, regexp_split_to_array(line, '[\r\n]') AS lines
              FROM {table}))
    WHERE line <> '')"""
