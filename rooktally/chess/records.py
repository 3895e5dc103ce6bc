"""Parse, validate, filter and profile the archive records in the ``record`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooktally.chess.reports import REPORT_TAGS
from rooktally.chess.sides import DECLARED_COMPUTER
from rooktally.columns import select_with_pushdown_barrier
from rooktally.functions import pgn
from rooktally.functions.strings import strict_integer
from rooktally.sources.scratch import checkpoint

# Valid values of the PGN Result tag. The asterisk marks an unfinished game.
VALID_RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def with_tags(records: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Add a ``tags`` column that maps each tag name to its first value.

    Records without tags are dropped unless ``keep_untagged`` is set.
    """
    all_tags = pgn.extract_all_tags(F.col("record")).alias("_found")
    if keep_untagged:
        extracted_df = records.select("*", all_tags)
    else:
        extracted_df = select_with_pushdown_barrier(records, "*", all_tags).where(
            F.size("_found") > 0
        )
    tagged_df = extracted_df.withColumn(
        "_names", pgn.extract_tag_names(F.col("_found"))
    )
    tag_map = pgn.build_tag_map(F.col("_found"), F.col("_names"))
    return tagged_df.select(*records.columns, tag_map.alias("tags"))


def parse_games(records: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Parse the ``record`` column into typed game columns, which replace it.

    Missing or unparseable values become null. All tags remain available in ``tags``.
    Records without tags are dropped unless ``keep_untagged`` is set.
    """
    tags = F.col("tags")
    played_on = pgn.tag_date(tags["Date"])
    columns = {
        "game_no": strict_integer(tags["GameNo"], "bigint"),
        "event": tags["Event"],
        "white": tags["White"],
        "black": tags["Black"],
        "white_elo": strict_integer(tags["WhiteElo"]),
        "black_elo": strict_integer(tags["BlackElo"]),
        "white_is_comp": tags["WhiteIsComp"],
        "black_is_comp": tags["BlackIsComp"],
        "time_control": tags["TimeControl"],
        "played_on": played_on,
        "played_at": pgn.parse_tag_timestamp(played_on, tags["Time"]),
        "eco": tags["ECO"],
        "ply_count": strict_integer(tags["PlyCount"]),
        "result": tags["Result"],
        "moves": pgn.move_text(F.col("record")),
        "tag_count": F.size(tags),
    }
    return with_tags(records, keep_untagged).withColumns(columns).drop("record")


def format_game_record() -> Column:
    """Serialize a game row as a PGN record: its tags, a blank line, and its moves on one line.

    Tags with null values are omitted, except for Event, which starts the record and defaults to
    ``?``. Line breaks in values become spaces, and move text that starts like a tag is indented.
    """
    timestamp_parts = F.split(F.col("played_at").cast("string"), "[ .]")
    tags = {
        "Event": F.coalesce("event", F.lit("?")),
        "GameNo": "game_no",
        "White": "white",
        "Black": "black",
        "WhiteElo": "white_elo",
        "BlackElo": "black_elo",
        "WhiteIsComp": "white_is_comp",
        "BlackIsComp": "black_is_comp",
        "TimeControl": "time_control",
        "Date": F.translate(timestamp_parts[0], "-", "."),
        "Time": timestamp_parts[1],
        "ECO": "eco",
        "PlyCount": "ply_count",
        "Result": "result",
    }
    tag_lines = [
        F.concat(F.lit(f'[{name} "'), value, F.lit('"]'))
        for name, value in tags.items()
    ]
    moves = F.concat_ws("", F.when(F.col("moves").startswith("["), " "), "moves")
    return F.concat_ws(
        "\n",
        *map(_replace_line_breaks, tag_lines),
        F.lit(""),
        _replace_line_breaks(moves),
    )


def _replace_line_breaks(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add a ``problems`` array of errors that keep the reports from counting a record correctly.

    * ``missing_player``: the White or Black tag is missing.
    * ``bad_result``: Result is missing or not in :data:`VALID_RESULTS`.
    * ``bad_ply_count``: PlyCount is missing or not one to nine digits.
    * ``repeated_tag``: one of these four tags appears more than once.
    """
    tag_values = {
        f"_{name}": pgn.extract_tag_values(F.col("record"), name)
        for name in REPORT_TAGS
    }
    white, black, result, ply_count = (F.get(name, 0) for name in tag_values)
    checks = {
        "missing_player": white.isNull() | black.isNull(),
        "bad_result": result.isNull() | ~result.isin(*VALID_RESULTS),
        "bad_ply_count": ply_count.isNull() | ~ply_count.rlike(r"\A[0-9]{1,9}\z"),
        "repeated_tag": F.greatest(*map(F.size, tag_values)) > 1,
    }
    labels = F.array(
        *[F.when(failed, label).otherwise("") for label, failed in checks.items()]
    )
    errors = F.array_remove(labels, "").alias("problems")
    return records.withColumns(tag_values).select(*records.columns, errors)


def filter_strong_human_games(records: DataFrame, min_elo: int) -> DataFrame:
    """Return the full game records in which both players are human and rated at least ``min_elo``.

    Trailing line breaks are stripped; the record text is otherwise unchanged.
    """
    record = F.col("record")

    def is_strong_human(color: str) -> Column:
        is_computer = pgn.tag(record, f"{color}IsComp").eqNullSafe(DECLARED_COMPUTER)
        return (strict_integer(F.col(f"_{color}Elo")) >= min_elo) & ~is_computer

    rating_cols = [
        pgn.tag(record, name).alias(f"_{name}") for name in ("WhiteElo", "BlackElo")
    ]
    rated_df = select_with_pushdown_barrier(
        records.where(record.startswith(pgn.RECORD_START)), "*", *rating_cols
    )
    filtered_df = rated_df.where(
        is_strong_human("White") & is_strong_human("Black")
    ).select(*records.columns)
    return filtered_df.withColumn("record", F.rtrim(record, F.lit("\r\n")))


def profile_tags(records: DataFrame) -> DataFrame:
    """Return ``(tag_name, records, share, distinct_values, top_value)`` for each observed tag.

    ``share`` is relative to the records with at least one tag. Ties for ``top_value`` are broken
    by the smallest value.
    """
    tags = with_tags(records.select("record")).select(F.posexplode_outer("tags"))
    # Every tagged record has exactly one tag at position 0, so counting those counts the records.
    value_counts = tags.groupBy(F.col("key").alias("tag_name"), "value").agg(
        F.count("*").alias("records"), F.count_if(F.col("pos") == 0).alias("opened")
    )
    tag_stats = checkpoint(
        value_counts.groupBy("tag_name").agg(
            F.sum("records").alias("records"),
            F.sum("opened").alias("opened"),
            F.count("*").alias("distinct_values"),
            F.min(F.struct(-F.col("records"), "value"))["value"].alias("top_value"),
        )
    )
    share = F.col("records") / tag_stats.agg(F.sum("opened")).scalar()
    return tag_stats.select(
        "tag_name", "records", share.alias("share"), "distinct_values", "top_value"
    )
