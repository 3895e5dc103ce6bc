"""Move text analysis for stored games: ply count validation, move frequencies and openings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooktally.chess.sides import filter_finished_games
from rooktally.columns import select_with_pushdown_barrier
from rooktally.functions.moves import plies
from rooktally.functions.results import BLACK, WHITE, outcome_count_aggs
from rooktally.operators.ordering import SLICE_COLUMN, partition_by_slice
from rooktally.operators.skew import look_up
from rooktally.sources.scratch import materialize, store_with_metrics


def find_ply_count_mismatches(games: DataFrame) -> DataFrame:
    """Return ``(game_no, ply_count, counted_plies)`` where ``ply_count`` is null or incorrect."""
    counted_plies = F.size(plies(F.col("moves"))).alias("counted_plies")
    lengths_df = select_with_pushdown_barrier(
        games.where(F.col("moves").isNotNull()), "game_no", "ply_count", counted_plies
    )
    return lengths_df.where(~F.col("ply_count").eqNullSafe(F.col("counted_plies")))


def compute_move_frequencies(games: DataFrame) -> DataFrame:
    """Return ``(color, move, occurrences, games, avg_ply)`` for each move and color.

    ``games`` counts only a side's first occurrence of the move in each game. This needs just one
    partial aggregation, whereas a distinct count of games would shuffle every move played.
    """
    is_white_move = F.col("index") % 2 == 0
    side_plies = F.when(is_white_move, F.col("white_plies")).otherwise(
        F.col("black_plies")
    )
    is_first_occurrence = (
        F.array_position(side_plies, F.col("move")) == F.shiftright("index", 1) + 1
    )
    plies_by_side = {
        "white_plies": F.filter("plies", lambda _, index: index % 2 == 0),
        "black_plies": F.filter("plies", lambda _, index: index % 2 == 1),
    }
    return (
        games.select(plies(F.col("moves")).alias("plies"))
        .withColumns(plies_by_side)
        # With a non-outer explode, Catalyst would re-parse the text to filter out empty games.
        .select(*plies_by_side, F.posexplode_outer("plies").alias("index", "move"))
        .where(F.col("move").isNotNull())
        .groupBy(is_white_move.alias("color"), "move")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("games"),
            F.avg(F.col("index") + 1).alias("avg_ply"),
        )
        .withColumn("color", F.when(F.col("color"), WHITE).otherwise(BLACK))
    )


def _line_prefix(line_col: str, depth: Column) -> Column:
    """Return the first ``depth`` plies of a space-delimited line."""
    return F.call_function("substring_index", F.col(line_col), F.lit(" "), depth)


def _explode_prefixes(df: DataFrame, line_col: str) -> DataFrame:
    """Explode each line into one row per prefix, adding ``depth`` (from 1) and prefix ``start``."""
    depths = F.sequence(F.lit(1), F.size(F.split(line_col, " ")))
    exploded_df = df.withColumn("depth", F.explode(depths))
    return exploded_df.withColumn("start", _line_prefix(line_col, F.col("depth")))


def build_opening_tree(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Count outcomes for each opening ``line``, at any ``depth``, with at least ``min_games``.

    Counting every prefix of every game would be quadratic in game length, and nearly all prefixes
    occur only once. Each game is therefore first truncated to its ``stem``, the longest prefix that
    could be frequent enough, and only the prefixes of that stem are counted.
    """
    finished_df = filter_finished_games(games).select(
        "outcome", plies(F.col("moves")).alias("plies")
    )
    line = F.array_join("plies", " ").alias("line")
    length = F.size("plies").alias("length")
    lines_df = materialize(finished_df.select("outcome", line, length)).where(
        F.col("length") > 0
    )
    stem_counts_df = (
        _with_frequent_prefix(lines_df, min_games)
        .groupBy("stem")
        .agg(F.count("*").alias("games"), *outcome_count_aggs(F.col("outcome")))
    )
    return (
        _explode_prefixes(stem_counts_df, "stem")
        .groupBy(F.col("start").alias("line"), "depth")
        .agg(*[F.sum(name).alias(name) for name in stem_counts_df.columns[1:]])
        .where((F.col("line") != "") & (F.col("games") >= min_games))
    )


def _with_frequent_prefix(lines_df: DataFrame, min_games: int) -> DataFrame:
    """Add ``stem``, a prefix of ``line`` covering all its prefixes with at least ``min_games``.

    Lines with a common prefix are contiguous when sorted, so each line shares any frequent prefix
    with the line ``min_games // 2`` rows ahead or behind. Near a slice boundary one of those rows
    is missing, so the depth falls back to an upper bound: the greatest length reached by
    ``min_games`` lines.
    """
    max_depth = (
        lines_df.orderBy(F.desc("length"))
        .limit(min_games)
        .agg(F.min("length"))
        .scalar()
    )
    offset = min_games // 2
    # The trailing space makes a line sort adjacent to the lines that extend it.
    padded_df = lines_df.withColumn("line", F.concat("line", F.lit(" ")))
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy("line")
    has_both_neighbors = F.col("ahead").isNotNull() & F.col("behind").isNotNull()
    depth = F.when(has_both_neighbors, F.greatest("ahead", "behind")).otherwise(
        max_depth
    )
    return (
        partition_by_slice(padded_df, ["line"])
        .withColumn("line_ahead", F.lead("line", offset).over(slice_window))
        .withColumn("ahead", _common_prefix_length(F.col("line"), F.col("line_ahead")))
        .withColumn("behind", F.lag("ahead", offset).over(slice_window))
        .withColumn("stem", _line_prefix("line", F.least(depth, "length")))
    )


def _common_prefix_length(line: Column, other: Column) -> Column:
    """Return the common prefix length of two lines in plies, or null if ``other`` is null."""
    matches = F.zip_with(
        F.split(line, " "), F.split(other, " "), lambda a, b: a.eqNullSafe(b)
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def classify_openings(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Add ``matched_eco`` and ``matched_plies`` by longest prefix match against ``openings``.

    Identical lines resolve to the lowest ECO code, and unmatched games get null and 0. If a game's
    prefix is also a prefix of some opening, so are all its shorter prefixes. The longest one can
    therefore be found by binary search, with one lookup join per iteration.
    """
    prefixes_df, max_depth = _build_opening_prefix_lookup(openings)
    matched_df = games.withColumns(
        {
            "_plies": plies(F.col("moves")),
            "_depth": F.lit(0),
            "_best": F.struct(
                F.lit(None).cast("string").alias("eco"), F.lit(0).alias("depth")
            ),
        }
    )
    for bit in reversed(range(max_depth.bit_length())):
        depth = F.col("_depth") + (1 << bit)
        join_key = F.when(
            F.size("_plies") >= depth, F.array_join(F.slice("_plies", 1, depth), " ")
        )
        joined_df = look_up(
            matched_df.withColumn("_probe", join_key), "_probe", prefixes_df, "left"
        )
        matched_df = joined_df.withColumns(
            {
                "_depth": F.coalesce("_reached", "_depth"),
                "_best": F.coalesce("_opening", "_best"),
            }
        ).select(*matched_df.columns)
    best_match = F.col("_best")
    return matched_df.select(
        *games.columns,
        best_match["eco"].alias("matched_eco"),
        best_match["depth"].alias("matched_plies"),
    )


def _build_opening_prefix_lookup(openings: DataFrame) -> tuple[DataFrame, int]:
    """Return the lookup table for :func:`classify_openings` and the maximum opening depth in plies.

    The table maps each opening prefix to its depth and the longest complete opening it starts with.
    """
    lines_df = (
        openings.dropna(subset="plies").groupBy("plies").agg(F.min("eco").alias("eco"))
    )
    exact_match = F.when(F.col("eco").isNotNull(), F.struct("eco", "depth"))
    longest_match = F.last(exact_match, ignorenulls=True).over(
        Window.partitionBy("plies").orderBy("depth")
    )
    prefixes_df = (
        _explode_prefixes(lines_df.select("plies"), "plies")
        .join(lines_df.toDF("start", "eco"), "start", "left")
        .select(
            "start", F.col("depth").alias("_reached"), longest_match.alias("_opening")
        )
        .distinct()
    )
    prefixes_df, metrics = store_with_metrics(
        materialize, prefixes_df, deepest=F.max("_reached")
    )
    return prefixes_df, metrics["deepest"] or 0
