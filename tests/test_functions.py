"""Test column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooktally.functions import moves, pgn, ratios, strings
from rooktally.functions.results import outcome
from tests.helpers import values


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases):
        df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(zip(cases, values(df.select(column_fn(F.col("text")))))) == cases

    return assert_cases


def test_words_split_only_on_space_tab_lf_cr_and_form_feed(check):
    cases = {
        " a\tB,\nc\rd\fe ": ["a", "B,", "c", "d", "e"],
        "a\vb\xa0c": ["a\vb\xa0c"],
        "": [],
    }
    check(strings.words, cases)


def test_trim_strips_only_ascii_space_and_c0_control_characters(check):
    cases = {"\0\t a b \x1f": "a b", "\xa0a\x7f": "\xa0a\x7f", " ": "", None: None}
    check(strings.trim_blanks, cases)


def test_clip_truncates_by_code_point(check):
    check(
        strings.clip,
        {"x" * 127: "x" * 127, "x" * 129: "x" * 128, "😀" * 129: "😀" * 128},
    )


def test_strict_integer_accepts_only_ascii_int32(check):
    invalid = dict.fromkeys(["", "+", "5.0", "1e3", '"5"', "٣", "2147483648", "5\x7f"])
    padded = dict.fromkeys([" 5", "5\n"])
    check(
        strings.strict_integer, {"+07": 7, "-2147483648": -(2**31)} | invalid | padded
    )
    check(
        lambda text: strings.strict_integer(text, padded=True),
        {"\0 +07\x1f": 7} | invalid,
    )


def test_formatted_ratio_matches_float32_division_rounded_half_even(spark):
    def format_expected(value: np.float32) -> str:
        rounded = Decimal(float(value)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        return f"{rounded:f}".rstrip("0").rstrip(".")

    pairs = [
        (part, total)
        for total in (1, 3, 32, 160, 1200, 20_000)
        for part in range(total + 1)
    ]
    pairs += [(2**24 + 1, 2**25 + 3), (10**12, 3 * 10**12 + 1)]
    part, total = F.col("part"), F.col("whole")
    df = spark.createDataFrame(pairs, "part long, whole long")
    result_df = df.select(
        "*", ratios.format_ratio(part, total), ratios.format_percent(part, total)
    )
    actual = {(a, b): (ratio, percent) for a, b, ratio, percent in result_df.collect()}
    for (a, b), formatted in actual.items():
        quotient = np.float32(a) / np.float32(b)
        assert formatted == (
            format_expected(quotient),
            format_expected(quotient * np.float32(100)) + "%",
        )
    assert actual[1, 32] == ("0.0312", "3.125%")
    assert actual[1, 160][0] == "0.0063"
    assert (actual[0, 1], actual[1, 1]) == (("0", "0%"), ("1", "100%"))


def test_tag_matches_from_line_start_to_last_closing_delimiter(check):
    cases = {
        '[White "a"]\n[White "b"]': "a",
        'x\r[White "a "b"] c"] trailing': 'a "b"] c',
        '[White "unclosed\n[White ""]': "",
        '[WhiteElo "1"]\n[TeamWhite "a"]\n [White "a"]\n[white "a"]\n[White "]': None,
    }
    check(lambda record: pgn.tag(record, "White"), cases)


def test_tag_date_parses_only_valid_dates(check):
    invalid = dict.fromkeys(
        ["2023.02.29", "2024.2.09", "2024-02-09", "????.??.??", "0000.01.01"]
    )
    check(pgn.tag_date, {"2024.02.29": date(2024, 2, 29)} | invalid)


def test_move_text_joins_wrapped_lines(check):
    cases = {
        '[A "b"]\r\n [C "d"]\r\n\r\n1. e4\r\ne5 *\r\n': "1. e4 e5 *",
        '[A "b"]': "",
    }
    check(pgn.move_text, cases)


def test_plies_exclude_comments_move_numbers_and_annotations(check):
    cases = {
        "1. e4 h6 2. Nf3!? $2 {a note} b5# 0-1": ["e4", "h6", "Nf3", "b5"],
        "e4{x}e5 {cut off d4": ["e4", "e5"],
        "1.e4 a+b }c": ["a+b"],
        "": [],
    }
    check(moves.plies, cases)


def test_closing_comment_must_directly_precede_result(check):
    cases = {
        "e4 {a} e5 { B c} 1/2-1/2\n": " B c",
        "{}*": "",
        "e4 {a} e5 1-0": None,
        "{cut": None,
    }
    check(moves.closing_comment, cases)


def test_unfinished_games_are_skipped_or_counted_as_draws(check):
    common_cases = {"1-0": "White", "0-0": "Black", "1/2": "Draw", None: None}
    check(outcome, common_cases | {"*": None, " 1-0": None})
    check(
        lambda result: outcome(result, "draw"), common_cases | {"*": "Draw", "": "Draw"}
    )
    with pytest.raises(ValueError, match="unfinished"):
        outcome(F.col("text"), "win")
