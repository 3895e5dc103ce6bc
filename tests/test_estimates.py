"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rooktally.operators.join_size import estimate_matches
from rooktally.operators.words import frequent_words
from rooktally.plans import joins, outcomes, players, words
from rooktally.sources.dataset import read_table
from tests.helpers import run_sql, settings


def assert_frequent_words(estimates, data_dir, support, error):
    exact = dict(run_sql(data_dir, words.WORD_COUNT_SQL))
    total = sum(exact.values())
    assert {word for word, count in exact.items() if count >= support * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact[word] - error * total <= estimate <= exact[word]
        assert exact[word] >= (support - error) * total


def test_frequent_words_are_complete_and_within_error_bound(spark, any_data):
    estimates = dict(words.approx_frequent_words(spark, any_data).collect())
    assert_frequent_words(estimates, any_data, support=1 / 1000, error=1 / 2000)


def test_error_bound_holds_with_far_more_words_than_counters(spark, small_data):
    lines_df = read_table(spark, small_data, "text_lines").repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        estimates = dict(frequent_words(lines_df, support=0.01, error=0.005).collect())
    assert estimates
    assert_frequent_words(estimates, small_data, support=0.01, error=0.005)


def test_length_quantiles_are_within_rank_error_bound(spark, any_data):
    query = """SELECT time_control, list_sort(list(ply_count)) FROM games
        WHERE ply_count IS NOT NULL GROUP BY time_control"""
    lengths = dict(run_sql(any_data, query))
    rows = outcomes.approx_length_quantiles(spark, any_data).collect()
    assert dict(row[:2] for row in rows) == {
        key: len(group) for key, group in lengths.items()
    }
    for time_control, game_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(lengths[time_control], estimate) + 1
            max_rank = bisect_right(lengths[time_control], estimate)
            tolerance = 0.005 * game_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * game_count
                <= max_rank + tolerance
            )


def test_active_player_estimates_are_within_tolerance(spark, any_data):
    query = """SELECT date_trunc('month', played_at)::DATE, count(*), list(white) || list(black)
        FROM games WHERE played_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
    rows = sorted(players.approx_active_players(spark, any_data).collect())
    seen = set()
    for row, (month, game_count, names) in zip(
        rows, run_sql(any_data, query), strict=True
    ):
        active = set(names) - {None}
        seen |= active
        assert row[:2] == (month, game_count)
        assert row[2:] == pytest.approx((len(active), len(seen)), rel=0.05)


def test_join_size_estimates_are_within_tolerance(spark, any_data):
    exact = {
        key: run_sql(
            any_data, f"SELECT count(*) FROM tuples_a JOIN tuples_b USING ({key})"
        )[0][0]
        for key in ("c0", "c1", "c2")
    }
    assert dict(joins.approx_join_size(spark, any_data).collect()) == pytest.approx(
        exact, rel=0.1
    )


@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [
        ("id", "id"),
        ("if(id % 3 = 0, 7, id)", "if(id < 3, 7, -id)"),
        ("if(id % 3 = 0, NULL, id % 50)", "if(id % 2 = 0, NULL, id % 70)"),
        ("id", "id + 999950"),
        ("7", "7L"),
        ("id", "-1 - id"),
    ],
    ids=[
        "unique",
        "one hot key",
        "few keys and nulls",
        "few matches",
        "one key",
        "no match",
    ],
)
def test_sampled_join_sizes_are_within_tolerance(spark, left_key, right_key):
    left_df, right_df = (
        spark.range(10**6).selectExpr(f"{key} AS k") for key in (left_key, right_key)
    )
    counts_df = (
        left_df.groupBy("k")
        .count()
        .join(right_df.groupBy("k").count().toDF("k", "other"), "k")
    )
    exact = counts_df.agg(F.sum(F.col("count") * F.col("other"))).first()[0] or 0
    assert math.isclose(
        estimate_matches(left_df, right_df, "k", "k").first()[0], exact, rel_tol=0.06
    )


def test_saturated_bitmap_does_not_change_estimate(spark, monkeypatch):
    keys_df = spark.range(100_000)
    estimate = estimate_matches(keys_df, keys_df, "id", "id").first()[0]
    monkeypatch.setattr("rooktally.operators.join_size.BITMAP_WORDS", 2)
    assert (
        estimate_matches(keys_df, keys_df, "id", "id").first()[0] == estimate != 100_000
    )
