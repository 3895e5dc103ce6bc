"""Test sorting, row numbering, running totals and the ordering of query results."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rooktally.operators.ordering import (
    SLICE_COLUMN,
    RunningAggregate,
    rank_within_group,
    partition_by_slice,
    sort_rows,
    with_running_totals,
)
from rooktally.plans import players, relational, reports, words
from tests.helpers import settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("ascending", [True, False])
def test_sorted_rows_are_numbered_in_order_with_nulls_last(spark, ascending):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 5, 5, rng.randrange(-9, 9)]), rng.randrange(3))
        for _ in range(300)
    ]
    sign = 1 if ascending else -1
    expected = sorted(
        rows, key=lambda row: (row[0] is None, sign * (row[0] or 0), row[1])
    )
    result_df = sort_rows(
        spark.createDataFrame(rows, "key int, tie int"), 0, ascending, ties=[1]
    )
    assert result_df.collect() == [(i, *row) for i, row in enumerate(expected, start=1)]


def test_running_totals_carry_across_slices_and_skip_nulls(spark):
    rng = random.Random(2)
    amounts = [None] * 60 + [
        rng.choice([None, rng.randrange(-99, 99)]) for _ in range(100)
    ]
    amounts += [None] * 60
    df = spark.createDataFrame(list(enumerate(amounts))[::-1], "key int, amount int")
    agg_funcs = {"sum": sum, "min": min, "max": max}
    aggregates = {name: RunningAggregate(name, "amount") for name in agg_funcs}
    result = with_running_totals(df, ["key"], aggregates)

    expected = []
    for key, amount in enumerate(amounts):
        window_values = [value for value in amounts[: key + 1] if value is not None]
        running_totals = [
            func(window_values) if window_values else None
            for func in agg_funcs.values()
        ]
        expected.append((key, amount, *running_totals))
    assert result.rows.collect() == expected
    assert tuple(result.final.values()) == expected[-1][2:]


def test_duplicate_rows_are_spread_across_slices(spark):
    df = spark.range(0, 8000, numPartitions=16).select(F.lit(1).alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            max(
                values(
                    partition_by_slice(df, ["key"])
                    .groupBy(SLICE_COLUMN)
                    .count()
                    .select("count")
                )
            )
            <= 2000
        )


def test_ranks_globally_without_grouping_keys(spark):
    assert rank_within_group(spark.range(3), [], [F.desc("id")]).collect() == [
        (2, 1),
        (1, 2),
        (0, 3),
    ]


@pytest.mark.parametrize(
    "query",
    [
        relational.order_by,
        players.filter_join_aggregate_sort,
        reports.outcome_summary,
        reports.game_length_distribution,
        words.word_frequency_ranking,
    ],
)
def test_rankings_are_sorted_by_position(spark, small_data, query):
    positions = [row.position for row in query(spark, small_data).collect()]
    assert positions and positions == list(range(1, len(positions) + 1))


def test_secondary_sort_keeps_player_openings_contiguous_and_ordered(spark, small_data):
    rows = players.secondary_sort(spark, small_data).collect()
    runs = [
        [row.position for row in run]
        for _, run in groupby(rows, key=lambda row: row.player)
    ]
    assert len(runs) == len({row.player for row in rows})
    assert all(run == list(range(1, len(run) + 1)) for run in runs)
