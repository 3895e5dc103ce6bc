"""Test joins and join cardinalities against a nested-loop reference implementation."""

from __future__ import annotations

import operator
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooktally.operators import inequality, joins, substring
from rooktally.operators.inequality import (
    INEQUALITIES,
    replicate_to_grid_cells,
    summarize_matches,
)
from rooktally.operators.join_size import count_matches
from rooktally.operators.joins import STRATEGIES, join
from rooktally.operators.ordering import RunningAggregate
from rooktally.operators.presorted import combine_by_key, store_presorted
from rooktally.operators.skew import skew_join
from rooktally.sources.scratch import make_unique_name
from tests.helpers import (
    to_multiset,
    run_and_get_plan,
    max_partition_share,
    settings,
    values,
)

COMPARISON_OPERATORS = {
    "=": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def reference_join(left, predicate, right):
    return [
        a + b
        for a in left
        for b in right
        if None not in (a[0], b[0]) and predicate(a[0], b[0])
    ]


def generate_skewed_rows(seed, num_rows):
    rng = random.Random(seed)
    keys = (rng.choice([None, 7, 7, rng.randrange(-9, 20)]) for _ in range(num_rows))
    return [(key, rng.randrange(9)) for key in keys]


def table(spark, rows, schema="k int, v int"):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    ("left_keys", "right_keys", "pairs"),
    [
        ([1], [1], 1),
        ([1] * 2, [2] * 10, 0),
        ([1] * 11, [1] * 22, 242),
        ([1] * 500, [1] * 600, 300_000),
        ([0] * 600, range(600), 600),
        ([], [1], 0),
    ],
)
def test_duplicate_join_keys_multiply_row_count(spark, left_keys, right_keys, pairs):
    left_df, right_df = (
        table(spark, [(key, 0) for key in keys]) for keys in (left_keys, right_keys)
    )
    joined_df = join(left_df, right_df, 0, "=", 0)
    assert joined_df.columns == ["k", "v", "k_2", "v_2"]
    assert joined_df.count() == pairs


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("op", "strategy"),
    [("=", strategy) for strategy in STRATEGIES]
    + [(op, strategy) for op in INEQUALITIES for strategy in ("broadcast", "block")],
)
def test_every_strategy_matches_reference_join(spark, op, strategy):
    left = generate_skewed_rows(1, 150)
    right = generate_skewed_rows(2, 90)
    joined_df = join(
        table(spark, left), table(spark, right, "k bigint, v int"), 0, op, 0, strategy
    )
    assert to_multiset(joined_df) == to_multiset(
        reference_join(left, COMPARISON_OPERATORS[op], right)
    )
    assert "CartesianProduct" not in run_and_get_plan(joined_df)


@pytest.mark.parametrize(
    "right", [[], [("b",), ("",), ("B",), ("é",), (None,), ("b",)]]
)
def test_block_join_handles_string_keys_and_empty_side(spark, right):
    left = [("a",), ("b",), ("😀",), ("",), (None,)]
    input_dfs = [table(spark, rows, "text string") for rows in (left, right)]
    joined_df = join(*input_dfs, 0, ">=", 0, "block")
    assert to_multiset(joined_df) == to_multiset(
        reference_join(left, operator.ge, right)
    )


def test_large_side_is_not_replicated_when_other_side_is_small(spark):
    games_df = spark.range(400).toDF("elo")
    bands_df = spark.range(0, 300, 30).toDF("min_elo")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        stripes_df, blocks_df = replicate_to_grid_cells(
            games_df, bands_df, "elo", "<", "min_elo"
        )
        assert sorted(values(stripes_df)) == list(range(270))
        assert sorted(values(blocks_df)) == list(range(30, 300, 30))


def test_block_join_prunes_comparisons_when_key_ranges_barely_overlap(spark):
    low_df = spark.range(200_000).selectExpr("if(id = 0, 390000, id) AS a")
    high_df = spark.range(199_500, 400_000).selectExpr("if(id = 399999, 10, id) AS b")
    expected_pairs = 499 * 500 // 2 + (390_000 - 199_500) + (200_000 - 10)
    assert join(low_df, high_df, "a", ">", "b", "block").count() == expected_pairs

    cell_keys = ["_stripe", "_block"]
    replicated_dfs = replicate_to_grid_cells(low_df, high_df, "a", ">", "b")
    left_counts_df, right_counts_df = (
        df.groupBy(cell_keys).count() for df in replicated_dfs
    )
    cell_sizes = [
        row[2:]
        for row in left_counts_df.join(right_counts_df, cell_keys, "full").collect()
    ]
    assert (
        sum(m * n for m, n in cell_sizes) < 2 * expected_pairs + inequality.CELL_PAIRS
    )
    assert max(map(max, cell_sizes)) <= 1024


@pytest.mark.parametrize(
    ("op", "strategy", "physical"),
    [
        ("=", "broadcast", "BroadcastHashJoin"),
        ("<", "broadcast", "BroadcastNestedLoopJoin"),
        ("=", "merge", "SortMergeJoin"),
        ("=", "hash", "ShuffledHashJoin"),
    ],
)
def test_strategy_selects_expected_physical_join(spark, op, strategy, physical):
    assert physical in run_and_get_plan(
        join(spark.range(9), spark.range(9), 0, op, 0, strategy)
    )


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_nested_loop_join_requires_small_side(spark):
    rows_over_limit = joins.MAX_NESTED_LOOP_ROWS + 1
    one_small_df, both_large_df = (
        join(
            spark.range(start, 3), spark.range(rows_over_limit), 0, ">", 0, "broadcast"
        )
        for start in (0, -rows_over_limit)
    )
    assert "BroadcastNestedLoopJoin BuildLeft" in run_and_get_plan(one_small_df)
    assert "Broadcast" not in run_and_get_plan(both_large_df)
    assert (
        to_multiset(one_small_df)
        == to_multiset(both_large_df)
        == to_multiset([(1, 0), (2, 0), (2, 1)])
    )


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        (("s", "=", "n"), TypeError),
        (("n", "<", "n", "merge"), ValueError),
        (("s", "like", "s", "hash"), ValueError),
        (("n", "=", "n", "fastest"), ValueError),
    ],
)
def test_rejects_invalid_join_arguments(spark, arguments, error):
    df = table(spark, [], "s string, n int")
    with pytest.raises(error):
        join(df, df, *arguments)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = table(spark, generate_skewed_rows(3, 200))
    right_df = table(spark, generate_skewed_rows(4, 20), "j int, w int")
    unsalted_df = left_df.join(right_df, left_df.k == right_df.j, how)
    assert to_multiset(skew_join(left_df, right_df, "k", "j", how)) == to_multiset(
        unsalted_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    ids_df = spark.range(0, 60_000, numPartitions=32)
    left_df = ids_df.select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k")
    )
    assert max_partition_share(left_df.join(ids_df, left_df.k == ids_df.id)) > 0.5
    assert max_partition_share(skew_join(left_df, ids_df, "k", "id")) < 0.3


@pytest.mark.parametrize("max_terms", [0, 1000], ids=["pieces", "automaton"])
@pytest.mark.parametrize("term_count", [0, 2, 60])
def test_substring_joins_find_every_contained_term(
    spark, monkeypatch, max_terms, term_count
):
    monkeypatch.setattr(substring, "MAX_AUTOMATON_TERMS", max_terms)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aaab%😀 \0\ufeff", k=rng.randrange(90))) for _ in range(40)
    ]
    substrings = [
        text[start:][: rng.choice([1, 2, 3, 7, 70])]
        for text in texts
        for start in (0, 9)
    ]
    left = [(text,) for text in [*texts, texts[0], "", None]]
    right = [(term, i) for i, term in enumerate([None, "", *substrings][:term_count])]
    terms_df = table(spark, right, "term string, id int").limit(100)
    joined_df = join(table(spark, left, "text string"), terms_df, 0, "like", 0)
    assert to_multiset(joined_df) == to_multiset(
        reference_join(left, operator.contains, right)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("op", INEQUALITIES)
def test_match_summaries_equal_aggregated_reference_join(spark, op):
    left = generate_skewed_rows(6, 120)
    right = generate_skewed_rows(7, 70)
    expected = []
    for row in left:
        if matches := [
            pair[-1] for pair in reference_join([row], COMPARISON_OPERATORS[op], right)
        ]:
            expected.append((*row, len(matches), sum(matches), min(matches)))
    aggregates = {
        "total": RunningAggregate("sum", "v"),
        "least": RunningAggregate("min", "v"),
    }
    result_df = summarize_matches(
        table(spark, left), table(spark, right), "k", op, "k", aggregates
    )
    assert to_multiset(result_df) == to_multiset(expected)


KEY_ROWS_STRATEGY = st.lists(st.tuples(st.none() | st.integers(-3, 3)), max_size=25)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(left=KEY_ROWS_STRATEGY, right=KEY_ROWS_STRATEGY)
def test_match_counts_equal_reference_join_cardinality(spark, left, right):
    counts_df = count_matches(
        table(spark, left, "k int"), table(spark, right, "k int"), "k", "k"
    )
    num_candidates = len(left) * len(right)
    expected = [
        (op, len(reference_join(left, predicate, right)), num_candidates)
        for op, predicate in COMPARISON_OPERATORS.items()
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_presorted_tables_have_sorted_files_and_join_without_shuffle(spark, tmp_path):
    inputs = [
        [row for row in generate_skewed_rows(seed, 200) if row[0] is not None]
        for seed in (8, 9)
    ]
    tables = {make_unique_name("presorted"): table(spark, rows) for rows in inputs}
    left, right = store_presorted(tables, "k", str(tmp_path))

    assert to_multiset(left.read()) == to_multiset(inputs[0])
    assert 7 in values(left.hot_rows()) and 7 not in values(right.ordinary_rows())
    for path in tmp_path.rglob("part-*.parquet"):
        keys = pq.ParquetFile(path).read()["k"].to_pylist()
        assert keys == sorted(keys)

    def join_on_key(left_df, right_df):
        return left_df.join(right_df, left_df.k == right_df.k)

    assert to_multiset(combine_by_key(left, right, join_on_key)) == to_multiset(
        reference_join(inputs[0], operator.eq, inputs[1])
    )
    assert "Exchange" not in run_and_get_plan(
        join_on_key(left.ordinary_rows(), right.ordinary_rows())
    )
