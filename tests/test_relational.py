"""Test scans, predicates, projections and aggregates."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from rooktally.columns import deduplicate_names
from rooktally.operators.aggregates import aggregate, count_categories
from rooktally.operators.joins import join
from rooktally.operators.ordering import sort_rows
from rooktally.operators.relational import Predicate, truncate_strings, project, where
from rooktally.sources.catalog import register_table, scan
from tests.helpers import to_multiset, values


@pytest.mark.parametrize(
    ("op", "passing"),
    {"=": [0], ">": [1], ">=": [0, 1], "<": [-1], "<=": [-1, 0], "like": [0]}.items(),
)
def test_integer_comparisons(spark, op, passing):
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "c0 int")
    assert values(where(df, Predicate(0, op, 0))) == passing


@pytest.mark.parametrize(
    ("operand", "passing"), {"%": ["a%b"], "_": [], "": ["a%b", "ab"]}.items()
)
def test_like_treats_wildcards_as_literals(spark, operand, passing):
    df = spark.createDataFrame([("a%b",), ("ab",), (None,)], "s string")
    assert values(where(df, Predicate("s", "like", operand))) == passing


@pytest.mark.parametrize(
    ("predicate", "error"),
    [
        (Predicate("s", "=", 1), TypeError),
        (Predicate("n", "<", "1"), TypeError),
        (Predicate("n", "<>", 1), ValueError),
        (Predicate("N", "=", 1), KeyError),
        (Predicate(2, "=", 1), IndexError),
    ],
)
def test_rejects_invalid_predicates(spark, predicate, error):
    with pytest.raises(error):
        where(spark.createDataFrame([], "s string, n int"), predicate)


def test_projection_allows_repeated_columns_and_keeps_duplicate_rows(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, 2, 4)], "a int, b int, c int")
    projected_df = project(df, [1, "a", 1])
    assert projected_df.columns == ["b", "a", "b_2"]
    assert to_multiset(projected_df) == {(2, 1, 2): 2}


def test_column_indexes_work_with_duplicate_names_and_special_characters(spark):
    df = spark.createDataFrame([(1, 2, 3), (2, 1, 3)]).toDF("x", "x", "t.`y")
    assert values(project(df, [1])) == [2, 1]
    assert sort_rows(df, 1).collect() == [(1, 2, 1, 3), (2, 1, 2, 3)]
    assert to_multiset(join(df, df, 0, "=", 1)) == to_multiset(
        [(1, 2, 3, 2, 1, 3), (2, 1, 3, 1, 2, 3)]
    )
    filtered_df = where(df, Predicate("t.`y", "=", 3))
    assert aggregate(filtered_df, 2, "sum", by=[2]).collect() == [(3, 6)]


def test_deduplicate_names_avoids_suffix_collisions():
    assert deduplicate_names(["a", "a_2", "A", "a"]) == ["a", "a_2", "A_3", "a_4"]


def test_truncates_all_string_columns_by_default(spark):
    df = spark.createDataFrame(
        [(" ab c", 1, None), ("a ", 2, None)], "a string, n int, b string"
    )
    assert to_multiset(truncate_strings(df, width=3)) == to_multiset(
        [("ab ", 1, None, True), ("a", 2, None, False)]
    )


def test_register_table_replaces_existing_registration(spark, tmp_path):
    for num_rows in (1, 2):
        spark.range(num_rows).write.parquet(str(tmp_path / str(num_rows)))
        register_table(spark, "numbers", str(tmp_path / str(num_rows)), "id bigint")
    scanned_df = scan(spark, "numbers", alias="n")
    assert scanned_df.columns == ["n_id"]
    assert to_multiset(scanned_df) == to_multiset([(0,), (1,)])
    with pytest.raises(LookupError):
        scan(spark, "never_registered")


def test_integer_means_truncate_toward_zero_and_sums_do_not_overflow(spark):
    rows = [(0, -3), (0, -4), (1, 2**31 - 1), (1, 1), (2, None)]
    df = spark.createDataFrame(rows, "g int, x int")
    result_df = aggregate(df, "x", "sum", "avg", "count", by=[0])
    assert result_df.dtypes[1:] == [
        ("sum_x", "bigint"),
        ("avg_x", "int"),
        ("count_x", "bigint"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(0, -7, -3, 2), (1, 2**31, 2**30, 2), (2, None, None, 0)]
    )


def test_integer_means_are_exact_across_int32_range(spark):
    rng = random.Random(1)
    boundary_values = [
        -(2**31),
        -(2**16) - 1,
        -(2**16),
        -1,
        0,
        1,
        2**16 - 1,
        2**16,
        2**31 - 1,
    ]
    groups = [
        [
            rng.choice([*boundary_values, rng.randrange(-(2**31), 2**31)])
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(2000)
    ]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    means_df = aggregate(
        spark.createDataFrame(rows, "g int, x int"), "x", "avg", by=["g"]
    )
    assert to_multiset(means_df) == to_multiset(
        enumerate(int(Fraction(sum(group), len(group))) for group in groups)
    )


def test_mean_is_exact_when_sum_exceeds_int64_range(spark):
    df = spark.createDataFrame([(2**63 - 1,), (2**63 - 3,)], "x bigint")
    assert values(aggregate(df, "x", "avg")) == [2**63 - 2]


def test_floating_point_means_are_not_truncated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert values(aggregate(df, "x", "avg")) == [1.5]


@pytest.mark.parametrize("function", ["min", "max", "sum", "avg"])
def test_rejects_non_count_aggregates_on_strings(spark, function):
    with pytest.raises(TypeError):
        aggregate(spark.createDataFrame([], "s string"), "s", function)


def test_missing_categories_have_zero_count(spark):
    df = spark.createDataFrame(
        [("k", "a"), ("k", "a"), ("k", "z")], "key string, kind string"
    )
    assert to_multiset(count_categories(df, ["key"], "kind", {"a": "a", "b": "b"})) == {
        ("k", 2, 0): 1
    }
