"""Test the physical plan properties that queries rely on to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rooktally.operators.shares import with_share_of_group
from rooktally.operators.sizing import is_broadcastable
from rooktally.plans import (
    aggregates,
    joins,
    loading,
    moves,
    outcomes,
    relational,
    words,
)
from rooktally.sources.scratch import materialize
from tests.helpers import run_and_get_plan, settings


def test_predicates_and_projections_are_pushed_down(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = run_and_get_plan(relational.filter_rows(spark, small_data))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "GreaterThanOrEqual(white_elo,1700)" in pushed_filters
    assert "LessThan(ply_count,50)" in pushed_filters
    assert "EqualTo(result,1-0)" in pushed_filters
    assert "moves" not in plan


@pytest.mark.parametrize(
    "query",
    [
        aggregates.share_of_total,
        aggregates.share_within_group,
        outcomes.monthly_outcome_totals,
        outcomes.opening_outcome_rates,
        outcomes.termination_reasons,
        words.top_words_per_file,
        words.approx_frequent_words,
    ],
)
def test_totals_reuse_shuffle_exchange_from_counts(spark, small_data, query):
    assert re.search(
        r"ReusedExchange .* hashpartitioning",
        run_and_get_plan(query(spark, small_data)),
    )


@pytest.mark.parametrize(
    "query",
    [
        joins.join_small_lookup,
        joins.join_theta,
        joins.join_contains,
        moves.classify_openings,
    ],
)
def test_small_lookup_joins_do_not_shuffle_large_table(spark, small_data, query):
    assert "ShuffleQueryStage" not in run_and_get_plan(query(spark, small_data))


@pytest.mark.parametrize(
    ("query", "call", "times"),
    [
        (moves.ply_count_audit, "regexp_extract_all", 1),
        (moves.move_frequencies, "regexp_extract_all", 1),
        (moves.classify_openings, "regexp_extract_all", 1),
        (words.tokenize, "regexp_extract_all", 1),
        (loading.read_delimited, "RLIKE", 4),
        (joins.join_contains, "find_terms", 1),
    ],
)
def test_text_is_parsed_once(spark, small_data, query, call, times):
    assert run_and_get_plan(query(spark, small_data)).count(f"{call}(") == times


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, small_data):
    plan = run_and_get_plan(words.top_words_per_file(spark, small_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_skewed_partition_is_split_when_joining_group_totals(spark):
    group_col = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("group")
    counts_df = (
        spark.range(0, 100_000, numPartitions=8).groupBy(group_col, "id").count()
    )
    skew_join_conf = {
        # Spark splits partitions over five times the median size, so use enough partitions to reach that.
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in run_and_get_plan(
            with_share_of_group(counts_df, ["group"], "count")
        )


def test_broadcast_check_does_not_underestimate_compressed_data(spark):
    df = materialize(spark.range(1000).select(F.lit("x" * 10_000).alias("text")))
    assert is_broadcastable(df, max_rows=1000)
    assert not is_broadcastable(df, max_rows=999)
    assert not is_broadcastable(df, max_rows=1000, max_bytes=1 << 20)
