"""Tests for Hilbert curve indexing and sharding."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rooktally.llm import queries
from rooktally.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.awkward_corpus import read_texts


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cols = [f"x{axis}" for axis in range(dimensions)]
    cells_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=dimensions)), cols
    )
    path = sorted(
        cells_df.select(hilbert_index(list(map(F.col, cols)), bits), *cols).collect()
    )
    assert [row[0] for row in path] == list(range(len(path)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_shards_are_balanced_contiguous_curve_ranges(spark, any_corpus):
    result_df = queries.document_shards(spark, any_corpus)
    rows = sorted(result_df.collect(), key=lambda row: (row.curve_index, row.doc_id))
    contents = {
        doc_id: text.encode() for doc_id, text in read_texts(any_corpus).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents.items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_slots
    assert {shard_sizes[shard] - len(rows) // 8 for shard in range(8)} <= {0, 1}
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize("count", [3, 40])
def test_splits_rows_with_identical_clustering_values_across_shards(spark, count):
    df = spark.range(count).selectExpr(
        "id", "string(NULL) AS `a.b`", "1.5 AS row", "7 AS Shard"
    )
    sharded_df = assign_hilbert_shards(df, ["a.b", "row"], shards=4, key="id")
    assert sharded_df.columns == ["id", "a.b", "row", "curve_index", "shard", "slot"]
    assert [row.shard for row in sharded_df.collect()] == [
        i * 4 // count for i in range(count)
    ]


def test_assigns_unique_slots_to_duplicate_rows_and_null_keys(spark):
    rows = [(None, None), (None, "de"), (1, "en"), (1, "en"), (1, "en"), (2, "fr")]
    sharded_df = assign_hilbert_shards(
        spark.createDataFrame(rows, "doc_id long, lang string"), ["lang"], 2
    )
    expected = [(*row, *divmod(position, 3)) for position, row in enumerate(rows)]
    assert sharded_df.drop("curve_index").collect() == expected


def test_selective_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "exp(pmod(hash(id, 1), 1000) / 50) AS skewed",
        "concat('source_', 100 + pmod(hash(id, 2), 64)) AS name",
    )
    write_shards(
        assign_hilbert_shards(df, ["skewed", "name"], shards=64), str(tmp_path / "out")
    )
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == 20_000
    for column, value in ((1, 20.0), (1, 1e6), (2, "source_103"), (2, "source_141")):
        column_stats = [
            footer.row_group(0).column(column).statistics for footer in footers
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            < len(footers) / 4
        )
