"""Tests for stored tables, DML operations, and shared scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rooktally.operators import changes
from rooktally.operators.relational import Predicate
from rooktally.sources import folders, tables
from rooktally.sources.scratch import make_scratch_path
from rooktally.sources.tables import StoredTable
from tests.helpers import to_multiset, values

SCHEMA = "k int, v string"
ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.create(
        spark.createDataFrame(ROWS, SCHEMA), str(tmp_path), "changing"
    )


@pytest.mark.parametrize("new_rows", [[], [(1, "a"), (3, "d")]])
def test_insert_appends_by_position(spark, table, new_rows):
    source_df = spark.createDataFrame(new_rows, "x int, y string")
    assert changes.insert(table, source_df) == len(new_rows)
    assert to_multiset(spark.table("changing")) == to_multiset(ROWS + new_rows)
    assert to_multiset(StoredTable(spark, table.folder).read()) == to_multiset(
        ROWS + new_rows
    )


def test_table_can_be_inserted_into_itself(table):
    assert changes.insert(table, table.read()) == len(ROWS)
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)


@pytest.mark.parametrize("schema", ["k bigint, v string", "v string, k int", "k int"])
def test_insert_rejects_schema_mismatch_before_writing(spark, table, schema):
    paths_before = sorted(Path(table.folder).rglob("*"))
    with pytest.raises(TypeError):
        changes.insert(table, spark.createDataFrame([], schema))
    assert sorted(Path(table.folder).rglob("*")) == paths_before


def test_delete_removes_all_matching_duplicates_and_keeps_nulls(spark, table):
    snapshot_df = table.read()
    assert changes.delete_where(table, Predicate("k", "<", 2)) == 2
    files = table.read().inputFiles()
    assert changes.delete_where(table, Predicate("k", "<", 2)) == 0
    assert table.read().inputFiles() == files
    assert to_multiset(spark.table("changing")) == to_multiset([(2, "b"), (None, "c")])
    assert to_multiset(snapshot_df) == to_multiset(ROWS)


def test_deleting_all_rows_leaves_empty_table(spark, table):
    assert changes.delete_where(table, Predicate("v", "like", "")) == len(ROWS)
    reopened_df = StoredTable(spark, table.folder).read()
    assert (reopened_df.columns, reopened_df.count()) == (["k", "v"], 0)


def test_row_with_multiple_matches_is_deleted_once(spark, tmp_path):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, None)], "a int, b int")
    table = StoredTable.create(df, str(tmp_path))
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert changes.delete_matching(table, ["a", "b"], keys_df) == 3
    assert changes.delete_matching(table, ["a", "b"], keys_df) == 0
    assert to_multiset(table.read()) == to_multiset([(2, None)])


def test_delete_by_query_removes_only_selected_duplicates(spark, table):
    def select_one_joined_row(df):
        return df.join(spark.range(3), df.k <= F.col("id")).where("v = 'a'").limit(1)

    assert changes.delete_by_query(table, select_one_joined_row) == 1
    assert to_multiset(table.read()) == to_multiset(ROWS[1:])
    with pytest.raises(ValueError, match=tables.ROW_ID):
        changes.delete_by_query(table, lambda df: df.select("k", "v"))


@pytest.mark.parametrize(("max_dropped", "untouched"), [(5, 2), (1, 0)])
def test_delete_rewrites_only_files_with_matching_rows(
    spark, tmp_path, monkeypatch, max_dropped, untouched
):
    for module in (tables, changes):
        monkeypatch.setattr(module, "MAX_DROPPED_FILES", max_dropped)

    def get_data_files(table):
        return set(values(table.read(with_ids=True).select(f"{tables.ROW_ID}.file")))

    table = StoredTable.create(
        spark.range(0, 40, numPartitions=4), str(tmp_path / "here")
    )
    files_before = get_data_files(table)
    assert changes.delete_where(table, Predicate("id", "<", 15)) == 15
    moved_table = StoredTable(
        spark, str((tmp_path / "here").rename(tmp_path / "there"))
    )
    assert sorted(values(moved_table.read())) == list(range(15, 40))
    assert len(files_before & get_data_files(moved_table)) == untouched


@pytest.mark.parametrize("in_place", [False, True])
def test_dml_on_plain_parquet_preserves_source_files(spark, tmp_path, in_place):
    source_dir = tmp_path / "plain"
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.partitionBy("v").parquet(
        str(source_dir)
    )
    original_contents = {
        path: path.read_bytes() for path in source_dir.rglob("*.parquet")
    }
    table = StoredTable(spark, str(source_dir))
    if not in_place:
        table = StoredTable(spark, str(tmp_path / "own")).adopt(str(source_dir))
    assert (
        changes.insert(table, spark.createDataFrame([(2, "x"), (5, "e")], SCHEMA)) == 2
    )
    assert changes.delete_where(table, Predicate("k", "=", 2)) == 2
    assert to_multiset(StoredTable(spark, table.folder).read()) == to_multiset(
        [*ROWS[:2], ROWS[3], (5, "e")]
    )
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )
    assert to_multiset(spark.read.parquet(str(source_dir))) == to_multiset(ROWS)


def test_merge_replaces_all_rows_for_key_and_is_idempotent(spark, table):
    for _ in range(2):
        changes.merge(
            table, spark.createDataFrame([(1, "new"), (9, "added")], SCHEMA), "k"
        )
        assert to_multiset(table.read()) == to_multiset(
            [(1, "new"), (2, "b"), (None, "c"), (9, "added")]
        )


def test_upsert_rewrites_only_files_with_updated_keys(spark, tmp_path):
    df = spark.range(0, 40, numPartitions=4).selectExpr("int(id) AS k", "'old' AS v")
    table = StoredTable.create(df, str(tmp_path))
    snapshot_df = table.read(with_ids=True)
    changes.upsert(table, spark.createDataFrame([(3, "new"), (99, "new")], SCHEMA), "k")
    assert sorted(values(table.read().where("v = 'new'").select("k"))) == [3, 99]
    assert table.read(with_ids=True).intersect(snapshot_df).count() == 30


def test_upsert_overwrites_only_the_given_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [("x", 1, "a"), ("y", 2, "b")], "kept string, k int, v string"
    )
    table = StoredTable.create(df, str(tmp_path))
    changes.upsert(table, spark.createDataFrame([(1, None), (3, "c")], SCHEMA), "k")
    assert to_multiset(table.read()) == to_multiset(
        [("x", 1, None), ("y", 2, "b"), (None, 3, "c")]
    )


@pytest.mark.parametrize("change", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    failing_df = table.read().selectExpr(
        "k", "if(k = 2, raise_error('stopped'), 'z') AS v"
    )
    with pytest.raises(PySparkException):
        change(table, failing_df)
    table.append(spark.createDataFrame([(5, "e")], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([*ROWS, (5, "e")])


def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    table = StoredTable(spark, str(tmp_path))
    assert table.replace(df) == table.read().count() == 50_000


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = spark.createDataFrame([(5, "e")], SCHEMA)
    assert [table.append(batch_df, batch_id) for batch_id in (1, 1, 11)] == [1, 0, 1]
    assert table.read().count() == len(ROWS) + 2


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in [*range(9), 8, 0]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(values(table.read())) == list(range(9))
    assert len(table.read().inputFiles()) <= 4


def test_append_does_not_scan_full_version_history(spark, table, monkeypatch):
    (first_version_path,) = Path(table.folder).glob("_versions/*.json")
    for version in range(2, 10_001):
        first_version_path.with_stem(f"{version:010d}").hardlink_to(first_version_path)
    accessed_paths = []
    original_locate = folders.locate
    monkeypatch.setattr(
        folders,
        "locate",
        lambda *args: accessed_paths.append(args[1]) or original_locate(*args),
    )
    reopened_table = StoredTable(spark, table.folder)
    assert (
        reopened_table.append(spark.createDataFrame([(5, "e")], SCHEMA), batch_id=7)
        == 1
    )
    assert len(accessed_paths) < 50 and table.folder not in accessed_paths
    assert to_multiset(table.read()) == to_multiset([*ROWS, (5, "e")])


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in make_scratch_path(
        spark, "anything"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
