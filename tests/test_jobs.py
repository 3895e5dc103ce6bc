"""Test the batch jobs end to end. All games, names and malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from rooktally.cli import main
from rooktally.jobs import archives, reports
from rooktally.jobs.loading import export_rows, load_lines, load_table
from rooktally.jobs.roster import upsert_roster
from rooktally.jobs.staging import stage_deliveries
from rooktally.sources.archives import (
    read_deliveries,
    read_numbered_records,
    read_records,
    split_records,
)
from rooktally.sources.dataset import SCHEMAS, read_table, get_table_path
from rooktally.sources.delimited import build_schema
from rooktally.sources.tables import StoredTable
from rooktally.sources.text import BYTE_ORDER_MARK, format_count_line, write_lines
from tests.helpers import (
    to_multiset,
    run_sql,
    make_pgn_game,
    settings,
    values,
    write_files,
    read_output_text,
)

ARCHIVE = (
    make_pgn_game("a", "b", "0-1", 58)
    + make_pgn_game("c", "Doe, Jan", "1-0", 27, EventDate="2024.01.01")
    + make_pgn_game("c", "b", "1-0", "033")
    + make_pgn_game("g", "h", "1/2-1/2", 195) * 2
)
EXPECTED_OUTCOME_REPORT = "Black\t1 0.2\nWhite\t2 0.4\nDraw\t2 0.4\n"
EXPECTED_LENGTH_REPORT = "195\t40%\n27\t20%\n33\t20%\n58\t20%\n"


@pytest.fixture
def run(spark):
    """Return a helper that runs a CLI command in the test session and returns its exit code."""
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def archive_folder(tmp_path):
    return write_files(tmp_path / "in", {"january.pgn": ARCHIVE})


def make_deliveries_df(spark, *rows):
    """Build a deliveries DataFrame from ``(file_id, file_name, content)`` rows in arrival order."""
    dated_rows = [
        (i, name, datetime(2024, 1, day), text)
        for day, (i, name, text) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(dated_rows, SCHEMAS["pgn_files"])


def test_word_count_backs_up_previous_output_on_overwrite(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"one": "to be\r\nor", "two": "not to be"})
    assert run("word-count", input_dir, tmp_path / "out") == 0
    first_output = read_output_text(tmp_path / "out")
    assert sorted(first_output.splitlines()) == ["be\t2", "not\t1", "or\t1", "to\t2"]

    write_files(tmp_path / "in", {"one": "", "two": '"so"'})
    assert run("word-count", input_dir, tmp_path / "out") == 0
    assert read_output_text(tmp_path / "out") == '"so"\t1\n'
    assert [read_output_text(path) for path in tmp_path.glob(".out.*.replaced")] == [
        first_output
    ]


def test_failed_commands_exit_nonzero_and_write_no_output(
    run, archive_folder, tmp_path
):
    assert run("word-count", tmp_path / "missing", tmp_path / "out") == 1
    assert run("word-count", archive_folder, tmp_path) == 1
    assert run("outcome-summary", archive_folder, archive_folder) == 1
    assert run("load", archive_folder, tmp_path / "out", 1, "--types", "float") == 1
    assert run("export", tmp_path / "missing", tmp_path / "out") == 1
    assert run("query", "unheard_of", tmp_path) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_does_not_overwrite_directory_with_unrelated_files(
    run, archive_folder, tmp_path
):
    assert (
        run(
            "word-count",
            archive_folder,
            write_files(tmp_path / "own", {"notes": "mine"}),
        )
        == 1
    )
    assert [path.read_text() for path in (tmp_path / "own").iterdir()] == ["mine"]
    assert run("word-count", archive_folder, write_files(tmp_path / "empty", {})) == 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("outcome-summary", EXPECTED_OUTCOME_REPORT),
        ("game-lengths", EXPECTED_LENGTH_REPORT),
    ],
)
def test_reports_are_written_in_order(run, archive_folder, tmp_path, command, expected):
    assert run(command, archive_folder, tmp_path / "out") == 0
    assert read_output_text(tmp_path / "out") == expected


def test_player_rates_are_written_per_player_and_color(run, archive_folder, tmp_path):
    assert run("player-rates", archive_folder, tmp_path / "out") == 0
    assert sorted(read_output_text(tmp_path / "out").splitlines()) == [
        "Doe, Jan Black 0 1 0",
        "a White 0 1 0",
        "b Black 0.5 0.5 0",
        "c White 1 0 0",
        "g White 0 0 1",
        "h Black 0 0 1",
    ]


def test_unfinished_game_is_excluded_from_outcomes_but_a_draw_in_player_rates(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a.pgn": make_pgn_game("a", "b", "*", 7)})
    lines_df = reports.write_all_reports(
        spark, input_dir, str(tmp_path / "out")
    ).select("line")
    assert sorted(values(lines_df)) == ["7\t100%", "a White 0 0 1", "b Black 0 0 1"]


def test_game_missing_black_tag_counts_only_in_outcomes_and_lengths(spark, tmp_path):
    game = make_pgn_game("a", "b", "1-0", 7).replace('[Black "b"]\n', "")
    input_dir = write_files(tmp_path / "in", {"a.pgn": game})
    lines_df = reports.write_all_reports(
        spark, input_dir, str(tmp_path / "out")
    ).select("line")
    assert sorted(values(lines_df)) == [
        "7\t100%",
        "Black\t0 0",
        "Draw\t0 0",
        "White\t1 1",
    ]


def test_empty_input_directory_produces_empty_output(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {})
    for command in ("word-count", "all-reports", "extract-games", "refresh-counts"):
        assert run(command, input_dir, tmp_path / command) == 0
        assert not any(
            path.stat().st_size for path in (tmp_path / command).rglob("part-*.txt")
        )


def test_restart_writes_only_missing_reports(
    run, archive_folder, tmp_path, monkeypatch
):
    output_dir, write_attempts = tmp_path / "out", []

    def fail_on_second_write(df, line_col, report_dir):
        write_attempts.append(report_dir.rpartition("/")[2])
        if len(write_attempts) == 2:
            raise OSError("stopped")
        write_lines(df, line_col, report_dir)

    monkeypatch.setattr(reports, "write_lines", fail_on_second_write)
    assert run("all-reports", archive_folder, output_dir) == 1
    assert not (output_dir / "player_rates").exists()
    assert run("all-reports", archive_folder, output_dir) == 0
    assert write_attempts[2:] == ["player_rates", "game_length_distribution"]
    assert read_output_text(output_dir / "outcome_summary") == EXPECTED_OUTCOME_REPORT
    assert (
        read_output_text(output_dir / "game_length_distribution")
        == EXPECTED_LENGTH_REPORT
    )

    write_files(tmp_path / "in", {"february.pgn": ARCHIVE})
    assert run("all-reports", archive_folder, output_dir) == 0
    assert read_output_text(output_dir / "outcome_summary").startswith("Black\t2 0.2\n")


def test_records_stay_intact_across_input_splits(spark, tmp_path):
    games = [
        make_pgn_game(f"w{i}", "b", "1-0", EventDate="2024.01.01") for i in range(100)
    ]
    input_dir = write_files(tmp_path, {"large.pgn": "A note\n" + "".join(games)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = read_records(spark, input_dir).select("record")
        assert records_df.rdd.getNumPartitions() > 20
        actual = sorted(text.rstrip() for text in values(records_df))
    assert actual == sorted(text.rstrip() for text in ["A note", *games])


def test_record_numbers_are_consistent_across_input_splits(
    spark, awkward_data, tmp_path
):
    contents_df = (
        read_table(spark, awkward_data, "pgn_files")
        .select("file_id", "content")
        .dropna()
    )
    files = {f"no {i}+%.pgn": text for i, text in contents_df.collect()}
    truncated_texts = [
        "\n[Event ",
        ARCHIVE * 2 + "[Event ",
        BYTE_ORDER_MARK + "x\n[Event \n[Event ",
    ]
    files |= {f"bare {i}": text for i, text in enumerate(truncated_texts)}
    input_dir = write_files(tmp_path, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records = read_numbered_records(spark, input_dir).collect()
    assert to_multiset(records) == to_multiset(
        split_records(read_deliveries(spark, input_dir))
    )
    assert to_multiset(records) == to_multiset(read_numbered_records(spark, input_dir))
    for name, text in files.items():
        assert (
            "".join(row.record for row in sorted(records) if row.file_name == name)
            == text
        )


def test_reports_handle_malformed_first_lines_consistently(spark, run, tmp_path):
    players = '[White "c"]\n[Black "d"]\n'
    records = [
        '[White "a"]\n[Black "b"]\n[Result "0-1"]\n',
        f'[Event [White "ghost"]\n{players}[Result "1-0"]\n',
        f'[Event [Result "1/2-1/2"]\n{players}[Event [PlyCount "9"]\n[Event ',
    ]
    files = {
        "headless.pgn": "".join(records),
        "marked.pgn": f'{BYTE_ORDER_MARK}[Result "1-0"]\n{players}[PlyCount "4"]',
    }
    input_dir = write_files(tmp_path / "in", files)
    expected_rates = [
        "a White 0 1 0",
        "b Black 1 0 0",
        "c White 1 0 0",
        "d Black 0 1 0",
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        assert run("player-rates", input_dir, tmp_path / "rates") == 0
    assert run("all-reports", input_dir, tmp_path / "all") == 0
    for output_dir in ("rates", "all/player_rates"):
        assert (
            sorted(read_output_text(tmp_path / output_dir).splitlines())
            == expected_rates
        )
    expected_outcomes = "Black\t1 0.3333\nWhite\t2 0.6667\nDraw\t0 0\n"
    assert read_output_text(tmp_path / "all/outcome_summary") == expected_outcomes
    assert read_output_text(tmp_path / "all/game_length_distribution") == "4\t100%\n"

    streaming_cases = {
        "player-rates": ("player, color, rates_text", expected_rates),
        "outcome-summary": ("outcome, games", ["Black 1", "Draw 0", "White 2"]),
        "game-lengths": ("ply_count, games", ["4 1"]),
    }
    for name, (columns, expected) in streaming_cases.items():
        assert run("stream", name, input_dir, tmp_path / name) == 0
        df = StoredTable(spark, str(tmp_path / name)).read()
        assert sorted(values(df.selectExpr(f"concat_ws(' ', {columns})"))) == expected


def test_cli_exports_and_modifies_plain_parquet_tables(
    spark, run, small_data, tmp_path
):
    games_path, players_path = (
        get_table_path(small_data, name) for name in ("games", "players")
    )
    assert (
        run("export", get_table_path(small_data, "rating_bands"), tmp_path / "bands")
        == 0
    )
    assert len(read_output_text(tmp_path / "bands").splitlines()) == 10

    delete_clause = "FROM target JOIN players ON white = handle WHERE status = 'idle' AND ply_count < 50"
    table_dir = tmp_path / "games"
    using_arg = f"--using=players={players_path}"
    assert run("register", games_path, table_dir) == 0
    assert (
        run("delete-query", table_dir, f"SELECT target.* {delete_clause}", using_arg)
        == 0
    )
    assert run("write-archives", table_dir, tmp_path / "archives") == 0
    count_query = f"WITH target AS (FROM games) SELECT (SELECT count(*) FROM games), count(*) {delete_clause}"
    ((total_count, deleted_count),) = run_sql(small_data, count_query)
    assert (
        read_records(spark, str(tmp_path / "archives")).count()
        == total_count - deleted_count
        < total_count
    )


@pytest.mark.parametrize("value", ["a\nb", "x\t7\ry"])
def test_text_writers_reject_values_with_line_breaks(spark, tmp_path, value):
    df = spark.createDataFrame([(value, 1)], "key string, n int")
    output_dir = tmp_path / "out"
    with pytest.raises(PySparkException, match="line end"):
        export_rows(df, str(output_dir))
    with pytest.raises(PySparkException, match="line end"):
        write_lines(df, format_count_line(df.key, df.n), str(output_dir))
    assert not output_dir.exists()


def test_load_with_invalid_rows_scans_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = spark.createDataFrame([("1",), ("x",), ("2",)], "line string")
    schema = build_schema(1, names=["reason"])
    table = StoredTable(spark, str(tmp_path))
    assert load_lines(
        lines_df.mapInArrow(count_rows, lines_df.schema), table, schema
    ) == (2, 1)
    assert rows_read.value == 3


def test_cli_inserts_and_deletes_rows(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    assert (
        run("load", write_files(tmp_path / "in", {"rows.txt": "1\n2\n"}), table_dir, 1)
        == 0
    )
    assert run("insert", table_dir, table_dir) == 0
    assert run("delete", table_dir, "c0", "<", 2) == 0
    assert to_multiset(StoredTable(spark, str(table_dir)).read()) == {(2,): 2}


def test_text_round_trips_through_load_and_export(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"rows.txt": ' +07 ,"a b"\r\n\n-1,\n-1,'})
    for _ in range(2):
        assert (
            run("load", input_dir, tmp_path / "table", 2, "--types", "INT,String") == 0
        )
    assert run("export", tmp_path / "table", tmp_path / "out", "--separator", "|") == 0
    assert sorted(read_output_text(tmp_path / "out").splitlines()) == [
        "-1|",
        "-1|",
        '7|"a b"',
    ]


def test_load_quarantines_invalid_rows(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"rows.txt": "1,2\n1,x\n1,2,\n \n"})
    table = StoredTable(spark, str(tmp_path / "table"))
    assert load_table(input_dir, table, 2) == (1, 3)
    assert to_multiset(table.quarantine.read()) == {
        ("rows.txt", "1,x", "bad_int", 1): 1,
        ("rows.txt", "1,2,", "field_count", None): 1,
        ("rows.txt", " ", "field_count", None): 1,
    }

    assert load_table(
        write_files(tmp_path / "in", {"rows.txt": "3,4\n\n"}), table, 2
    ) == (1, 0)
    assert table.quarantine.read().count() == 0


def test_loads_and_exports_table_with_1000_columns(spark, tmp_path):
    numbers = [str(number) for number in range(1000)]
    text = ",".join(numbers) + "\n" + ",".join([*numbers[:-1], "x"])
    table = StoredTable(spark, str(tmp_path / "table"))
    assert load_table(
        write_files(tmp_path / "in", {"rows.txt": text}), table, 1000
    ) == (1, 1)
    assert values(table.quarantine.read().select("bad_field")) == [999]
    assert values(export_rows(table.read(), str(tmp_path / "out"))) == [
        " ".join(numbers)
    ]


def test_empty_directory_loads_as_empty_table(spark, run, tmp_path):
    assert run("load", write_files(tmp_path / "in", {}), tmp_path / "table", 2) == 0
    df = StoredTable(spark, str(tmp_path / "table")).read()
    assert (df.dtypes, df.count()) == ([("c0", "int"), ("c1", "int")], 0)


def test_staging_adds_only_missing_files(spark, tmp_path):
    deliveries = [
        (9, "a.pgn", None),
        (5, "a.pgn", "é\r\n"),
        (1, "a.pgn", "later"),
        (2, "b.pgn", ""),
    ]
    stage_deliveries(make_deliveries_df(spark, *deliveries[:2]), str(tmp_path))
    original_mtime = (tmp_path / "a.pgn").stat().st_mtime_ns

    staged_df = stage_deliveries(make_deliveries_df(spark, *deliveries), str(tmp_path))
    assert to_multiset(staged_df) == to_multiset(
        [("a.pgn", 5, 4, 1), ("b.pgn", 2, 0, 0)]
    )
    redelivered_df = stage_deliveries(
        make_deliveries_df(spark, (7, "a.pgn", "four")), str(tmp_path)
    )
    assert to_multiset(redelivered_df) == to_multiset([("a.pgn", None, 4, 1)])
    files = {path.name: path.read_bytes().decode() for path in tmp_path.iterdir()}
    assert files == {"a.pgn": "é\r\n", "b.pgn": ""}
    assert (tmp_path / "a.pgn").stat().st_mtime_ns == original_mtime


def test_staging_sanitizes_only_invalid_names_and_prevents_path_traversal(
    spark, tmp_path
):
    valid_names = [
        "jan 2024.pgn",
        "ж" * 127,
        "n" * 230,
        "_x",
        "%5Fx",
        "..%2Fup",
        "a:b?#",
    ]
    invalid_names = ["../up", "/root", "..", "", "nul\0", "n" * 300, "n" * 301]
    staging_dir = tmp_path / "the store"
    deliveries = [(i, name, name) for i, name in enumerate(valid_names + invalid_names)]
    stage_deliveries(make_deliveries_df(spark, *deliveries), str(staging_dir))
    assert list(tmp_path.iterdir()) == [staging_dir]
    staged_names = {
        path.read_bytes().decode(): path.name for path in staging_dir.iterdir()
    }
    assert sorted(staged_names) == sorted(valid_names + invalid_names)
    assert [staged_names[name] for name in valid_names] == valid_names


def test_reports_read_staged_files(run, archive_folder, tmp_path):
    (tmp_path / "in" / "latin.pgn").write_bytes("Café".encode("latin-1"))
    write_files(tmp_path / "in", {"empty.pgn": "", "märz 2024+%41.pgn": "x"})
    assert run("stage", archive_folder, tmp_path / "store") == 0
    assert sorted(os.listdir(tmp_path / "store")) == sorted(os.listdir(archive_folder))
    assert (tmp_path / "store" / "latin.pgn").read_bytes() == "Café".encode("latin-1")
    assert run("outcome-summary", tmp_path / "store", tmp_path / "out") == 0
    assert read_output_text(tmp_path / "out") == EXPECTED_OUTCOME_REPORT


def test_parse_preserves_all_tags_and_merge_upserts_redelivered_games(
    spark, run, tmp_path
):
    initial_pgn = make_pgn_game(
        "a", "b", "*", GameNo="1", Date="2024.02.29", Time="08:30:00", Mood="calm"
    )
    table = StoredTable(spark, str(tmp_path / "games"))
    assert (
        run(
            "parse-games",
            write_files(tmp_path / "in", {"a.pgn": initial_pgn}),
            table.folder,
        )
        == 0
    )
    game = table.read().first()
    assert (game.tags["Mood"], game.tag_count) == ("calm", 9)
    assert game.played_at == datetime(2024, 2, 29, 8, 30)
    assert game.moves == "1. e4 e5 {White gives up} *"

    game_numbers = {"1-0": "+1", "0-1": "01", "1/2-1/2": "2", "*": "none"}
    redelivered_pgn = "".join(
        make_pgn_game("a", "b", result, GameNo=game_no)
        for result, game_no in game_numbers.items()
    )
    input_dir = write_files(tmp_path / "new", {"b.pgn": redelivered_pgn})
    for _ in range(2):
        assert run("merge-games", input_dir, table.folder) == 0
        assert to_multiset(table.read().select("game_no", "result")) == to_multiset(
            [(1, "0-1"), (2, "1/2-1/2")]
        )
    assert values(table.quarantine.read().select("record_no")) == [4]


def create_games_table(spark, table_dir, *rows):
    games_df = spark.createDataFrame(rows, "game_no long, white string")
    return StoredTable.create(games_df, str(table_dir))


def test_merge_materializes_once_with_rejected_records_in_separate_files(
    spark, tmp_path, monkeypatch
):
    for name in ("materialize", "quarantine"):
        monkeypatch.setattr(archives, name, Mock(wraps=getattr(archives, name)))
    content = "".join(
        make_pgn_game("new", "b", "*", GameNo=game_no)
        for game_no in ["1", "2", "3", "none"]
    )
    records_df = split_records(make_deliveries_df(spark, (1, "a.pgn", content)))
    archives.merge_games(records_df, create_games_table(spark, tmp_path, (1, "old")))

    _, rejected_df = archives.quarantine.call_args.args
    assert (
        spark.read.parquet(*values(rejected_df.selectExpr("input_file_name()"))).count()
        == 1
    )
    archives.materialize.assert_called_once()


@pytest.mark.usefixtures("as_if_large")
def test_merge_handles_null_duplicate_and_invalid_keys(spark, tmp_path):
    unchanged_rows = [(None, "old"), (3, None), (3, None)]
    table = create_games_table(
        spark, tmp_path, (1, "old"), (1, "older"), *unchanged_rows
    )
    games = (
        make_pgn_game("new", "b", "*", GameNo=game_no)
        for game_no in ["1", "2", "", "9" * 20]
    )
    delivery = (1, "a.pgn", "no tag at all\n" + "".join(games))
    deliveries_df = make_deliveries_df(
        spark, delivery, (2, "b.pgn", None), (3, "c.pgn", "")
    )

    actions_df = archives.merge_games(
        split_records(deliveries_df.union(deliveries_df)), table
    )
    assert to_multiset(actions_df) == to_multiset([(1, "updated"), (2, "inserted")])
    assert to_multiset(table.read()) == to_multiset(
        [*unchanged_rows, (1, "new"), (2, "new")]
    )
    rejected_df = table.quarantine.read()
    assert rejected_df.columns == ["arrived_at", "file_id", "record_no", "record"]
    assert sorted(values(rejected_df.select("record_no"))) == [1, 4, 5]


def test_validation_splits_all_records_into_valid_and_invalid(
    spark, awkward_data, tmp_path
):
    records_df = split_records(read_table(spark, awkward_data, "pgn_files"))
    valid_df, invalid_df = archives.validate_records(records_df, str(tmp_path / "out"))
    assert to_multiset(valid_df.union(invalid_df).drop("problems")) == to_multiset(
        records_df
    )
    assert not any(values(valid_df.select("problems"))) and all(
        values(invalid_df.select("problems"))
    )


def test_extracted_archive_round_trips_records(spark, small_data, tmp_path):
    records_df = split_records(read_table(spark, small_data, "pgn_files"))
    extracted = values(
        archives.extract_strong_games(records_df, str(tmp_path / "out")).select(
            "record"
        )
    )
    reloaded = values(read_records(spark, str(tmp_path / "out")).select("record"))
    assert extracted and sorted(text.rstrip("\r\n") for text in reloaded) == sorted(
        extracted
    )
    assert len(read_output_text(tmp_path / "out")) == sum(
        len(text + "\n\n") for text in extracted
    )


def test_roster_upsert_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward_data, tmp_path
):
    players = StoredTable.create(
        read_table(spark, awkward_data, "players"), str(tmp_path)
    )
    lines_df = read_table(spark, awkward_data, "roster_lines")
    upsert_roster(lines_df, players)
    after_first_upsert = to_multiset(players.read())
    upsert_roster(lines_df, players)
    assert to_multiset(players.read()) == after_first_upsert
    reasons = set(values(players.quarantine.read().select("reason")))
    assert reasons == {"field_count", "bad_int", "empty_field"}


def test_refresh_does_not_recount_moved_files_and_rejects_resized_files(
    run, tmp_path, caplog
):
    game = make_pgn_game('a\t"b" c', "", "1-0")
    for subdir, name, game_count in (
        ("in", "jan", 1),
        ("in", "feb", 2),
        ("moved", "jan", 2),
    ):
        input_dir = write_files(tmp_path / subdir, {name: game})
        assert run("refresh-counts", input_dir, tmp_path / "counts") == 0
        lines = read_output_text(
            max(tmp_path.glob("counts/_data/*/counts"))
        ).splitlines()
        assert sorted(lines) == [
            f" Black lose\t{game_count}",
            f'a\t"b" c White win\t{game_count}',
        ]
    modified_dir = write_files(tmp_path / "in", {"feb": game * 2})
    assert run("refresh-counts", modified_dir, tmp_path / "counts") == 1
    assert "changed in size, such as 'feb'" in caplog.text


def test_cli_extracts_and_validates_games(spark, run, tmp_path):
    high_elo_game = make_pgn_game("a", "b", "2-0", WhiteElo="1900", BlackElo="1800")
    input_dir = write_files(tmp_path / "in", {"a.pgn": ARCHIVE + high_elo_game})
    assert run("extract-games", input_dir, tmp_path / "strong", "--min-elo", 1800) == 0
    assert read_output_text(tmp_path / "strong") == high_elo_game
    assert run("validate-games", input_dir, tmp_path / "checked") == 0
    (invalid_row,) = spark.read.parquet(
        str(tmp_path / "checked" / "verdict=faulty")
    ).collect()
    assert (invalid_row.file_name, invalid_row.record_no, invalid_row.problems) == (
        "a.pgn",
        6,
        ["bad_result"],
    )


def test_query_prints_or_writes_results(spark, run, small_data, tmp_path, capsys):
    assert run("query", "agg_global", small_data) == 0
    assert "count_c3" in capsys.readouterr().out
    assert run("query", "agg_global", small_data, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
