"""Tests for the training data preparation CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from rooktally.llm.cli import main
from tests.llm.awkward_corpus import write_corpus


@pytest.fixture(scope="module")
def paths(tmp_path_factory, tokenizer_file) -> dict[str, str]:
    """Write a small synthetic corpus and return the table and tokenizer paths by name."""
    texts = ["One two three.", "One two three.", "A quiz item."]
    tables = {
        "documents": [
            (i, text, "en", "web", len(text)) for i, text in enumerate(texts)
        ],
        "labels": [(0, 1, 0), (2, 1, 1)],
        "benchmark": [(0, "quiz item")],
        "pages": [(0, None, "<p>Text")],
        "embeddings": [(i, [1.0, i], 0) for i in range(3)],
    }
    data_dir = Path(write_corpus(tmp_path_factory.mktemp("few_rows"), tables, files=1))
    return {path.stem: str(path) for path in data_dir.iterdir()} | {
        "tokenizer": tokenizer_file
    }


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("extract pages output", 1),
        ("filter-quality documents labels output --threshold 0", 3),
        ("score-toxicity documents labels output", 3),
        ("drop-copies documents output --max-distance 1", 2),
        ("cut-repeats documents output --min-words 3", 3),
        ("drop-contaminated documents benchmark output", 2),
        ("cut-contamination documents benchmark output", 3),
        ("shard documents lang,n_chars 2 output", 3),
        ("pack documents tokenizer 1 output", 1),
        ("encode documents tokenizer 0 output", 1),
        ("neighbors embeddings embeddings output --k 1", 3),
    ],
)
def test_command_writes_expected_row_count(spark, paths, tmp_path, command, rows):
    output_dir = tmp_path / "out"
    paths_by_name = paths | {"output": str(output_dir)}
    assert main([paths_by_name.get(arg, arg) for arg in command.split()]) == 0
    table_path = output_dir / "manifest" if command.startswith("encode") else output_dir
    assert spark.read.parquet(str(table_path)).count() == rows


def test_refuses_to_overwrite_input(spark, paths):
    assert main(["extract", paths["pages"], paths["pages"]]) == 1
