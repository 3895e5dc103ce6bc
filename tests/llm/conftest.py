"""Fixtures for the edge-case corpus and the empty corpus."""

from __future__ import annotations

import os

import pytest

from rooktally.llm.queries import TOKENIZER_FILE
from tests.llm.awkward_corpus import generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["small_data", "awkward_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize over the corpora. The edge-case corpus also forces large-input code paths."""
    if request.param == "awkward_corpus":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
