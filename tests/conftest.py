"""Shared fixtures for the Spark session and sample datasets."""

from __future__ import annotations

import os

import pytest

from rooktally.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.helpers import treated_as_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rooktally-tests",
        {
            # Allow one retry per task, as would be needed after executor loss.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    """Parametrize a test over the datasets. The edge-case dataset is also treated as large."""
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
