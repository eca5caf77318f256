"""Fixtures shared by all tests."""

import os

import pytest

from slopewise.operators.neighbors.cells import BLOCK_BYTES_SETTING
from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING
from slopewise.session import build_session
from slopewise.sources.outputs import OutputStore
from tests import tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("awkward"), **tables.awkward())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputStore(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasts and shrink blocks so small tables take the large-table code paths."""
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        BLOCK_BYTES_SETTING: "4096",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["broadcast", "partitioned"])
def either_path(request):
    """Run a test on both the broadcast and the partitioned code path."""
    if request.param == "partitioned":
        request.getfixturevalue("as_if_large")
