import os
from pathlib import Path

import pytest

from servicebay.session import build_session, temporary_settings
from servicebay.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import CLUSTER_LIKE_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--all-tables",
        action="store_true",
        help="also run the queries on the ordinary and empty tables",
    )


def pytest_generate_tests(metafunc):
    """Always run queries on the edge-case tables. The medium and empty datasets double the runtime, so are opt-in."""
    run_all_tables = metafunc.config.getoption("--all-tables", False)
    if "data_dir" in metafunc.fixturenames:
        empty_datasets = (
            ["empty"]
            if metafunc.definition.get_closest_marker("works_without_rows")
            else []
        )
        extra_datasets = ["medium", *empty_datasets] if run_all_tables else []
        metafunc.parametrize("data_dir", ["awkward", *extra_datasets], indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "servicebay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, where compilation and compression cost more than they save.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.broadcast.compress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Disable broadcast joins and shuffle partition coalescing, so small tables get the query plans of large ones."""
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_edge_case_tables(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return write_empty_tables(Path(small_dir), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Return the parametrized data directory. The edge-case tables run with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_dir")
