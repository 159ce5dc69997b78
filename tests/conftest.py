"""Shared Spark session and data folder fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from comarca.session import build_session
from tests.support.awkward import make_edge_case_file_rows, make_edge_case_tables
from tests.support.files import write_tables
from tests.support.frames import as_if_huge

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Some tests check stage input and shuffle metrics, so all stages must be retained.
        "spark.ui.retainedJobs": "1000000",
        "spark.ui.retainedStages": "1000000",
        "spark.ui.retainedTasks": "1",
        "spark.ui.dagGraph.retainedRootRDDs": "0",
        "spark.sql.ui.retainedExecutions": "10",
        # On tables this small, JIT-optimising the generated code costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
        ),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def split_spark(spark):
    """Yield a session that forces small tables through the large-table code paths."""
    with as_if_huge(spark) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def delivered_dir(tmp_path_factory):
    """Write the edge-case tables, replacing the raw tables with the rows of their source files."""
    tables = make_edge_case_tables() | make_edge_case_file_rows()
    return write_tables(tmp_path_factory.mktemp("delivered"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
