"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from ledgerhound.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs. Large buffers and the JVM's optimising compiler never pay off.
        "spark.driver.extraJavaOptions": "-Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "256k",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request) -> str:
    """Return the input directory of the dataset fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def bank(tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("bank"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
