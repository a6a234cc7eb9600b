"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from zonewatt.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session whose time zone has a half-hour offset and a DST transition within the test data."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "zonewatt-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which covers sixteen zones over two weeks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of ties, boundary cases and malformed values, and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
