"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clipgauge.__main__ import SESSION_SETTINGS
from clipgauge.operators.skew import ROWS_PER_TASK_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def small_tasks(spark):
    """Treat any key with over 40 rows as a hot key, so that small tables exercise the salting code paths."""
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, so that small shuffles keep multiple partitions as they would at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def new_york(spark):
    """Use a session time zone in which 2024-03-10 02:30 falls in a daylight-saving gap."""
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
