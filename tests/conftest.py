"""Shared fixtures for the Spark session and input tables."""

import os

import pytest
from pyspark.sql import SparkSession

from strikemood.session import default_settings
from tests.helpers import LandingZone, connect_duckdb

# The tests run thousands of tiny tasks, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that the jobs are run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.broadcast.blockSize", "128k")
        .config("spark.shuffle.checksum.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing zone with empty input tables for the test to populate."""
    return LandingZone(tmp_path / "input")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs are spread across partitions like a large table."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
