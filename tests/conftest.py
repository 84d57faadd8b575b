import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postflow.storage import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import BACKGROUND_EXECUTOR, Tables, write_tables

# The tests run many small jobs, for which the JVM's optimising compiler costs more than it saves.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Spark renders and retains every query plan even when the UI is disabled.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use a non-UTC session time zone to verify that days and hours are always computed in UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    BACKGROUND_EXECUTOR.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """Realistic tables with a few thousand posts."""
    return Tables(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(spark, data_root):
    """Realistic tables with enough posts for model training."""
    return Tables(spark, data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case tables with ties, nulls, hot keys and boundary values."""
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate cluster-scale inputs."""
    monkeypatch.setattr("postflow.storage.BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def unaided(spark, without_broadcasts):
    """A session with broadcast joins and AQE disabled, so neither can mask data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
