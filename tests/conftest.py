"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_inputs
from tests.odd_inputs import make_edge_case_tables
from upswell import Warehouse, build_session, scratch_scope
from upswell.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from upswell.queries.context import create_temp_warehouse

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "5g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
}

# Force small inputs through the shuffle and skew-handling code paths that normally require very large data.
FORCE_SHUFFLE_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with retries enabled and a time zone far from UTC to expose time zone dependencies."""
    config = {
        **FAST_STARTUP_CONF,
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled and a hot key threshold of 20 rows."""
    session = spark.newSession()
    for key, value in FORCE_SHUFFLE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and forced-shuffle sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of sample input tables large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and hot keys."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty temporary warehouse."""
    return create_temp_warehouse(spark)
