"""Shared Spark session and test data fixtures."""

import os

import pytest

from boltgrid.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from boltgrid.session import build_session
from boltgrid.sources.store import Store
from tests.awkward_tables import build_input_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone far from UTC with daylight saving, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables, which contain 20,000 strikes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small input tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_input_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def without_broadcasts(spark):
    """Spark session with broadcast joins disabled, in which keys with over 100 rows are treated as hot keys."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(HOT_KEY_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
