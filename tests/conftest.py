"""Shared fixtures: a local Spark session, the sample catalogs and an edge-case catalog."""

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest

from citeweave.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "citeweave tests",
        {
            "spark.master": "local[*]",
            "spark.local.dir": str(tmp_path_factory.mktemp("spark")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Test tables are tiny, so tune for startup time rather than throughput.
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to a sample catalog of about 180 papers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a catalog of about 1,800 papers, enough to evaluate models and approximate joins."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a sample catalog of about 18,000 papers, enough to train word vectors."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Path to an edge-case catalog with nulls, duplicates, hot keys and malformed lines."""
    return write_catalog(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case catalogs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    """Force operators to use their large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the size of the shuffle files the test has written so far."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    pattern = "blockmgr-*/*/shuffle_*.data"
    existing_files = set(local_dir.glob(pattern))

    def get_shuffle_bytes() -> int:
        total_bytes = 0
        for file in set(local_dir.glob(pattern)) - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        return total_bytes

    return get_shuffle_bytes
