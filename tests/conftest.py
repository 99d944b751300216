"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.awkward_tables import write_edge_case_tables
from txnlab.runtime import literal_table
from txnlab.session import build_session

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a schema and rows; non-tuple values become single-column rows."""

    def create_df(schema, rows):
        return literal_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="module")
def background():
    """Provide a thread pool for concurrent jobs. On small tables one job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_config = {}

    def set_config(name, value):
        original_config.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_config.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), n_payments=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), n_payments=0)
