"""Shared fixtures: a Spark session and tables that combine the supplied data with synthetic edge-case rows."""

import os
from pathlib import Path

import pytest

from alertlake.session import build_session
from alertlake.sources.store import Store
from tests import awkward_rows, brute_force
from tests.support import session_options, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Executors must work without the package installed, so stop them importing it from the working directory.
    os.environ["PYTHONSAFEPATH"] = "1"
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", options)
    del os.environ["PYTHONSAFEPATH"]
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_dir(data_dir, tmp_path_factory):
    """Return a directory with the smallest supplied dataset plus edge-case rows, or the one named by TEST_TABLES."""
    if "TEST_TABLES" in os.environ:
        return str(data_dir / os.environ["TEST_TABLES"])
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        awkward_rows.tables(),
        on_top_of=data_dir / "sf0.001",
    )


@pytest.fixture(scope="session")
def model(tables_dir):
    return brute_force.Model(tables_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs cross partition boundaries as large datasets do."""
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
