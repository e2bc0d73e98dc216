"""Shared fixtures for the local Spark session and the sample data directories."""

import os

import pytest

from tests import oddities
from tests.building import write_tables
from tests.comparing import get_physical_plan
from vulnspark.session import build_session
from vulnspark.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or materialized during a test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """A folder with the hand-built tables of special cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), oddities.tables())


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty store with multiple shards."""
    return Store.create(spark, str(tmp_path / "store"), shards=3)
