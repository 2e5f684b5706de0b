"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from daybook import Lake
from daybook.session import get_local_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with one retry per task and a non-UTC zone to expose time zone bugs."""
    settings = {
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_local_session(3, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def override_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, "test", str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build(seed=1).items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)
