"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from railspark import Store, build_session
from railspark.plans.groups import MAX_GROUP_ROWS_SETTING
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="messy-1",
        help="comma-separated sets of tables: folders in TEST_DATA_DIR, or messy-<seed>",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("folder", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(request, spark, tmp_path_factory, data_dir) -> str:
    """Return the directory of each dataset selected by --tables."""
    name, _, seed = request.param.partition("messy-")
    if name:
        return str(data_dir / name)
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(int(seed))
    )


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2)
    )


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory for this test's store. Calling it again simulates an application restart."""
    return lambda source=None: Store(spark, str(tmp_path / "store"), source)


@pytest.fixture
def own_database(spark):
    """Switch to a new database for the duration of a test and yield its name."""
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    previous_settings = []

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(configure):
    """Force small tables through the large-table code paths: hot keys and multiple partitions."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every DataFrame as too large to broadcast, except single-column key DataFrames."""
    monkeypatch.setattr(
        "railspark.plans.joins._fits_broadcast", lambda df: len(df.columns) == 1
    )
